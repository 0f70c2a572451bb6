"""Data-quality jobs over the catalog and the raw log: duplicates, conflicts, late files, redelivery.

The catalog is deduplicated and profiled with grouping only.  The raw-log
reports parse each line once with the JSON readers of
:mod:`starmart.sources.json_records`.  ``*_SQL`` constants state the exact
results in plain SQL over ``song_catalog`` and ``log_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.time import MS_PER_DAY
from starmart.operators.aggregates import distinct_rows
from starmart.operators.sampling import sample_rows
from starmart.schemas import STAGING_SONGS
from starmart.session import scratch_path
from starmart.sources import json_records as jr
from starmart.sources.tables import log_lines, song_catalog

SONG_COLUMNS = [f.name for f in STAGING_SONGS.fields]
ARTIST_VARIANT = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
# Log file names carry the day they were written: log_data/YYYY/MM/YYYY-MM-DD-events-NN.json.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})-events"


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Song ids on two or more catalog rows: rows, distinct whole rows and distinct titles.

    Whole rows are first counted per distinct row, so each song id's second
    aggregation sees only its distinct variants.
    """
    variants = catalog.where(F.col("song_id").isNotNull()).groupBy(*SONG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("song_id")
        .agg(
            F.sum("_n").cast("long").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.countDistinct("title").alias("titles"),
        )
        .where(F.col("records") >= 2)
    )


def artist_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids whose rows disagree on name, location or coordinates, with the counts of each."""
    variants = catalog.where(F.col("artist_id").isNotNull()).select("artist_id", *ARTIST_VARIANT).distinct()
    per_artist = variants.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.countDistinct("artist_name").alias("names"),
        F.countDistinct("artist_location").alias("locations"),
    )
    return per_artist.where(F.col("variants") > 1)


def late_lines(lines: DataFrame) -> DataFrame:
    """Per raw log file: lines, lines with an integer ts, those dated before the file, and the largest lag in days."""
    obj, is_object = jr.parse_single_object(F.col("body"))
    ts = jr.extract(obj, "ts", T.LongType())
    ts_value = F.when(is_object, ts.value)
    file_day = F.to_date(F.regexp_extract(F.col("file_path"), FILE_DATE_PATTERN, 1), "yyyy-MM-dd")
    # 64-bit day numbers: a ts may lie beyond any calendar date
    rest = ts_value % MS_PER_DAY
    event_day = F.round((ts_value - rest) / MS_PER_DAY).cast("long") - (rest < 0).cast("long")
    lag_days = F.unix_date(file_day).cast("long") - event_day
    parsed = lines.select("file_path", ts_value.alias("_ts"), lag_days.alias("_lag"))
    late = F.col("_lag") > 0
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_ts").alias("timed"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(F.when(late, F.col("_lag"))).alias("max_late_days"),
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct non-empty body: the (file_path, line_no) of its first copy, the body and its copies."""
    return (
        lines.where(F.col("body") != F.lit(""))
        .groupBy("body")
        .agg(F.min(F.struct("file_path", "line_no")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("_first.file_path").alias("file_path"), F.col("_first.line_no").alias("line_no"), "body", "copies")
    )


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the rows read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


DISTINCT_CATALOG_SQL = "SELECT DISTINCT * FROM song_catalog"

CATALOG_DUPLICATES_SQL = f"""
WITH v AS (SELECT {", ".join(SONG_COLUMNS)}, count(*) AS n FROM song_catalog
           WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT song_id, sum(n)::BIGINT AS records, count(*) AS distinct_records, count(DISTINCT title) AS titles
FROM v GROUP BY song_id HAVING sum(n) >= 2
"""

ARTIST_CONFLICTS_SQL = f"""
WITH v AS (SELECT DISTINCT artist_id, {", ".join(ARTIST_VARIANT)} FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT artist_id, count(*) AS variants, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) AS locations
FROM v GROUP BY artist_id HAVING count(*) > 1
"""

DEDUP_LOG_LINES_SQL = """
SELECT arg_min(file_path, row(file_path, line_no)) AS file_path, arg_min(line_no, row(file_path, line_no)) AS line_no,
       body, count(*) AS copies
FROM log_lines WHERE body <> '' GROUP BY body
"""


def distinct_catalog_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct catalog row once, all ten columns unchanged."""
    return distinct_rows(song_catalog(spark, tables))


def catalog_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Song ids held by several catalog rows, and how their rows differ."""
    return catalog_duplicates(song_catalog(spark, tables))


def artist_conflict_report(spark: SparkSession, tables: str) -> DataFrame:
    """Artist ids whose catalog rows disagree."""
    return artist_conflicts(song_catalog(spark, tables))


def late_log_lines_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw log file, the records that arrived after their event day."""
    return late_lines(log_lines(spark, tables))


def dedup_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the raw log lines without redelivered copies and return what was written."""
    return write_and_read(dedup_lines(log_lines(spark, tables)), scratch_path(spark, "dedup_log_lines"))


def sample_catalog_rows(spark: SparkSession, tables: str, n: int = 10, seed: int | None = None) -> DataFrame:
    """A uniform sample of ``n`` catalog rows without replacement (all rows if fewer)."""
    return sample_rows(song_catalog(spark, tables), n, seed)
