"""Readers for the input tables: the typed activity log and catalog, and their raw JSON forms.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers pass an
explicit schema, so nothing is inferred and a column-pruned query reads only the
columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import STAGING_EVENTS, STAGING_SONGS

LOG_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SONG_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "activity_log": STAGING_EVENTS,
    "song_catalog": STAGING_SONGS,
    "log_lines": LOG_LINES,
    "song_files": SONG_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """The app's activity log, already typed as staging_events."""
    return read_source(spark, folder, "activity_log")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The song catalog, already typed as staging_songs."""
    return read_source(spark, folder, "song_catalog")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan gives fewer partitions than the cluster has cores.

    Parsing raw JSON costs far more per row than reading it, so a table stored
    as one or a few large row groups is redistributed round-robin before the
    parse.  A scan that already yields enough splits (any large input) is left
    as it is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON log lines: file_path, line_no, body."""
    return spread(read_source(spark, folder, "log_lines"))


def song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON catalog files: file_path, body."""
    return spread(read_source(spark, folder, "song_files"))
