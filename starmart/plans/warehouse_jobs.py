"""Warehouse jobs: build and write the star tables, append, audit, preview, lay out and merge.

Every job takes a Spark session and the folder holding the input tables, works
in a new warehouse under the session's checkpoint folder, and returns a
DataFrame over what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.operators.aggregates import latest_per_key, newest_first_parts, tie_break_desc
from starmart.operators.constraints import ConstraintError, audit_key, enforce
from starmart.operators.sampling import sample_rows
from starmart.plans import star
from starmart.schemas import SONGPLAY_ID_ORDER, STAR_TABLES, TABLES, WAREHOUSE_TABLES
from starmart.session import scratch_path
from starmart.sources.tables import activity_log, song_catalog
from starmart.sources.warehouse import Warehouse

# 2026-01-01 00:00 UTC in epoch milliseconds: where the later batch of the log starts.
BATCH_CUTOFF_MS = 1_767_225_600_000

STAR_BUILDS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "songplay": lambda events, catalog: star.fact_rows(events, catalog),
    "users": lambda events, catalog: star.users_table(events),
    "songs": lambda events, catalog: star.songs_table(catalog),
    "artists": lambda events, catalog: star.artists_table(catalog),
    "time": lambda events, catalog: star.time_table(events),
}


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return activity_log(spark, tables), song_catalog(spark, tables)


def append_star(wh: Warehouse, events: DataFrame, catalog: DataFrame, names=STAR_TABLES) -> None:
    """Append each star table's rows built from staging; the fact continues its ids.

    A failing build raises :class:`ConstraintError` naming its table.
    """
    for name in names:
        rows = STAR_BUILDS[name](events, catalog)
        try:
            if name == "songplay":
                wh.append_songplay(rows)
            else:
                wh.insert(name, rows)
        except Exception as exc:
            raise ConstraintError(f"building {name} failed: {exc}") from exc


def append_usable_star(wh: Warehouse) -> None:
    """Append each star table's rows built from the stored staging, without fact rows that lack a start time or a user."""
    events, catalog = wh.table("staging_events"), wh.table("staging_songs")
    wh.append_songplay(star.usable_fact_rows(events, catalog))
    append_star(wh, events, catalog, [n for n in STAR_TABLES if n != "songplay"])


def _build_one(spark: SparkSession, tables: str, name: str) -> DataFrame:
    events, catalog = _inputs(spark, tables)
    wh = Warehouse.fresh(spark, name)
    wh.create_tables([name])
    append_star(wh, events, catalog, [name])
    return wh.table(name)


def build_songplay_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Write the songplay fact: plays matched to catalog records, with dense ids."""
    return _build_one(spark, tables, "songplay")


def build_users_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Write the users dimension from each user's newest record."""
    return _build_one(spark, tables, "users")


def build_songs_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Write the songs dimension."""
    return _build_one(spark, tables, "songs")


def build_artists_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Write the artists dimension."""
    return _build_one(spark, tables, "artists")


def build_time_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Write the time dimension."""
    return _build_one(spark, tables, "time")


def build_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Write the fact and the four dimensions from staging in one job; one row count per table."""
    events, catalog = _inputs(spark, tables)
    wh = Warehouse.fresh(spark, "star")
    wh.create_tables(STAR_TABLES)
    append_star(wh, events, catalog)
    return wh.row_counts(STAR_TABLES)


def assign_songplay_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The fact rows numbered 0..n-1 in the order of their eight columns."""
    events, catalog = _inputs(spark, tables)
    return star.numbered_fact(events, catalog)


def append_with_continued_ids(wh: Warehouse, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Fill songplay with ``earlier`` fact rows, then append ``later`` ones continuing the ids."""
    wh.append_songplay(earlier)
    wh.append_songplay(later)
    return wh.table("songplay")


def append_songplay_continue_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the fact rows before 2026-01-01, then append those from then on after the current maximum id.

    Rows without a start time belong to neither batch.
    """
    events, catalog = _inputs(spark, tables)
    fact = star.fact_rows(events, catalog)
    wh = Warehouse.fresh(spark, "append")
    wh.create_tables(["songplay"])
    earlier = fact.where(F.col("start_time") < BATCH_CUTOFF_MS)
    later = fact.where(F.col("start_time") >= BATCH_CUTOFF_MS)
    return append_with_continued_ids(wh, earlier, later)


def enforce_constraints(spark: SparkSession, tables: str) -> DataFrame:
    """Write the activity log to staging_events under its length limits; the written rows equal the input."""
    events = activity_log(spark, tables)
    wh = Warehouse.fresh(spark, "staging")
    wh.create_tables(["staging_events"])
    wh.insert("staging_events", enforce(events, TABLES["staging_events"]))
    return wh.table("staging_events")


def star_tables(events: DataFrame, catalog: DataFrame, checked: bool = True) -> dict[str, DataFrame]:
    """The five star tables built from staging (the fact with its ids; unchecked unless ``checked``)."""
    return {
        "songplay": star.songplay_table(events, catalog) if checked else star.numbered_fact(events, catalog),
        "users": star.users_table(events),
        "songs": star.songs_table(catalog),
        "artists": star.artists_table(catalog),
        "time": star.time_table(events),
    }


def primary_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, NULL keys and duplicated key values of each star table's declared key."""
    events, catalog = _inputs(spark, tables)
    built = star_tables(events, catalog, checked=False)
    audits = [audit_key(built[name].select(TABLES[name].key), name, TABLES[name].key) for name in STAR_TABLES]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def load_warehouse(spark: SparkSession, tables: str, label: str) -> Warehouse:
    """A new warehouse holding staging (the two input tables) and the five star tables."""
    events, catalog = _inputs(spark, tables)
    wh = Warehouse.fresh(spark, label)
    wh.create_tables()
    wh.insert("staging_events", events)
    wh.insert("staging_songs", catalog)
    append_star(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return wh


def load_usable_warehouse(spark: SparkSession, tables: str, label: str) -> Warehouse:
    """Like :func:`load_warehouse`, without fact rows that lack a start time or a user."""
    events, catalog = _inputs(spark, tables)
    wh = Warehouse.fresh(spark, label)
    wh.create_tables()
    wh.insert("staging_events", events)
    wh.insert("staging_songs", catalog)
    append_usable_star(wh)
    return wh


def preview(wh: Warehouse, n: int = 10, seed: int | None = None, show: bool = True) -> DataFrame:
    """Print ``n`` uniformly drawn rows of each table; return ``table_name, shown_rows``."""
    counts = []
    for name in WAREHOUSE_TABLES:
        sample = sample_rows(wh.table(name), n, seed)
        if show:
            print(f"== {name}")
            sample.show(n, truncate=40)
        counts.append(sample.agg(F.count(F.lit(1)).cast("int").alias("shown_rows")).select(F.lit(name).alias("table_name"), "shown_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def preview_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Show ten random rows of each of the seven warehouse tables."""
    return preview(load_warehouse(spark, tables, "preview"))


LAYOUT_TABLES = ("staging_events", "staging_songs", "songplay", "users", "songs")
#: Rows of the largest table in one bucket, some hundred megabytes.
BUCKET_ROWS = 2_000_000


def bucket_count(rows: int, bucket_rows: int = BUCKET_ROWS) -> int:
    """Buckets for tables of up to so many rows: a power of two, so that it changes seldom as tables grow."""
    return 1 << max(0, -(-rows // bucket_rows) - 1).bit_length()


def bucketed_star_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write staging and star tables bucketed by their distribution keys and sorted by their sort keys.

    All have the same number of buckets, which follows the size of the log, so
    that two tables clustered by the same key join bucket by bucket.  Returns
    one row per table with its clustering and sort columns and the rows read back.
    """
    events, catalog = _inputs(spark, tables)
    buckets = bucket_count(events.count())
    built = star_tables(events, catalog)
    inputs = {"staging_events": events, "staging_songs": catalog, **built}
    wh = Warehouse.fresh(spark, "bucketed")
    rows = []
    for name in LAYOUT_TABLES:
        target = wh.write_bucketed(name, inputs[name], buckets)
        spec = TABLES[name]
        rows.append(
            spark.table(target)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(spec.cluster_by).alias("cluster_column"),
                F.lit(spec.sort_by).cast("string").alias("sort_column"),
                "row_count",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def with_year_month(fact: DataFrame) -> DataFrame:
    day = utc_date("start_time")
    return fact.select("*", F.year(day).alias("year"), F.month(day).alias("month"))


def write_partitioned_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by UTC year and month of start_time.

    Rows are sorted by partition within each task, so a task writes one file
    per month it holds and no month is gathered into a single task.
    """
    (
        with_year_month(fact)
        .sortWithinPartitions("year", "month")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


def overwrite_months(fact_rows_of_months: DataFrame, path: str) -> None:
    """Replace only the month folders that ``fact_rows_of_months`` holds rows for."""
    (
        with_year_month(fact_rows_of_months)
        .sortWithinPartitions("year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def partitioned_fact_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write songplay partitioned by year and month, rewrite its newest month, and count rows per month."""
    events, catalog = _inputs(spark, tables)
    fact = star.songplay_table(events, catalog)
    path = scratch_path(spark, "songplay_by_month")
    write_partitioned_fact(fact, path)
    written = spark.read.parquet(path)
    newest = written.agg(F.max(F.struct("year", "month")).alias("m")).first()["m"]
    if newest is not None:
        month_rows = fact.where(
            (F.year(utc_date("start_time")) == newest["year"]) & (F.month(utc_date("start_time")) == newest["month"])
        ).checkpoint(eager=True)
        overwrite_months(month_rows, path)
    return spark.read.parquet(path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


def _latest_users(rows: DataFrame) -> DataFrame:
    return star.users_table(rows)


def merge_users(existing: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Users after merging a batch of log records: batch users take their newest batch row, others stay.

    A user's replacement comes from the batch alone, so merging the same batch
    twice gives the same table.  The merge is an anti-join plus a union, both
    keyed by user_id.
    """
    incoming = _latest_users(batch_rows)
    kept = existing.join(incoming.select("user_id"), existing["user_id"].eqNullSafe(incoming["user_id"]), "left_anti")
    return kept.unionByName(incoming)


def upsert_users_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the log records from 2026-01-01 on into a users table built from the earlier ones."""
    events = activity_log(spark, tables).where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    earlier = events.where(F.col("ts") < BATCH_CUTOFF_MS)
    batch = events.where(F.col("ts") >= BATCH_CUTOFF_MS)
    wh = Warehouse.fresh(spark, "upsert")
    wh.create_tables(["users"])
    wh.insert("users", _latest_users(earlier))
    for _ in range(2):  # the second merge of the same batch changes nothing
        merged = merge_users(wh.table("users"), batch).checkpoint(eager=True)
        merged.write.mode("overwrite").insertInto(wh.qualified("users"), overwrite=True)
    return wh.table("users")


def rerun_etl_append(spark: SparkSession, tables: str) -> DataFrame:
    """Load staging and append the five builds twice without a reset; rows per table after each run."""
    events, catalog = _inputs(spark, tables)
    wh = Warehouse.fresh(spark, "rerun")
    wh.create_tables()
    after = []
    for _ in range(2):
        wh.insert("staging_events", events)
        wh.insert("staging_songs", catalog)
        append_star(wh, wh.table("staging_events"), wh.table("staging_songs"))
        after.append({r["table_name"]: r["row_count"] for r in wh.row_counts().collect()})
    rows = [(name, after[0][name], after[1][name]) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint")


UPSERT_USERS_SQL = f"""
WITH ev AS (SELECT * FROM activity_log WHERE ts IS NOT NULL AND userId IS NOT NULL),
ranked AS (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         ts >= {BATCH_CUTOFF_MS} AS in_batch,
         row_number() OVER (PARTITION BY userId, ts >= {BATCH_CUTOFF_MS} ORDER BY ts DESC,
             firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM ev)
SELECT user_id, first_name, last_name, gender, level FROM ranked
WHERE rn = 1 AND (in_batch OR user_id NOT IN (SELECT user_id FROM ranked WHERE in_batch))
"""

APPEND_SONGPLAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time, user_id NULLS LAST, level NULLS LAST, song_id NULLS LAST,
         artist_id NULLS LAST, session_id NULLS LAST, location NULLS LAST, user_agent NULLS LAST) - 1 AS BIGINT)
         AS songplay_id, *
FROM ({star.FACT_ROWS_SQL}) fact
WHERE start_time IS NOT NULL
"""

PRIMARY_KEY_AUDIT_COLUMNS = "table_name string, key_column string, row_count bigint, null_keys bigint, duplicated_keys bigint"
