"""Erasing users from the stored warehouse, as their requests for deletion demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.activity import CANCEL_PAGE, known_user
from starmart.plans.star import plays
from starmart.plans.warehouse_jobs import load_usable_warehouse
from starmart.schemas import WAREHOUSE_TABLES
from starmart.session import Scratch
from starmart.sources.warehouse import Warehouse


def cancelled_users(events: DataFrame) -> DataFrame:
    """The distinct ``userId`` of signed-in users who confirmed a cancellation."""
    return events.where(known_user(events) & (F.col("page") == CANCEL_PAGE)).select("userId").distinct()


def erase(wh: Warehouse, users: DataFrame) -> None:
    """Leave no row of ``users`` (one ``userId`` column) in any stored table.

    A time row goes when no remaining play has its timestamp.  The log goes
    last: it tells who cancelled, so a run that was stopped can be repeated.
    """
    scratch = Scratch(wh.spark)
    users = scratch.store(users, "users_to_erase")
    by_user_id = users.withColumnRenamed("userId", "user_id")
    events = wh.table("staging_events")
    kept_events = events.join(users, "userId", "left_anti").select(*events.columns)
    stamps = plays(kept_events).select(F.col("ts").alias("_ts")).distinct()
    times = wh.table("time")
    wh.replace("time", times.join(stamps, times["start_time"].eqNullSafe(stamps["_ts"]), "left_semi"))
    for name in ("songplay", "users"):
        table = wh.table(name)
        wh.replace(name, table.join(by_user_id, "user_id", "left_anti").select(*table.columns))
    wh.replace("staging_events", kept_events)
    scratch.clear()


def _counts(wh: Warehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}


def erase_users(spark: SparkSession, tables: str) -> DataFrame:
    """Erase all cancelled users from a warehouse of the log and catalog; rows per table before and after."""
    wh = load_usable_warehouse(spark, tables, "erasure")
    before = _counts(wh)
    erase(wh, cancelled_users(wh.table("staging_events")))
    after = _counts(wh)
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in WAREHOUSE_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )
