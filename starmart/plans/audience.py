"""How many people listen: over any range of days from stored summaries, and with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.plans.activity import known_user
from starmart.plans.estimates import HLL_LG_K
from starmart.plans.star import FACT_ROWS_SQL, fact_rows, plays
from starmart.session import scratch_path
from starmart.sources.tables import activity_log, song_catalog

SUMMARIES = "day date, listeners binary"
WINDOWS = (7, 28)


def write_daily_summaries(events: DataFrame, path: str) -> DataFrame:
    """Store a sketch of each UTC date's listeners at ``path``; a sketch takes some kilobytes however many there are."""
    rows = plays(events).where(known_user(events) & F.col("ts").isNotNull())
    rows.groupBy(utc_date("ts").alias("day")).agg(F.hll_sketch_agg("userId", HLL_LG_K).alias("listeners")).write.parquet(path)
    return events.sparkSession.read.schema(SUMMARIES).parquet(path)


def listeners_of_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct listeners of each row (first_day, last_day) of ``ranges``, from the daily summaries alone."""
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    return ranges.distinct().join(F.broadcast(summaries), within).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners")
    )


def rolling_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per day with plays, the estimated distinct listeners of the week and of the four weeks that end with it."""
    summaries = write_daily_summaries(activity_log(spark, folder), scratch_path(spark, "daily_listeners"))
    days = summaries.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, WINDOWS))).alias("window_days"))
    ranges = days.select(F.date_sub("last_day", F.col("window_days") - 1).alias("first_day"), "last_day")
    found = listeners_of_ranges(summaries, ranges)
    return found.select(F.col("last_day").alias("day"), (F.date_diff("last_day", "first_day") + 1).alias("window_days"), "listeners")


def plays_by_level(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners by month, level and location, with every subtotal and the total.

    The fact is first counted per user, so that the eight levels are made from those
    counts and not from the plays.  The ``all_`` flags tell a subtotal from a missing value.
    """
    month = F.trunc(utc_date("start_time"), "month").alias("month")
    by_user = fact.groupBy(month, "level", "location", "user_id").agg(F.count("*").alias("plays"))
    splits = ("month", "level", "location")
    flags = [(F.grouping(c) == 1).alias(f"all_{c}s") for c in splits]
    counted = by_user.cube(*splits).agg(*flags, F.sum("plays").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    return counted.select(*splits, *[f"all_{c}s" for c in splits], "plays", "listeners").where("plays > 0")


def plays_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and listeners by month, level and location with all subtotals."""
    return plays_by_level(fact_rows(activity_log(spark, folder), song_catalog(spark, folder)))


PLAYS_WITH_SUBTOTALS_SQL = f"""
WITH fact AS (
  SELECT CAST(date_trunc('month', make_timestamp(start_time * 1000)) AS DATE) AS month, level, location, user_id
  FROM ({FACT_ROWS_SQL}) f)
SELECT month, level, location, grouping(month) = 1 AS all_months, grouping(level) = 1 AS all_levels,
       grouping(location) = 1 AS all_locations, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY CUBE (month, level, location) HAVING count(*) > 0
"""
