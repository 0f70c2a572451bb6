"""Approximate reports: distinct counts from mergeable sketches, quantiles and heavy hitters.

* Distinct users use HyperLogLog sketches (``hll_sketch_agg``).  Sketches merge
  map-side, so a hot group costs one sketch per partition, and their exact
  list mode returns small counts exactly.  ``lgConfigK = 14`` gives a relative
  standard error of about 0.8%.
* Session-length quantiles use ``percentile_approx``, a mergeable quantile
  summary whose answer is always one of the input values.
* Heavy hitters use a Misra-Gries summary per partition (pandas inside each
  task), trimmed to ``k`` counters before the shuffle, so only
  ``k x partitions`` rows move however many tracks there are.  Each estimate
  undercounts by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.plans.activity import known_user
from starmart.plans.star import fact_rows, plays
from starmart.sources.tables import activity_log, song_catalog
from starmart.session import ship_with_tasks

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 2_000
HEAVY_HITTER_SUPPORT = 0.01
#: Counters that a task may hold for each one that it keeps.
MOST_COUNTERS = 25


def approx_distinct(column: str | F.Column, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``column``; the sketch skips empty strings."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day, the estimated distinct signed-in users."""
    rows = events.where(F.col("ts").isNotNull() & known_user(events))
    return rows.groupBy(utc_date("ts").alias("day")).agg(approx_distinct("userId").alias("active_users"))


def approx_listeners_per_song(fact: DataFrame) -> DataFrame:
    """Per song_id of the fact rows, the estimated distinct user_id values ('' counts as one)."""
    return fact.groupBy("song_id").agg(approx_distinct(F.concat(F.lit("u"), "user_id")).alias("listeners"))


def approx_session_length_quantiles(events: DataFrame) -> DataFrame:
    """p50, p90 and p99 of session length (last minus first ts, per userId and sessionId)."""
    sessions = (
        events.where(F.col("ts").isNotNull())
        .groupBy("userId", "sessionId")
        .agg((F.max("ts") - F.min("ts")).alias("length"))
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sessions.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def _reduce_counters(counts: Counter, k: int) -> Counter:
    """At most ``k`` of the counters, each less by the (k+1)-th largest count.

    That removes at least k + 1 times as many plays, so each track is undercounted
    by at most total / (k + 1) however often it is done.
    """
    most = counts.most_common(k + 1)
    cut = most[k][1] if len(most) > k else 0
    return Counter({track: count - cut for track, count in most if count > cut})


def _misra_gries(k: int):
    """A mapInPandas function emitting a partition's ``k`` Misra-Gries counters and its row total."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        total = 0
        for batch in batches:
            total += len(batch)
            counts.update(zip(batch["song"], batch["artist"], strict=True))
            # Reduced only once they are many, so that the work grows with the rows alone.
            if len(counts) > MOST_COUNTERS * k:
                counts = _reduce_counters(counts, k)
        rows = [(song, artist, count, 0) for (song, artist), count in _reduce_counters(counts, k).items()]
        rows.append((None, None, 0, total))
        yield pd.DataFrame(rows, columns=["song", "artist", "cnt", "total"]).astype({"cnt": "int64", "total": "int64"})

    return summarize


def approx_heavy_hitters(
    events: DataFrame, support: float = HEAVY_HITTER_SUPPORT, k: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Tracks (song, artist) of plays that each take at least ``support`` of all plays, with estimated plays.

    A track is returned when its estimate reaches ``(support - 1/(k+1)) * N``,
    so every track at ``support`` is found and every estimate lies within
    ``N / (k + 1)`` below its true count.
    """
    p = plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select("song", "artist")
    summary = p.mapInPandas(_misra_gries(k), "song string, artist string, cnt long, total long")
    merged = summary.groupBy("song", "artist").agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
    merged = merged.checkpoint(eager=True)
    n = merged.agg(F.sum("total")).first()[0] or 0
    floor = (support - 1.0 / (k + 1)) * n
    return merged.where(F.col("song").isNotNull() & (F.col("cnt") >= F.lit(floor)) & (F.col("cnt") > 0)).select(
        "song", "artist", F.col("cnt").alias("est_plays")
    )


def approx_daily_active_users_report(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    return approx_daily_active_users(activity_log(spark, tables))


def approx_listeners_per_song_report(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct listeners per song of the fact rows."""
    return approx_listeners_per_song(fact_rows(activity_log(spark, tables), song_catalog(spark, tables)))


def approx_session_length_quantiles_report(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of app session length."""
    return approx_session_length_quantiles(activity_log(spark, tables))


def approx_heavy_hitter_songs_report(spark: SparkSession, tables: str) -> DataFrame:
    """Played tracks with at least one percent of all plays."""
    return approx_heavy_hitters(activity_log(spark, tables))


ship_with_tasks(__name__)
