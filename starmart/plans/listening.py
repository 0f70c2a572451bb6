"""Listening behaviour: skipped tracks, tracks played together, and the way from free to paid.

Builders take the activity log (laid out as ``staging_events``) as a DataFrame.
Each ``*_SQL`` constant states the same result in plain SQL over the
``activity_log`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.aggregates import distinct_parts
from starmart.operators.identity import with_dense_ids
from starmart.plans.activity import known_user
from starmart.plans.star import plays
from starmart.schemas import PLAY_PAGE
from starmart.session import stored
from starmart.sources.tables import activity_log

# A pair of tracks is reported when at least one session in this many holds both.
SESSIONS_PER_PAIR = 1000

# The steps from free to paid listening, in order: name, page, and level where it matters.
UPGRADE_STEPS = (
    ("free_play", PLAY_PAGE, "free"),
    ("upgrade_page", "Upgrade", None),
    ("upgrade_submitted", "Submit Upgrade", None),
    ("paid_play", PLAY_PAGE, "paid"),
)


def track_skips(events: DataFrame) -> DataFrame:
    """Per track, its plays, how many were cut short by the next play, and the seconds really heard.

    A play is skipped when the session's next play starts before the track's
    length is over.  Redelivered rows count once.  Rows are dealt by user and
    session, so a busy user's plays spread over many tasks.
    """
    usable = plays(events).where(
        known_user(events)
        & F.col("ts").isNotNull()
        & F.col("song").isNotNull()
        & F.col("artist").isNotNull()
        & F.col("sessionId").isNotNull()
        & (F.col("length") > 0)
        & (F.col("length") < F.lit(float("inf")))
    )
    rows = distinct_parts(usable, "userId", "sessionId", "ts", "song", "artist", "length", dealt_by=("userId", "sessionId"))
    rows = rows.withColumn("length", F.col("length").cast("double"))
    newest_first = Window.partitionBy("userId", "sessionId").orderBy(F.col("ts").desc())
    # Plays at one time share the next greater time: the first of them sees it, the others take it over.
    later = rows.withColumn("_before", F.lag("ts").over(newest_first))
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_ts = F.last(F.when(F.col("_before") != F.col("ts"), F.col("_before")), ignorenulls=True).over(so_far)
    # A gap beyond 64 bits is NULL, which like a missing next play means that the track was heard in full.
    gap = later.withColumn("_gap", F.try_subtract(next_ts, F.col("ts")).cast("double"))
    skipped = F.coalesce(F.col("_gap") / 1000 < F.col("length"), F.lit(False))
    # Milliseconds and lengths are added up apart, which is exact, so the order of the rows makes no difference.
    total = lambda when, value: F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0.0))
    return gap.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(skipped, F.lit(1))).alias("skips"),
        (total(skipped, "_gap") / 1000 + total(~skipped, "length")).alias("heard_seconds"),
    )


def tracks_together(events: DataFrame, sessions_per_pair: int = SESSIONS_PER_PAIR) -> DataFrame:
    """Pairs of tracks that at least one session in ``sessions_per_pair`` holds together, with their lift.

    A pair can't be more frequent than either of its tracks, so rare tracks go
    before any pair is formed.  What stays is at most ``sessions_per_pair``
    times the mean number of tracks in a session, and pairs are made of
    numbers, not of titles.
    """
    held = (
        plays(events)
        .where(known_user(events) & F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("sessionId").isNotNull())
        .select("userId", "sessionId", "song", "artist")
        .distinct()
    )
    held = stored(held, "session_tracks")
    total = held.select("userId", "sessionId").distinct().count()

    def frequent(count: Column) -> Column:
        return count * F.lit(sessions_per_pair) >= F.lit(total)

    tracks = held.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("track_sessions")).where(frequent(F.col("track_sessions")))
    # Numbers follow song, then artist, so the smaller number is the pair's first track.
    tracks = stored(with_dense_ids(tracks, "track", ("song", "artist")), "frequent_tracks")

    numbered = held.join(tracks, ["song", "artist"]).select("userId", "sessionId", "track")
    first = numbered.withColumnRenamed("track", "track_a")
    second = numbered.withColumnRenamed("track", "track_b")
    pairs = (
        first.join(second, ["userId", "sessionId"])
        .where(F.col("track_a") < F.col("track_b"))
        .groupBy("track_a", "track_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(frequent(F.col("sessions")))
    )

    def named(side: str) -> DataFrame:
        return tracks.select(
            F.col("track").alias(f"track_{side}"),
            F.col("song").alias(f"song_{side}"),
            F.col("artist").alias(f"artist_{side}"),
            F.col("track_sessions").cast("double").alias(f"_{side}"),
        )

    lift = F.col("sessions").cast("double") * F.lit(float(total)) / (F.col("_a") * F.col("_b"))
    return (
        pairs.join(named("a"), "track_a")
        .join(named("b"), "track_b")
        .select("song_a", "artist_a", "song_b", "artist_b", "sessions", lift.alias("lift"))
    )


def upgrade_steps(events: DataFrame) -> DataFrame:
    """How many users reach each step from free to paid listening, and their share of the step before.

    A user reaches a step at its first record after the step before was reached.
    """
    rows = events.where(known_user(events) & F.col("ts").isNotNull())
    reached = None
    for number, (_, page, level) in enumerate(UPGRADE_STEPS, start=1):
        at_step = rows.where(F.col("page") == page)
        if level is not None:
            at_step = at_step.where(F.col("level") == level)
        at_step = at_step.select("userId", "ts")
        if reached is None:
            reached = at_step.groupBy("userId").agg(F.min("ts").alias("t1"))
            continue
        before = f"t{number - 1}"
        in_order = at_step.join(reached.select("userId", before).where(F.col(before).isNotNull()), "userId")
        firsts = in_order.where(F.col("ts") > F.col(before)).groupBy("userId").agg(F.min("ts").alias(f"t{number}"))
        reached = reached.join(firsts, "userId", "left")
    numbers = range(1, len(UPGRADE_STEPS) + 1)
    counts = reached.agg(*[F.count(f"t{n}").alias(f"n{n}") for n in numbers])
    steps = F.array(*[
        F.struct(
            F.lit(n).alias("step_no"),
            F.lit(UPGRADE_STEPS[n - 1][0]).alias("step"),
            F.col(f"n{n}").alias("users"),
            (F.try_divide(F.col(f"n{n}"), F.col(f"n{n - 1}")) if n > 1 else F.lit(None).cast("double")).alias("share"),
        )
        for n in numbers
    ])
    return counts.select(F.inline(steps))


def track_skip_report(spark: SparkSession, tables: str) -> DataFrame:
    """Skips and heard seconds of every track in the activity log."""
    return track_skips(activity_log(spark, tables))


def tracks_played_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of tracks often played in one session, as a basis for playlists."""
    return tracks_together(activity_log(spark, tables))


def upgrade_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Users per step from free listening to paid listening."""
    return upgrade_steps(activity_log(spark, tables))


TRACK_SKIPS_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM activity_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
    AND sessionId IS NOT NULL AND userId <> '' AND length > 0 AND isfinite(length)),
stamps AS (
  SELECT userId, sessionId, ts, lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts) AS next_ts
  FROM (SELECT DISTINCT userId, sessionId, ts FROM p) d),
g AS (
  SELECT song, artist, CAST(length AS DOUBLE) AS length, CAST(next_ts - ts AS DOUBLE) AS ms, ms / 1000 AS gap
  FROM p JOIN stamps USING (userId, sessionId, ts))
SELECT song, artist, count(*) AS plays, count(*) FILTER (gap < length) AS skips,
       coalesce(sum(ms) FILTER (gap < length), 0) / 1000
         + coalesce(sum(length) FILTER (gap IS NULL OR gap >= length), 0) AS heard_seconds
FROM g GROUP BY song, artist
"""

TRACKS_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT userId, sessionId, song, artist FROM activity_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT userId, sessionId FROM held) s),
t AS (SELECT song, artist, count(*) AS c FROM held GROUP BY song, artist),
pairs AS (
  SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b, count(*) AS sessions
  FROM held a JOIN held b USING (userId, sessionId)
  WHERE a.song < b.song OR (a.song = b.song AND a.artist < b.artist)
  GROUP BY ALL)
SELECT song_a, artist_a, song_b, artist_b, sessions,
       CAST(sessions AS DOUBLE) * total / (CAST(ta.c AS DOUBLE) * tb.c) AS lift
FROM pairs
JOIN t ta ON ta.song = song_a AND ta.artist = artist_a
JOIN t tb ON tb.song = song_b AND tb.artist = artist_b, n
WHERE sessions * 1000 >= total
"""

UPGRADE_STEPS_SQL = """
WITH e AS (SELECT userId, ts, page, level FROM activity_log WHERE ts IS NOT NULL AND userId <> ''),
s1 AS (SELECT userId, min(ts) AS t FROM e WHERE page = 'NextSong' AND level = 'free' GROUP BY userId),
s2 AS (SELECT userId, min(ts) AS t FROM e JOIN s1 USING (userId) WHERE page = 'Upgrade' AND ts > t GROUP BY userId),
s3 AS (SELECT userId, min(ts) AS t FROM e JOIN s2 USING (userId) WHERE page = 'Submit Upgrade' AND ts > t GROUP BY userId),
s4 AS (SELECT userId, min(ts) AS t FROM e JOIN s3 USING (userId)
       WHERE page = 'NextSong' AND level = 'paid' AND ts > t GROUP BY userId),
c AS (SELECT 1 AS step_no, 'free_play' AS step, count(*) AS users FROM s1
      UNION ALL SELECT 2, 'upgrade_page', count(*) FROM s2
      UNION ALL SELECT 3, 'upgrade_submitted', count(*) FROM s3
      UNION ALL SELECT 4, 'paid_play', count(*) FROM s4)
SELECT step_no, step, users,
       CAST(users AS DOUBLE) / nullif(lag(users) OVER (ORDER BY step_no), 0) AS share
FROM c
"""
