"""Activity-log analytics: page counts, daily users, sessions, per-user histories and transitions.

Builders take the activity log (laid out as ``staging_events``) as a DataFrame.
Counting reports are plain aggregations, combined map-side before the
shuffle, so the hot user costs one partial row per input partition.  Reports
that follow each user's rows in time order (ranks, gap sessions, level and
location histories, song transitions) use the skew-safe ordered scan of
:mod:`starmart.operators.sequence`, which never gathers one user into one task.

Each ``*_SQL`` constant states the same result in plain SQL over the
``activity_log`` table; where the result has ties that the report leaves
open, both sides break them the same way so the rows are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.time import utc_date, week_monday
from starmart.operators.aggregates import count_by, distinct_parts, latest_per_key, newest_first_parts, newest_of_equal
from starmart.operators.sequence import drop_slice_columns, scan, sorted_slices
from starmart.plans.star import FACT_ROWS_SQL, fact_rows, plays
from starmart.schemas import STAGING_EVENTS
from starmart.session import scratch_path
from starmart.sources.tables import activity_log, song_catalog

# Silence between two records of a user, in ms, that starts a new session.
SESSION_GAP_MS = 1_800_000
# Page value of a confirmed cancellation.
CANCEL_PAGE = "Cancellation Confirmation"

EVENT_COLUMNS = [f.name for f in STAGING_EVENTS.fields]


def known_user(events: DataFrame) -> Column:
    """Rows of a signed-in user: userId neither NULL nor ''."""
    return events["userId"].isNotNull() & (events["userId"] != F.lit(""))


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))


# -- counts per page and per day ------------------------------------------------


def events_by_page(events: DataFrame) -> DataFrame:
    """Rows per (page, auth); NULL is a value of its own."""
    return count_by(events, "page", "auth")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct signed-in users, and those among them with a play that day.

    Counted in two aggregations, (day, user) then day, instead of two
    distinct aggregates, which Spark would plan by copying every row per
    distinct expression.
    """
    per_user = (
        events.where(F.col("ts").isNotNull())
        .select(utc_date("ts").alias("day"), "userId", (F.col("page") == F.lit("NextSong")).alias("_play"))
        .groupBy("day", "userId")
        .agg(_count().alias("_n"), F.max(F.coalesce("_play", F.lit(False))).alias("_played"))
    )
    known = F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))
    return per_user.groupBy("day").agg(
        F.sum("_n").cast("long").alias("events"),
        _count(known).cast("long").alias("active_users"),
        _count(known & F.col("_played")).cast("long").alias("listening_users"),
    )


def page_views_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and page: rows and distinct signed-in users."""
    per_user = (
        events.where(F.col("ts").isNotNull())
        .select(utc_date("ts").alias("day"), "page", "userId")
        .groupBy("day", "page", "userId")
        .agg(_count().alias("_n"))
    )
    known = F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))
    return per_user.groupBy("day", "page").agg(
        F.sum("_n").cast("long").alias("views"), _count(known).cast("long").alias("users")
    )


def daily_listening_seconds(events: DataFrame) -> DataFrame:
    """Per UTC day and level at play time: plays, seconds played (64-bit sum of lengths) and listeners.

    Plays count whether or not the catalog knows the song.  Summed first per
    (day, level, user), so listeners need no distinct aggregate.
    """
    p = plays(events).where(F.col("ts").isNotNull())
    per_user = p.groupBy(utc_date("ts").alias("day"), "level", "userId").agg(
        _count().alias("_n"), F.sum(F.col("length").cast("double")).alias("_s")
    )
    known = F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))
    return per_user.groupBy("day", "level").agg(
        F.sum("_n").cast("long").alias("plays"),
        F.sum("_s").alias("seconds"),
        _count(known).cast("long").alias("listeners"),
    )


# -- per session and per user ---------------------------------------------------


def session_summary(events: DataFrame) -> DataFrame:
    """Per app session (userId, sessionId): first and last ts, duration, rows and plays."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            _count().alias("events"),
            _count(F.col("page") == F.lit("NextSong")).alias("plays"),
        )
        .select("user_id", "session_id", "first_ts", "last_ts",
                (F.col("last_ts") - F.col("first_ts")).alias("duration_ms"), "events", "plays")
    )


def listening_time(events: DataFrame) -> DataFrame:
    """Per signed-in user: plays, seconds listened (64-bit sum of lengths) and distinct tracks."""
    p = plays(events)
    return (
        p.where(known_user(p))
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            _count().alias("plays"),
            F.sum(F.col("length").cast("double")).alias("seconds"),
            F.countDistinct("song", "artist").alias("tracks"),
        )
    )


def repeat_listens(events: DataFrame) -> DataFrame:
    """Tracks (song, artist) each signed-in user played two or more times, with first and last ts."""
    p = plays(events)
    p = p.where(known_user(p) & p["song"].isNotNull() & p["artist"].isNotNull())
    return (
        p.groupBy(F.col("userId").alias("user_id"), "song", "artist")
        .agg(_count().alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("plays") >= 2)
    )


def first_play_per_user(events: DataFrame) -> DataFrame:
    """Each signed-in user's first play: its ts, song and artist.

    Among plays at the first ts the smallest (song, artist) is taken, NULLs first.
    """
    p = plays(events)
    p = p.where(known_user(p) & p["ts"].isNotNull())
    first = p.groupBy(F.col("userId").alias("user_id")).agg(F.min(F.struct("ts", "song", "artist")).alias("_f"))
    return first.select("user_id", F.col("_f.ts").alias("first_ts"), F.col("_f.song").alias("song"),
                        F.col("_f.artist").alias("artist"))


def user_top_artist(events: DataFrame) -> DataFrame:
    """Each signed-in user's most played artist and its plays; ties go to the greatest artist text."""
    p = plays(events)
    p = p.where(known_user(p) & p["artist"].isNotNull())
    per_artist = p.groupBy("userId", "artist").agg(_count().alias("plays"))
    best = per_artist.groupBy(F.col("userId").alias("user_id")).agg(F.max(F.struct("plays", "artist")).alias("_b"))
    return best.select("user_id", F.col("_b.artist").alias("artist"), F.col("_b.plays").alias("plays"))


def churned_users(events: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: first confirmation ts, level then, and plays before it.

    The level comes from a confirmation row at that ts; of several, the
    smallest level text.  Plays are joined to the one-row-per-user churn table,
    which is broadcast when its checked size allows.
    """
    signed = events.where(known_user(events))
    cancels = signed.where((F.col("page") == F.lit(CANCEL_PAGE)) & F.col("ts").isNotNull())
    churn = cancels.groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("_c")).select(
        "userId", F.col("_c.ts").alias("churn_ts"), F.col("_c.level").alias("level")
    )
    p = plays(signed).where(F.col("ts").isNotNull()).select("userId", "ts")
    before = p.join(churn.select("userId", "churn_ts"), "userId").where(F.col("ts") < F.col("churn_ts"))
    counts = before.groupBy("userId").agg(_count().alias("plays_before"))
    return churn.join(counts, "userId", "left").select(
        F.col("userId").alias("user_id"), "churn_ts", "level",
        F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
    )


def registration_cohort_retention(events: DataFrame) -> DataFrame:
    """Per registration week (Monday, UTC) and week offset: users of the cohort with a play, and cohort size.

    A user's registration is its smallest one.  Plays are first reduced to
    distinct (user, play week), so the hot user contributes one row per week.
    """
    signed = events.where(known_user(events))
    reg_day = F.date_from_unix_date(F.floor(F.col("_reg") / F.lit(86_400_000)).cast("int"))
    cohorts = (
        signed.where(F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("_reg"))
        .select("userId", week_monday(reg_day).alias("cohort_week"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(_count().alias("cohort_size"))
    weeks = (
        plays(signed).where(F.col("ts").isNotNull())
        .select("userId", week_monday(utc_date("ts")).alias("_play_week"))
        .distinct()
    )
    active = weeks.join(cohorts, "userId").select(
        "cohort_week", (F.datediff("_play_week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset")
    )
    per_offset = active.groupBy("cohort_week", "week_offset").agg(_count().alias("users"))
    return per_offset.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


def null_profile(events: DataFrame) -> DataFrame:
    """Per column of the log: NULL rows, '' rows (string columns only) and distinct non-NULL values.

    NULLs and empties are counted in one pass; distinct values are counted on
    (column, value) pairs, each value as its exact text (a 32-bit float's text
    identifies its value), combined map-side.
    """
    fields = events.schema.fields
    counts = events.agg(
        *[_count(F.col(f.name).isNull()).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[
            (_count(F.col(f.name) == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")).alias(f"e_{i}")
            for i, f in enumerate(fields)
        ],
    )
    per_column = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{i}").alias("nulls"), F.col(f"e_{i}").alias("empties"))
            for i, f in enumerate(fields)
        ])).alias("_c")
    ).select("_c.*")
    pairs = events.select(
        F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
            for f in fields
        ])).alias("_p")
    ).select("_p.*").where(F.col("value").isNotNull())
    distinct_values = pairs.distinct().groupBy("column_name").agg(_count().alias("distinct_values"))
    return per_column.join(distinct_values, "column_name", "left").select(
        "column_name", "nulls", "empties", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )


def latest_event(events: DataFrame) -> DataFrame:
    """Each userId's newest row, whole: greatest ts (NULL first), then sessionId, then itemInSession.

    Rows tied on those are told apart by the remaining columns (greatest
    first, NULLs first), so the choice is repeatable.  Whole rows are compared
    only among those at their user's greatest ts.
    """
    newest = newest_of_equal(events, "ts", "userId").toDF("_user", "_ts")
    events = events.join(newest, events["userId"].eqNullSafe(newest["_user"]) & events["ts"].eqNullSafe(newest["_ts"]), "left_semi")
    rest = [c for c in EVENT_COLUMNS if c not in ("ts", "sessionId", "itemInSession", "userId")]
    order = F.struct(*newest_first_parts("ts", "sessionId", "itemInSession"),
                     *[p for c in rest for p in (F.col(c).isNull(), F.col(c))])
    others = [c for c in EVENT_COLUMNS if c != "userId"]
    latest = latest_per_key(events, "userId", order, others)
    return latest.select(*EVENT_COLUMNS)


def _newest_first_order(columns: list[str]) -> list[Column]:
    order = [F.col(c).desc_nulls_first() for c in ("ts", "sessionId", "itemInSession")]
    return order + [F.col(c).asc_nulls_last() for c in columns if c not in ("ts", "sessionId", "itemInSession", "userId")]


def rank_recent(events: DataFrame) -> DataFrame:
    """Every row with row_num, its position within its userId from newest to oldest."""
    sliced = sorted_slices(events, ["userId"], _newest_first_order(EVENT_COLUMNS))
    return drop_slice_columns(scan(sliced, ["userId"], row_number="row_num")).select(*EVENT_COLUMNS, "row_num")


def numbered_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Signed-in rows with ts as ``userId, ts, _play, _session``: the user's gap session number of each row.

    The previous ts of each row marks session starts; a running count of
    those starts then numbers every row's session.  Both are ordered scans
    over the same sorted slices, with the marked rows checkpointed between.
    """
    rows = events.where(known_user(events) & F.col("ts").isNotNull()).select(
        "userId", "ts", (F.col("page") == F.lit("NextSong")).alias("_play")
    )
    sliced = sorted_slices(rows, ["userId"], [F.col("ts").asc()])
    with_prev = scan(sliced, ["userId"], previous=["ts"])
    starts = with_prev.select(
        *sliced.columns,
        (F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > F.lit(gap_ms))).cast("long").alias("_new"),
    ).checkpoint(eager=True)
    numbered = scan(starts, ["userId"], running_sum=["_new"])
    return numbered.select("userId", "ts", "_play", F.col("sum__new").alias("_session"))


def gap_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per signed-in user, sessions split where ts jumps by more than ``gap_ms``: start, end, rows, plays."""
    return numbered_sessions(events, gap_ms).groupBy(F.col("userId").alias("user_id"), "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), _count().alias("events"),
        _count(F.col("_play")).alias("plays"),
    ).drop("_session")


def songplay_sessions(events: DataFrame, catalog: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The fact rows, each with the start of its user's gap session at play time.

    Sessions come from all of the user's rows, any page.  Rows at one ts of a
    user share a session, so (user, ts) maps to one session start, joined to
    the fact on user_id and start_time; a fact row of an anonymous or
    unknown user gets NULL.
    """
    numbered = numbered_sessions(events, gap_ms)
    starts = numbered.groupBy("userId", "_session").agg(F.min("ts").alias("session_start"))
    labels = numbered.where("_play").select("userId", "ts", "_session").join(starts, ["userId", "_session"]).select(
        F.col("userId").alias("user_id"), F.col("ts").alias("start_time"), "session_start"
    )
    # dealt out as the join with the fact needs them, so that finding the distinct ones takes no shuffle of its own
    labels = labels.repartition("user_id", "start_time").distinct()
    fact = fact_rows(events, catalog)
    return fact.join(labels, ["user_id", "start_time"], "left").select(*fact.columns, "session_start")


def user_level_history(events: DataFrame) -> DataFrame:
    """Each signed-in user's free/paid periods: level, valid_from, valid_to (next period's start) and is_current."""
    rows = events.where(known_user(events) & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        "userId", "ts", "level"
    )
    sliced = sorted_slices(rows, ["userId"], [F.col("ts").asc(), F.col("level").asc()])
    with_prev = scan(sliced, ["userId"], previous=["level"])
    starts = (
        with_prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
        .drop("prev_level")
        .checkpoint(eager=True)
    )
    periods = scan(starts, ["userId"], following=["ts"])
    return periods.select(
        F.col("userId").alias("user_id"),
        F.col("ts").alias("valid_from"),
        "level",
        F.col("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
    )


def user_location_changes(events: DataFrame) -> DataFrame:
    """Each change of a signed-in user's reported location: when, from what and to what."""
    rows = events.where(known_user(events) & F.col("ts").isNotNull() & F.col("location").isNotNull()).select(
        "userId", "ts", "location"
    )
    sliced = sorted_slices(rows, ["userId"], [F.col("ts").asc(), F.col("location").asc()])
    with_prev = scan(sliced, ["userId"], previous=["location"])
    return with_prev.where(F.col("prev_location").isNotNull() & (F.col("prev_location") != F.col("location"))).select(
        F.col("userId").alias("user_id"),
        F.col("ts").alias("changed_at"),
        F.col("prev_location").alias("old_location"),
        F.col("location").alias("new_location"),
    )


def session_transitions(events: DataFrame) -> DataFrame:
    """Pairs of consecutive plays within each (userId, sessionId): from-track and to-track per row.

    Distinct play rows with ts, song and artist set, ordered by ts, then
    itemInSession (NULLs last), then song and artist.
    """
    p = plays(events).where(F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    rows = distinct_parts(p, "userId", "sessionId", "ts", "itemInSession", "song", "artist", dealt_by=("userId", "sessionId"))
    order = [F.col("ts").asc(), F.col("itemInSession").asc_nulls_last(), F.col("song").asc(), F.col("artist").asc()]
    sliced = sorted_slices(rows, ["userId", "sessionId"], order)
    nexts = scan(sliced, ["userId", "sessionId"], following=["song", "artist"])
    return nexts.where(F.col("next_song").isNotNull()).select(
        F.col("song").alias("from_song"),
        F.col("artist").alias("from_artist"),
        F.col("next_song").alias("to_song"),
        F.col("next_artist").alias("to_artist"),
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """How often each track follows each other track within a session."""
    return count_by(session_transitions(events), "from_song", "from_artist", "to_song", "to_artist")


# -- plain SQL statements of the same results ----------------------------------

KNOWN = "userId IS NOT NULL AND userId <> ''"
UTC_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"

COUNT_EVENTS_BY_PAGE_SQL = "SELECT page, auth, count(*) AS cnt FROM activity_log GROUP BY page, auth"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {UTC_DAY} AS day, count(*) AS events,
       count(DISTINCT CASE WHEN {KNOWN} THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN {KNOWN} AND page = 'NextSong' THEN userId END) AS listening_users
FROM activity_log WHERE ts IS NOT NULL GROUP BY 1
"""

PAGE_VIEWS_DAILY_SQL = f"""
SELECT {UTC_DAY} AS day, page, count(*) AS views,
       count(DISTINCT CASE WHEN {KNOWN} THEN userId END) AS users
FROM activity_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_LISTENING_SECONDS_SQL = f"""
SELECT {UTC_DAY} AS day, level, count(*) AS plays, sum(CAST(length AS DOUBLE)) AS seconds,
       count(DISTINCT CASE WHEN {KNOWN} THEN userId END) AS listeners
FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       max(ts) - min(ts) AS duration_ms, count(*) AS events,
       count(CASE WHEN page = 'NextSong' THEN 1 END) AS plays
FROM activity_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LISTENING_TIME_SQL = f"""
SELECT userId AS user_id, count(*) AS plays, sum(CAST(length AS DOUBLE)) AS seconds,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN row(song, artist) END) AS tracks
FROM activity_log WHERE page = 'NextSong' AND {KNOWN} GROUP BY 1
"""

REPEAT_LISTENS_SQL = f"""
SELECT userId AS user_id, song, artist, count(*) AS plays, min(ts) AS first_ts, max(ts) AS last_ts
FROM activity_log
WHERE page = 'NextSong' AND {KNOWN} AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

FIRST_PLAY_SQL = f"""
SELECT user_id, first_ts, song, artist FROM (
  SELECT userId AS user_id, ts AS first_ts, song, artist,
         row_number() OVER (PARTITION BY userId ORDER BY ts, song NULLS FIRST, artist NULLS FIRST) AS rn
  FROM activity_log WHERE page = 'NextSong' AND {KNOWN} AND ts IS NOT NULL) t
WHERE rn = 1
"""

USER_TOP_ARTIST_SQL = f"""
SELECT user_id, artist, plays FROM (
  SELECT userId AS user_id, artist, count(*) AS plays,
         row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, artist DESC) AS rn
  FROM activity_log WHERE page = 'NextSong' AND {KNOWN} AND artist IS NOT NULL
  GROUP BY userId, artist) t
WHERE rn = 1
"""

CHURNED_USERS_SQL = f"""
WITH c AS (
  SELECT userId, ts AS churn_ts, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts, level NULLS FIRST) AS rn
  FROM activity_log WHERE {KNOWN} AND page = '{CANCEL_PAGE}' AND ts IS NOT NULL)
SELECT c.userId AS user_id, c.churn_ts, c.level,
       (SELECT count(*) FROM activity_log p
        WHERE p.userId = c.userId AND p.page = 'NextSong' AND p.ts < c.churn_ts) AS plays_before
FROM c WHERE rn = 1
"""

REGISTRATION_COHORT_SQL = f"""
WITH cohorts AS (
  SELECT userId,
         CAST(date_trunc('week', make_timestamp(CAST(floor(min(registration) / 86400000) AS BIGINT) * 86400000000)) AS DATE) AS cohort_week
  FROM activity_log WHERE {KNOWN} AND registration IS NOT NULL GROUP BY userId),
weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS play_week
  FROM activity_log WHERE {KNOWN} AND page = 'NextSong' AND ts IS NOT NULL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((w.play_week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS users, s.cohort_size
FROM weeks w JOIN cohorts c ON c.userId = w.userId JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

_PROFILE_PARTS = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE \"{f.name}\" = '') AS empties, " if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT) AS empties, ")
    + f"count(DISTINCT \"{f.name}\") AS distinct_values FROM activity_log"
    for f in STAGING_EVENTS.fields
)
STAGING_NULL_PROFILE_SQL = _PROFILE_PARTS

_REST = [c for c in EVENT_COLUMNS if c not in ("ts", "sessionId", "itemInSession", "userId")]
_NEWEST_ORDER = "ts DESC NULLS FIRST, sessionId DESC NULLS FIRST, itemInSession DESC NULLS FIRST, " + ", ".join(
    f'"{c}" ASC NULLS LAST' for c in _REST
)
_COLS = ", ".join(f'"{c}"' for c in EVENT_COLUMNS)

_LATEST_ORDER = "ts DESC NULLS FIRST, sessionId DESC NULLS FIRST, itemInSession DESC NULLS FIRST, " + ", ".join(
    f'"{c}" DESC NULLS FIRST' for c in _REST
)

LATEST_EVENT_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY {_LATEST_ORDER}) AS rn FROM activity_log) t
WHERE rn = 1
"""

RANK_RECENT_SQL = f"""
SELECT {_COLS}, CAST(row_number() OVER (PARTITION BY userId ORDER BY {_NEWEST_ORDER}) AS INTEGER) AS row_num
FROM activity_log
"""

GAP_SESSIONS_SQL = f"""
WITH r AS (
  SELECT userId, ts, page = 'NextSong' AS play,
         lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts
  FROM activity_log WHERE {KNOWN} AND ts IS NOT NULL),
s AS (SELECT *, max(CASE WHEN prev_ts IS NULL OR ts - prev_ts > {SESSION_GAP_MS} THEN ts END)
                  OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
      FROM r)
SELECT userId AS user_id, session_start, max(ts) AS session_end, count(*) AS events,
       count(CASE WHEN play THEN 1 END) AS plays
FROM s GROUP BY 1, 2
"""

SONGPLAY_SESSIONS_SQL = f"""
WITH r AS (
  SELECT userId, ts, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts
  FROM activity_log WHERE {KNOWN} AND ts IS NOT NULL),
s AS (SELECT userId, ts, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > {SESSION_GAP_MS} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM r),
starts AS (SELECT userId, session, min(ts) AS session_start FROM s GROUP BY 1, 2),
labels AS (SELECT DISTINCT s.userId, s.ts, starts.session_start FROM s JOIN starts USING (userId, session)),
fact AS ({FACT_ROWS_SQL})
SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent,
       l.session_start
FROM fact f LEFT JOIN labels l ON l.userId = f.user_id AND l.ts = f.start_time
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (
  SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev_level
  FROM activity_log WHERE {KNOWN} AND ts IS NOT NULL AND level IS NOT NULL),
p AS (SELECT userId, ts, level FROM r WHERE prev_level IS NULL OR prev_level <> level)
SELECT userId AS user_id, ts AS valid_from, level,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) IS NULL AS is_current
FROM p
"""

USER_LOCATION_CHANGES_SQL = f"""
WITH r AS (
  SELECT userId, ts, location, lag(location) OVER (PARTITION BY userId ORDER BY ts, location) AS prev_location
  FROM activity_log WHERE {KNOWN} AND ts IS NOT NULL AND location IS NOT NULL)
SELECT userId AS user_id, ts AS changed_at, prev_location AS old_location, location AS new_location
FROM r WHERE prev_location IS NOT NULL AND prev_location <> location
"""

SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log
           WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT song AS from_song, artist AS from_artist,
             lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS LAST, song, artist))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS cnt FROM t
WHERE to_song IS NOT NULL GROUP BY 1, 2, 3, 4
"""


# -- jobs over the input tables ------------------------------------------------


def count_events_by_page_report(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows per page and auth state."""
    return events_by_page(activity_log(spark, tables))


def daily_active_users_report(spark: SparkSession, tables: str) -> DataFrame:
    """Active and listening users per UTC day."""
    return daily_active_users(activity_log(spark, tables))


def page_views_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct users per UTC day and page."""
    return page_views_daily(activity_log(spark, tables))


def daily_listening_seconds_report(spark: SparkSession, tables: str) -> DataFrame:
    """Plays, seconds played and listeners per UTC day and level."""
    return daily_listening_seconds(activity_log(spark, tables))


def session_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    """Start, end, length, rows and plays of each app session."""
    return session_summary(activity_log(spark, tables))


def listening_time_report(spark: SparkSession, tables: str) -> DataFrame:
    """Plays, seconds and distinct tracks per user."""
    return listening_time(activity_log(spark, tables))


def repeat_listens_report(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks each user played more than once."""
    return repeat_listens(activity_log(spark, tables))


def first_play_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's first play."""
    return first_play_per_user(activity_log(spark, tables))


def user_top_artist_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's most played artist."""
    return user_top_artist(activity_log(spark, tables))


def churned_users_report(spark: SparkSession, tables: str) -> DataFrame:
    """Users who confirmed a cancellation, with their plays before it."""
    return churned_users(activity_log(spark, tables))


def registration_cohort_report(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly retention of registration cohorts."""
    return registration_cohort_retention(activity_log(spark, tables))


def staging_null_profile_report(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs, empty strings and distinct values of every log column."""
    return null_profile(activity_log(spark, tables))


def latest_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's newest log row, whole."""
    return latest_event(activity_log(spark, tables))


def rank_recent_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's rows numbered from newest to oldest."""
    return rank_recent(activity_log(spark, tables))


def gap_sessions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions separated by more than 30 minutes of silence."""
    return gap_sessions(activity_log(spark, tables))


def songplay_sessions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows labelled with the start of their 30-minute gap session."""
    return songplay_sessions(activity_log(spark, tables), song_catalog(spark, tables))


def user_level_history_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write each user's free and paid periods, the newest marked current, and return the written table."""
    path = scratch_path(spark, "user_level_history")
    user_level_history(activity_log(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_location_changes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each change of a user's reported location."""
    return user_location_changes(activity_log(spark, tables))


def song_transitions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of one track following another within a session."""
    return song_transitions(activity_log(spark, tables))
