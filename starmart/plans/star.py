"""The star schema: the songplay fact and the users, songs, artists and time dimensions.

Builders are pure functions from staging DataFrames to table DataFrames; they
read only staging, so the five are independent.  The ``*_SQL`` constants state
the same results in plain SQL over the ``activity_log`` and ``song_catalog``
tables, for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import strict_int, widen_float
from starmart.functions.time import calendar_parts
from starmart.operators.aggregates import latest_per_key, newest_first_parts, newest_of_equal, tie_break_desc
from starmart.operators.constraints import enforce
from starmart.operators.identity import with_dense_ids
from starmart.schemas import PLAY_PAGE, SONGPLAY_ID_ORDER, TABLES

FACT_COLUMNS = [c for c in TABLES["songplay"].columns if c != "songplay_id"]


def plays(events: DataFrame) -> DataFrame:
    """Log records that are song plays (page exactly ``NextSong``)."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def _match_condition(p: DataFrame, c: DataFrame) -> Column:
    # Exact match on title, artist name and 32-bit duration: no trimming or case folding.
    return (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]) & (p["length"] == c["duration"])


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play joined to each catalog record it matches, keeping plays that match nothing.

    Columns: ts, user_id, session_id, item_in_session, song, artist, length,
    song_id, artist_id and ``matched`` (true when any record matched, even one
    with NULL ids).
    """
    p = plays(events).select("ts", "userId", "sessionId", "itemInSession", "song", "artist", "length")
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id", F.lit(True).alias("_hit"))
    j = p.join(c, _match_condition(p, c), "left")
    return j.select(
        F.col("ts"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        F.col("song"),
        F.col("artist"),
        F.col("length"),
        F.col("song_id"),
        F.col("artist_id"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
    )


def _track_names(title: str, artist: str, duration: str) -> list[Column]:
    """Two hashes, 128 bits together, that stand for a track in joins; NULL if any of its three parts is."""
    parts = [F.col(title), F.col(artist), F.col(duration).cast("double")]
    whole = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return [
        F.when(whole, F.xxhash64(*parts)).alias("_track"),
        F.when(whole, F.xxhash64(F.lit(1), *parts)).alias("_track_too"),
    ]


def fact_rows(events: DataFrame, catalog: DataFrame, catalog_columns: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows without their key: plays paired with each matching catalog record whose ids are set.

    Repeated records on either side each count.  The catalog side is pruned to
    the columns the join needs (plus ``catalog_columns``, kept for reports on
    the matched record); adaptive execution broadcasts it when it is small and
    splits hot songs otherwise.  Then all plays are shuffled, so hashes go with
    them in place of the names of song and artist.
    """
    p = plays(events).select("ts", "userId", "level", "sessionId", "location", "userAgent", *_track_names("song", "artist", "length"))
    c = catalog.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).select(
        *_track_names("title", "artist_name", "duration"), "song_id", "artist_id", *[F.col(x).alias(f"catalog_{x}") for x in catalog_columns]
    )
    j = p.join(c, ["_track", "_track_too"])
    return j.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *[F.col(f"catalog_{x}") for x in catalog_columns],
    )


def usable_fact_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact rows that have a start time and a user."""
    return fact_rows(events, catalog).where(F.col("start_time").isNotNull() & F.col("user_id").isNotNull())


def numbered_fact(events: DataFrame, catalog: DataFrame, seed: int | Column = 0) -> DataFrame:
    """The fact rows with ``songplay_id`` numbered from ``seed`` in the fact's column order, unchecked."""
    return with_dense_ids(fact_rows(events, catalog), "songplay_id", SONGPLAY_ID_ORDER, seed=seed)


def songplay_table(events: DataFrame, catalog: DataFrame, seed: int | Column = 0) -> DataFrame:
    """The songplay fact with ``songplay_id`` numbered from ``seed`` in the fact's column order.

    A fact row with NULL start_time, user_id, song_id or artist_id fails the build.
    """
    rows = enforce(fact_rows(events, catalog), TABLES["songplay"], check_lengths=False)
    return with_dense_ids(rows, "songplay_id", SONGPLAY_ID_ORDER, seed=seed)


def users_table(events: DataFrame) -> DataFrame:
    """Each user's names, gender and level from its newest record on any page.

    ``''`` is a user of its own and NULL one group.  A NULL ts counts as newer
    than any value; among rows tied on ts the greatest values win (NULLs last),
    which makes the choice repeatable.  Records that say the same of a user are
    first reduced to the newest, so few are left to choose from.
    """
    values = ["firstName", "lastName", "gender", "level"]
    key = F.struct(*newest_first_parts("ts"), *tie_break_desc(*values))
    latest = latest_per_key(newest_of_equal(events, "ts", "userId", *values), "userId", key, values, ["first_name", "last_name", "gender", "level"])
    return latest.withColumnRenamed("userId", "user_id")


def songs_table(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows; a year that is not an integer fails."""
    return catalog.select(
        "song_id",
        "title",
        "artist_id",
        strict_int(F.col("year"), "songs.year").alias("year"),
        widen_float(F.col("duration")).alias("duration"),
    ).distinct()


def artists_table(catalog: DataFrame) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude) rows, coordinates widened to 64 bits."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        widen_float(F.col("artist_latitude")).alias("latitude"),
        widen_float(F.col("artist_longitude")).alias("longitude"),
    ).distinct()


def time_table(events: DataFrame) -> DataFrame:
    """Each distinct play timestamp (matched or not) with its UTC calendar parts."""
    stamps = plays(events).select(F.col("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return stamps.select("start_time", *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year", "weekday")])


FACT_ROWS_SQL = """
SELECT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM activity_log e
JOIN song_catalog s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong' AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
"""

SONGPLAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST, level NULLS LAST,
         song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST, location NULLS LAST,
         user_agent NULLS LAST) - 1 AS BIGINT) AS songplay_id, *
FROM ({FACT_ROWS_SQL}) fact
"""

USERS_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS FIRST,
             firstName DESC NULLS LAST, lastName DESC NULLS LAST,
             gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM activity_log) t
WHERE rn = 1
"""

SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration
FROM song_catalog
"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DOUBLE) AS latitude, CAST(artist_longitude AS DOUBLE) AS longitude
FROM song_catalog
"""

TIME_SQL = """
SELECT start_time,
       CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(week(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT start_time, make_timestamp((start_time // 1000) * 1000000) AS t
      FROM (SELECT DISTINCT ts AS start_time FROM activity_log WHERE page = 'NextSong') d) x
"""

MATCH_PLAYS_SQL = """
SELECT e.ts, e.userId AS user_id, e.sessionId AS session_id, e.itemInSession AS item_in_session,
       e.song, e.artist, e.length, s.song_id, s.artist_id, s.title IS NOT NULL AS matched
FROM (SELECT * FROM activity_log WHERE page = 'NextSong') e
LEFT JOIN song_catalog s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
"""
