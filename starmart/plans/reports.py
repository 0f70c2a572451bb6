"""Reports over the star schema: the top-5 users and locations, and rollups of the fact.

Builders take the fact rows (``songplay`` without its key is enough for every
count) and dimensions as DataFrames.  Each ``*_SQL`` constant states the same
report in plain SQL over the ``activity_log`` and ``song_catalog`` tables;
where the result has ties, both sides break them the same way so the rows
are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import calendar_parts, utc_date, utc_hour, weekday_sunday0
from starmart.operators.aggregates import count_by, top_k, top_k_per_group
from starmart.plans import star
from starmart.plans.star import FACT_ROWS_SQL, USERS_SQL, artists_table, fact_rows, plays, songs_table, users_table
from starmart.sources.tables import activity_log, song_catalog


def top_users(fact: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most fact rows: first_name, last_name, cnt.

    The top ``k`` ids are taken before the join to users, so an id missing from
    users shortens the result.  The ``k`` rows are broadcast to the users scan.
    """
    top = top_k(count_by(fact, "user_id"), "cnt", k, ["user_id"])
    joined = users.join(F.broadcast(top), "user_id")
    return joined.orderBy(F.col("cnt").desc(), F.col("user_id").asc_nulls_last()).select(
        "first_name", "last_name", "cnt"
    )


def top_locations(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` play locations with the most fact rows: location, cnt (NULL is one group)."""
    return top_k(count_by(fact, "location"), "cnt", k, ["location"]).select("location", "cnt")


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` song ids with the most fact rows: song_id, cnt."""
    return top_k(count_by(fact, "song_id"), "cnt", k, ["song_id"]).select("song_id", "cnt")


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artist ids with the most fact rows, with their distinct listeners."""
    per_artist = fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("user_id").alias("listeners")
    )
    return top_k(per_artist, "cnt", k, ["artist_id"]).select("artist_id", "cnt", "listeners")


def plays_per_hour(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct listeners per UTC hour of day."""
    return (
        fact.select(utc_hour("start_time").alias("hour"), "user_id")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_per_weekday(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct listeners per UTC weekday (Sunday 0) and level at play time."""
    return (
        fact.select(weekday_sunday0(utc_date("start_time")).alias("weekday"), "level", "user_id")
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def level_mix_per_day(fact: DataFrame) -> DataFrame:
    """Per UTC day and level: plays, listeners and the level's share of the day's plays."""
    per_level = (
        fact.select(utc_date("start_time").alias("day"), "level", "user_id")
        .where(F.col("day").isNotNull())
        .groupBy("day", "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )
    # The window runs over the per-(day, level) counts, a few rows per day.
    day_total = F.sum("plays").over(Window.partitionBy("day"))
    return per_level.select("day", "level", "plays", "listeners", (F.col("plays") / day_total).alias("share"))


def plays_per_artist_location(fact_with_location: DataFrame) -> DataFrame:
    """Fact rows and distinct artists per matched catalog record's artist_location."""
    return fact_with_location.groupBy(F.col("catalog_artist_location").alias("artist_location")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("artist_id").alias("artists")
    )


def top_songs_per_month(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played song ids of each UTC calendar month, ranked 1..k."""
    day = utc_date("start_time")
    counts = (
        fact.select(F.year(day).alias("year"), F.month(day).alias("month"), "song_id")
        .where(F.col("year").isNotNull())
        .groupBy("year", "month", "song_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_k_per_group(counts, ["year", "month"], "cnt", k, ["song_id"])
    return ranked.select("year", "month", F.col("rank").cast("int"), "song_id", "cnt")


def enrich(fact: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each fact row with every songs row of its song_id, artists row of its artist_id, and its time row.

    The time dimension holds one row per play timestamp, and its hour and
    weekday are functions of that timestamp, so they are computed from the
    fact's own start_time instead of joining a table that grows with the log
    (a NULL start_time has no time row, so such fact rows are left out).
    """
    f = fact.where(F.col("start_time").isNotNull()).select("start_time", "user_id", "song_id", "artist_id")
    s = songs.select("song_id", "title", "year")
    a = artists.select("artist_id", "name")
    joined = f.join(s, "song_id").join(a, "artist_id")
    parts = calendar_parts("start_time")
    return joined.select(
        "start_time",
        "user_id",
        "song_id",
        "title",
        "year",
        "artist_id",
        "name",
        parts["hour"].alias("hour"),
        parts["weekday"].alias("weekday"),
    )


def _catalog_keys(catalog: DataFrame, with_ids: bool) -> DataFrame:
    c = catalog
    if with_ids:
        c = c.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    return c.select("title", "artist_name", "duration").distinct()


def catalog_coverage_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays matched by a catalog record with ids (each play once), and their share."""
    p = plays(events).where(F.col("ts").isNotNull()).select("ts", "song", "artist", "length")
    keys = _catalog_keys(catalog, with_ids=True).withColumn("_hit", F.lit(1))
    cond = (p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"]) & (p["length"] == keys["duration"])
    flagged = p.join(keys, cond, "left").select(utc_date("ts").alias("day"), F.coalesce("_hit", F.lit(0)).alias("_hit"))
    per_day = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("plays"), F.sum("_hit").cast("long").alias("matched"))
    return per_day.select("day", "plays", "matched", (F.col("matched") / F.col("plays")).alias("share"))


def _normalized(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (song, artist) pairs that no catalog record matches exactly, flagging near matches.

    ``near`` is true when a record has the same title and artist name once both
    sides are trimmed and lower-cased, whatever its duration.
    """
    p = plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select("song", "artist", "length")
    keys = _catalog_keys(catalog, with_ids=False)
    cond = (p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"]) & (p["length"] == keys["duration"])
    missed = p.join(keys, cond, "left_anti").groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    near = catalog.select(_normalized(F.col("title")).alias("_t"), _normalized(F.col("artist_name")).alias("_a")).distinct()
    near = near.where(F.col("_t").isNotNull() & F.col("_a").isNotNull()).withColumn("_near", F.lit(True))
    m = missed.select("*", _normalized(F.col("song")).alias("_ms"), _normalized(F.col("artist")).alias("_ma"))
    joined = m.join(near, (m["_ms"] == near["_t"]) & (m["_ma"] == near["_a"]), "left")
    return joined.select("song", "artist", "plays", F.coalesce("_near", F.lit(False)).alias("near"))


def _fact(with_location: bool = False) -> str:
    if not with_location:
        return FACT_ROWS_SQL
    return FACT_ROWS_SQL.replace("e.userAgent AS user_agent", "e.userAgent AS user_agent, s.artist_location")


TOP_USERS_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL}), users AS ({USERS_SQL}),
top AS (SELECT user_id, count(*) AS cnt FROM fact GROUP BY user_id
        ORDER BY cnt DESC, user_id NULLS LAST LIMIT 5)
SELECT u.first_name, u.last_name, t.cnt FROM top t JOIN users u ON u.user_id = t.user_id
ORDER BY t.cnt DESC, t.user_id
"""

TOP_LOCATIONS_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT location, count(*) AS cnt FROM fact GROUP BY location
ORDER BY cnt DESC, location NULLS LAST LIMIT 5
"""

TOP_SONGS_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT song_id, count(*) AS cnt FROM fact GROUP BY song_id
ORDER BY cnt DESC, song_id NULLS LAST LIMIT 10
"""

TOP_ARTISTS_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT artist_id, count(*) AS cnt, count(DISTINCT user_id) AS listeners FROM fact GROUP BY artist_id
ORDER BY cnt DESC, artist_id NULLS LAST LIMIT 10
"""

PLAYS_PER_HOUR_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT CAST((start_time // 3600000) % 24 AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM fact WHERE start_time IS NOT NULL GROUP BY 1
"""

PLAYS_PER_WEEKDAY_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT CAST(dayofweek(make_timestamp(start_time * 1000)) AS INTEGER) AS weekday, level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

LEVEL_MIX_PER_DAY_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL}),
per AS (SELECT CAST(make_timestamp(start_time * 1000) AS DATE) AS day, level, count(*) AS plays,
               count(DISTINCT user_id) AS listeners
        FROM fact WHERE start_time IS NOT NULL GROUP BY 1, 2)
SELECT day, level, plays, listeners, plays / sum(plays) OVER (PARTITION BY day) AS share FROM per
"""

PLAYS_PER_ARTIST_LOCATION_SQL = f"""
WITH fact AS ({_fact(with_location=True)})
SELECT artist_location, count(*) AS plays, count(DISTINCT artist_id) AS artists FROM fact GROUP BY 1
"""

TOP_SONGS_PER_MONTH_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL}),
counts AS (SELECT CAST(year(make_timestamp(start_time * 1000)) AS INTEGER) AS year,
                  CAST(month(make_timestamp(start_time * 1000)) AS INTEGER) AS month,
                  song_id, count(*) AS cnt
           FROM fact WHERE start_time IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY cnt DESC, song_id NULLS LAST) AS INTEGER) AS rank
           FROM counts)
SELECT year, month, rank, song_id, cnt FROM ranked WHERE rank <= 3
"""

ENRICH_SONGPLAY_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL}),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   CAST(artist_latitude AS DOUBLE) AS latitude, CAST(artist_longitude AS DOUBLE) AS longitude FROM song_catalog),
time AS (SELECT DISTINCT ts AS start_time,
                CAST(hour(make_timestamp((ts // 1000) * 1000000)) AS INTEGER) AS hour,
                CAST(dayofweek(make_timestamp((ts // 1000) * 1000000)) AS INTEGER) AS weekday
         FROM activity_log WHERE page = 'NextSong')
SELECT f.start_time, f.user_id, f.song_id, s.title, s.year, f.artist_id, a.name, t.hour, t.weekday
FROM fact f JOIN songs s ON s.song_id = f.song_id JOIN artists a ON a.artist_id = f.artist_id
JOIN time t ON t.start_time = f.start_time
"""

CATALOG_COVERAGE_DAILY_SQL = """
WITH p AS (SELECT * FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL),
flag AS (SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS day,
                EXISTS (SELECT 1 FROM song_catalog s WHERE s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
                        AND s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length) AS hit
         FROM p)
SELECT day, count(*) AS plays, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS matched,
       sum(CASE WHEN hit THEN 1 ELSE 0 END) / count(*) AS share
FROM flag GROUP BY day
"""

UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT song, artist, length FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
missed AS (SELECT song, artist, count(*) AS plays FROM p
           WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song
                             AND s.artist_name = p.artist AND s.duration = p.length)
           GROUP BY song, artist)
SELECT song, artist, plays,
       EXISTS (SELECT 1 FROM song_catalog s
               WHERE lower(regexp_replace(s.title, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.song, '^\\s+|\\s+$', '', 'g'))
                 AND lower(regexp_replace(s.artist_name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.artist, '^\\s+|\\s+$', '', 'g'))) AS near
FROM missed m
"""


# -- jobs over the input tables ------------------------------------------------


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return activity_log(spark, tables), song_catalog(spark, tables)


def top_users_report(spark: SparkSession, tables: str) -> DataFrame:
    """The five users with the most fact rows, with their newest names."""
    events, catalog = _inputs(spark, tables)
    return top_users(fact_rows(events, catalog), users_table(events))


def top_locations_report(spark: SparkSession, tables: str) -> DataFrame:
    """The five play locations with the most fact rows."""
    events, catalog = _inputs(spark, tables)
    return top_locations(fact_rows(events, catalog))


def top_k_songs_report(spark: SparkSession, tables: str) -> DataFrame:
    """The ten songs with the most fact rows."""
    events, catalog = _inputs(spark, tables)
    return top_songs(fact_rows(events, catalog))


def top_artists_report(spark: SparkSession, tables: str) -> DataFrame:
    """The ten artists with the most fact rows, with listener counts."""
    events, catalog = _inputs(spark, tables)
    return top_artists(fact_rows(events, catalog))


def plays_per_hour_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows and listeners per UTC hour of day."""
    events, catalog = _inputs(spark, tables)
    return plays_per_hour(fact_rows(events, catalog))


def plays_per_weekday_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows and listeners per weekday and level."""
    events, catalog = _inputs(spark, tables)
    return plays_per_weekday(fact_rows(events, catalog))


def level_mix_per_day_report(spark: SparkSession, tables: str) -> DataFrame:
    """Free and paid shares of each day's fact rows."""
    events, catalog = _inputs(spark, tables)
    return level_mix_per_day(fact_rows(events, catalog))


def plays_per_artist_location_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows by the matched artist's catalog location."""
    events, catalog = _inputs(spark, tables)
    return plays_per_artist_location(fact_rows(events, catalog, ("artist_location",)))


def top_songs_per_month_report(spark: SparkSession, tables: str) -> DataFrame:
    """The three most played songs of each month."""
    events, catalog = _inputs(spark, tables)
    return top_songs_per_month(fact_rows(events, catalog))


def enrich_songplay_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows joined to their song, artist and time dimension rows."""
    events, catalog = _inputs(spark, tables)
    return enrich(fact_rows(events, catalog), songs_table(catalog), artists_table(catalog))


def catalog_coverage_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each day's plays that the catalog matches."""
    events, catalog = _inputs(spark, tables)
    return catalog_coverage_daily(events, catalog)


def unmatched_plays_report(spark: SparkSession, tables: str) -> DataFrame:
    """Played tracks the catalog does not match, flagging near matches."""
    events, catalog = _inputs(spark, tables)
    return unmatched_plays(events, catalog)


def match_plays_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every play left-joined to its matching catalog rows, keeping plays that match nothing."""
    events, catalog = _inputs(spark, tables)
    return star.match_plays(events, catalog)
