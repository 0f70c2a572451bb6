"""What held at a moment of the log: who was listening, which track was playing, what was known of a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import MS_PER_DAY, floor_div, utc_date
from starmart.operators.running import running
from starmart.plans.activity import known_user
from starmart.plans.star import plays
from starmart.plans.star_versions import open_tables, parsed_lines
from starmart.schemas import PLAY_PAGE
from starmart.session import Scratch, scratch_path, stored
from starmart.sources import log_json
from starmart.sources.tables import activity_log, log_lines

#: No play lasts longer than this many milliseconds, some 30,000 years.
LONGEST_PLAY = 10**15


def peak_listeners(events: DataFrame) -> DataFrame:
    """Per UTC date on which a play starts, the most users listening at one moment, and the first such moment.

    A play lasts from its ts for its length.  Of a user's plays that overlap, each
    counts only for the time that no earlier one covers, so the user counts once.
    """
    length = F.col("length").cast("double")
    known = plays(events).where(known_user(events) & F.col("ts").isNotNull() & (length > 0) & ~F.isnan(length) & (length < float("inf")))
    lasting = known.select("userId", "ts", (F.col("ts") + F.least(F.floor(length * 1000), F.lit(LONGEST_PLAY))).alias("end"))
    scratch = Scratch(events.sparkSession)
    lasting = lasting.groupBy("userId", "ts").agg(F.max("end").alias("end"))
    covered = running(lasting, ["userId"], ["ts"], {"covered": "end"}, "max", scratch, before=True)
    start = F.greatest("ts", "covered")
    midnight = floor_div(F.col("ts"), MS_PER_DAY) * MS_PER_DAY
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    changes = F.when(F.col("end") > start, F.array(change(start, 1), change(F.col("end"), -1), change(midnight, 0))).otherwise(F.array(change(midnight, 0)))
    moments = covered.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"))
    counted = running(moments, [], ["at"], {"listening": "change"}, "sum", scratch)
    days = lasting.select(utc_date("ts").alias("day")).distinct()
    peak = F.max(F.struct("listening", (-F.col("at")).alias("before")))
    peaks = counted.groupBy(utc_date("at").alias("day")).agg(peak.alias("peak")).join(days, "day", "left_semi")
    found = stored(peaks.select("day", F.col("peak.listening").alias("peak_listeners"), (-F.col("peak.before")).alias("peak_at")), "peak-listeners")
    scratch.clear()
    return found


def peak_listeners_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of simultaneous listeners of each day and when it was first reached."""
    return peak_listeners(activity_log(spark, folder))


#: The pages on which a listener rates the track that plays, and the columns that count them.
RATINGS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def feedback(events: DataFrame) -> DataFrame:
    """Ratings per track: each belongs to the last play before it in the same session of the same user.

    Of several plays at that place the greatest (song, artist) counts; without a
    named one the rating counts nowhere.  Repeated ratings count once.
    """
    placed = events.where(known_user(events) & F.col("ts").isNotNull() & F.col("itemInSession").isNotNull() & F.col("sessionId").isNotNull())
    placed = placed.where(F.col("page").isin(PLAY_PAGE, *RATINGS))
    track = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    play = F.max(F.when(F.col("page") == PLAY_PAGE, F.struct("ts", "itemInSession", track.alias("track"))))
    rated = [F.max((F.col("page") == page).cast("int")).alias(name) for page, name in RATINGS.items()]
    places = placed.groupBy("userId", "sessionId", "ts", "itemInSession").agg(play.alias("play"), *rated)
    scratch = Scratch(events.sparkSession)
    playing = running(places, ["userId", "sessionId"], ["ts", "itemInSession"], {"playing": "play"}, "max", scratch, before=True)
    given = playing.where(" + ".join(RATINGS.values()) + " > 0").where(F.col("playing.track").isNotNull())
    found = given.groupBy("playing.track.song", "playing.track.artist").agg(*[F.sum(name).alias(name) for name in RATINGS.values()])
    found = stored(found, "track-feedback")
    scratch.clear()
    return found


def track_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Thumbs up, thumbs down and playlist additions of each rated track."""
    return feedback(activity_log(spark, folder))


DETAILS = ("firstName", "lastName", "gender", "level", "location", "userAgent")


def fill_details(delivered: DataFrame, earlier: DataFrame) -> DataFrame:
    """Delivered log records, their missing user details filled with what was last known of the user at their ts.

    Each detail comes from the newest record up to then that has it, delivered or
    earlier; of several at that ts the greatest value counts.  The log is first reduced
    to the users who lack something and to one row for each ts, then read once in order.
    """
    lacking = F.greatest(*[F.col(d).isNull() for d in DETAILS]) & F.col("ts").isNotNull() & known_user(delivered)
    lacking = F.coalesce(lacking, F.lit(False))
    scratch = Scratch(delivered.sparkSession)
    columns = ["userId", "ts", *DETAILS]
    told = delivered.select(columns).unionByName(earlier.select(columns)).where("ts is not null")
    told = told.join(delivered.where(lacking).select("userId").distinct(), "userId", "left_semi")
    last = [F.max(d).alias(d) for d in DETAILS]
    # dealt out before they are grouped, so that a task sorts its share of the users' records and not all that it reads
    known = told.repartition("userId", "ts").groupBy("userId", "ts").agg(*last).select("userId", "ts", *[F.when(F.col(d).isNotNull(), F.struct("ts", F.col(d).alias("value"))).alias(d) for d in DETAILS])
    known = running(known, ["userId"], ["ts"], {f"_{d}": d for d in DETAILS}, "max", scratch).select("userId", "ts", *[f"_{d}" for d in DETAILS])
    filled = delivered.where(lacking).join(known, ["userId", "ts"], "left")
    filled = filled.select(*[F.coalesce(c, f"_{c}.value").alias(c) if c in DETAILS else F.col(c) for c in delivered.columns])
    complete = stored(delivered.where(~lacking).unionByName(filled), "complete-records")
    scratch.clear()
    return complete


def fill_missing_user_details(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the raw log's records with details from the earlier log, and stage them as one delivery."""
    tables, scratch = open_tables(spark, scratch_path(spark, "completed")), Scratch(spark)
    tables.commit("loaded", {"staging_events": activity_log(spark, folder)})
    good, bad = parsed_lines(log_lines(spark, folder), scratch)
    complete = fill_details(good, tables.table("staging_events"))
    tables.commit("delivery", {"staging_events": complete.select(*log_json.STAGING_COLUMNS), "log_quarantine": bad})
    scratch.clear()
    names = {"userId": "user_id", "firstName": "first_name", "lastName": "last_name", "userAgent": "user_agent"}
    return complete.select("file_path", "line_no", "ts", *[F.col(c).alias(names.get(c, c)) for c in ("userId", *DETAILS)])
