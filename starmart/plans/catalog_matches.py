"""Catalog songs that unmatched plays probably meant, found without comparing every play with every song.

Song and artist are joined to one text.  Two texts at most two edits apart keep one of
three segments unchanged, so each catalog text is filed under its three segments and
each played text is looked up under the substrings that could be one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.reports import unmatched_plays
from starmart.sources.tables import activity_log, song_catalog

MOST_EDITS = 2
_BETWEEN = "\x1f"


def _plain(text: str) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _segment(text: Column, length: Column, number: int, shift: int) -> Column:
    """The name of a segment of a text of ``length``, taken ``shift`` letters later."""
    begin, end = (F.floor(length * k / (MOST_EDITS + 1)).cast("int") for k in (number, number + 1))
    fits = (begin + shift >= 0) & (end + shift <= F.length(text)) & (length > 0)
    return F.when(fits, F.xxhash64(length, F.lit(number), F.substring(text, begin + shift + 1, end - begin)))


def _own(text: Column) -> Column:
    return F.array(*[_segment(text, F.length(text), k, 0) for k in range(MOST_EDITS + 1)])


def _possible(text: Column) -> Column:
    """Segments of all texts within reach; the edits before and after a segment bound how far it may have moved."""
    found = []
    for longer in range(-MOST_EDITS, MOST_EDITS + 1):
        for k in range(MOST_EDITS + 1):
            for shift in range(max(-k, longer - (MOST_EDITS - k)), min(k, longer + (MOST_EDITS - k)) + 1):
                found.append(_segment(text, F.length(text) - longer, k, shift))
    return F.array_distinct(F.array_compact(F.array(*found)))


def suggest(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each (song, artist, plays) beside every catalog (title, artist_name) at most ``MOST_EDITS`` edits away in both together.

    White space at the ends and upper case don't count.  Returns song, artist, title,
    artist_name, edits and plays.
    """
    played = unmatched.select("song", "artist", "plays", _plain("song").alias("_song"), _plain("artist").alias("_artist"))
    songs = catalog.select("title", "artist_name").dropna().distinct().select("*", _plain("title").alias("_title"), _plain("artist_name").alias("_name"))
    text = lambda a, b: F.concat(a, F.lit(_BETWEEN), b)
    played = played.withColumn("segment", F.explode(_possible(text("_song", "_artist"))))
    songs = songs.withColumn("segment", F.explode(_own(text("_title", "_name"))))
    by_song = F.levenshtein("_song", "_title", MOST_EDITS)
    by_artist = F.levenshtein("_artist", "_name", MOST_EDITS)
    near = played.join(songs, "segment").withColumn("edits", F.when((by_song >= 0) & (by_artist >= 0), by_song + by_artist))
    return near.where(F.col("edits") <= MOST_EDITS).select("song", "artist", "title", "artist_name", "edits", "plays").distinct()


def suggest_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog songs whose title and artist are nearly those of plays that match nothing."""
    catalog = song_catalog(spark, folder)
    return suggest(unmatched_plays(activity_log(spark, folder), catalog).select("song", "artist", "plays"), catalog)
