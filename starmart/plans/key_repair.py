"""Making the declared primary keys of the star tables hold, so that joins neither lose nor double plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse_jobs import load_usable_warehouse
from starmart.schemas import SONGPLAY_ID_ORDER, TABLES
from starmart.sources.warehouse import Warehouse


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows without a key go; those that share one become one, with a value in each column that any of them has.

    Of several values the greatest is taken, which no row order changes; NULL and '' are smaller than any other text.
    """
    others = [F.max(c).alias(c) for c in rows.columns if c != key]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*others).select(*rows.columns)


def repair_keys(wh: Warehouse) -> None:
    """Let every declared key of the stored star tables hold; doing it again changes nothing.

    Fact rows that differ in their id alone become one, which keeps the smallest id.
    They are found session by session: rows of a session say much the same, so together they take less room.
    """
    by_session = wh.table("songplay").repartition("user_id", "session_id")
    once = by_session.groupBy(*SONGPLAY_ID_ORDER).agg(F.min("songplay_id").alias("songplay_id"))
    wh.replace("songplay", once.select(*TABLES["songplay"].columns))
    for name in ("users", "songs", "artists", "time"):
        wh.replace(name, one_row_per_key(wh.table(name), TABLES[name].key))


def with_dimensions(wh: Warehouse) -> DataFrame:
    """The fact beside its user, song, artist and time, joined on their keys.

    Songs and artists are put together first, for the pairs that the fact has, so that its rows move once for both.
    """
    fact = wh.table("songplay")
    songs = wh.table("songs").select("song_id", "title")
    artists = wh.table("artists").select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    tracks = fact.select("song_id", "artist_id").distinct().join(songs, "song_id").join(artists, "artist_id")
    joined = fact.join(wh.table("users").select("user_id"), "user_id").join(wh.table("time").select("start_time", "hour"), "start_time")
    joined = joined.join(tracks, ["song_id", "artist_id"])
    return joined.select(*TABLES["songplay"].columns, "title", "artist_name", "artist_location", "hour")


def repair_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the keys of a warehouse of the log and catalog; its fact joined to all four dimensions."""
    wh = load_usable_warehouse(spark, folder, "key_repair")
    repair_keys(wh)
    return with_dimensions(wh)
