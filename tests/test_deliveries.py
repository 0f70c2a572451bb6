"""Deliveries, erasure and loads from raw folders, on made-up files and on the small tables."""

from __future__ import annotations

import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import deliveries, erasure, star
from starmart.plans.warehouse_jobs import load_usable_warehouse
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS
from tests.conftest import rows_of


def _songs(spark, *rows: dict):
    names = [f.name for f in STAGING_SONGS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING_SONGS)


def test_delivery_diff_names_changed_columns(spark):
    old = _songs(
        spark,
        dict(song_id="same", title="a", duration=1.5),
        dict(song_id="moved", title="a", artist_location=None),
        dict(song_id="mixed", title="a", year="1"),
        dict(song_id="mixed", title="b", year="2"),
        dict(song_id="gone", title="a"),
    )
    new = _songs(
        spark,
        dict(song_id="same", title="a", duration=1.5),
        dict(song_id="same", title="a", duration=1.5),
        dict(song_id="moved", title="A", artist_location=""),
        dict(song_id="mixed", title="a", year="2"),
        dict(song_id="first", title="a"),
        dict(song_id=None, title="a"),
    )
    assert rows_of(deliveries.delivery_diff(new, old)) == rows_of(spark.createDataFrame(
        [("same", 2, "same", None), ("moved", 1, "changed", "artist_location,title"), ("mixed", 1, "changed", ""), ("first", 1, "new", None)],
        "song_id string, records long, status string, changed_columns string",
    ))


def test_erased_users_are_in_no_table(spark, small_dir):
    wh = load_usable_warehouse(spark, small_dir, "erasure_test")
    # The busiest user goes too, as few users of the small tables cancelled.
    users = erasure.cancelled_users(wh.table("staging_events")).union(spark.createDataFrame([("7",)], "userId string")).distinct()
    gone = [r[0] for r in users.collect()]
    kept_fact = wh.table("songplay").where(~F.col("user_id").isin(gone)).collect()
    kept_events = wh.table("staging_events").where(F.col("userId").isNull() | ~F.col("userId").isin(gone)).collect()
    for _ in range(2):
        erasure.erase(wh, users if _ == 0 else spark.createDataFrame([(u,) for u in gone], "userId string"))
        assert Counter(map(repr, wh.table("songplay").collect())) == Counter(map(repr, kept_fact))
        assert Counter(map(repr, wh.table("staging_events").collect())) == Counter(map(repr, kept_events))
        assert rows_of(wh.table("users")) == rows_of(star.users_table(wh.table("staging_events")))
        assert rows_of(wh.table("time")) == rows_of(star.time_table(wh.table("staging_events")))


def test_no_file_keeps_an_erased_user(spark, tmp_path):
    """Made-up users; every file under the checkpoint folder is searched for the erased one's name."""
    play = dict(page="NextSong", song="s", artist="a", length=1.5, level="free", sessionId=1, location="L", userAgent="x")
    names = [f.name for f in STAGING_EVENTS.fields]
    rows = [dict(play, userId=u, ts=n) for u in ("left-long-ago", "still-here") for n in range(5)]
    rows.append(dict(userId="left-long-ago", ts=9, page="Cancellation Confirmation"))
    folder = tmp_path / "tables"
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING_EVENTS).write.option("compression", "none").parquet(str(folder / "activity_log.parquet"))
    _songs(spark, dict(song_id="S", artist_id="A", title="s", artist_name="a", duration=1.5, year="2004")).write.parquet(str(folder / "song_catalog.parquet"))
    context = spark.sparkContext
    usual = context.getCheckpointDir()
    context.setCheckpointDir(str(tmp_path / "checkpoints"))
    try:
        counts = {r[0]: (r[1], r[2]) for r in erasure.erase_users(spark, str(folder)).collect()}
    finally:
        context.setCheckpointDir(usual or str(tmp_path / "later"))
    assert counts["songplay"] == (10, 5) and counts["staging_events"] == (11, 5) and counts["users"] == (2, 1)
    holding = lambda name: [p for p in (tmp_path / "checkpoints").rglob("*") if p.is_file() and name in p.read_bytes()]
    assert holding(b"still-here") and not holding(b"left-long-ago")
