"""What the joins of the fact match, and what they move between tasks once no side is small enough to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sequence import scan, sorted_slices
from starmart.plans import activity, key_repair, star, warehouse_jobs
from starmart.sources.tables import activity_log, song_catalog


@pytest.fixture
def large(spark):
    """Plan joins as for large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def shuffled(df: DataFrame) -> list[set[str]]:
    """The columns that each shuffle of the plan moves."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        output, children = node.output(), node.children()
        if node.nodeName() == "Exchange":
            found.append({output.apply(i).name() for i in range(output.size())})
        nodes += [children.apply(i) for i in range(children.size())]
    return found


def test_plays_are_matched_without_moving_names(large, small_dir):
    moved = shuffled(star.fact_rows(activity_log(large, small_dir), song_catalog(large, small_dir)))
    assert len(moved) == 2
    assert not set().union(*moved) & {"song", "artist", "length", "title", "artist_name", "duration"}


def test_session_labels_are_shuffled_once_for_the_fact(large, small_dir):
    found = activity.songplay_sessions(activity_log(large, small_dir), song_catalog(large, small_dir))
    assert sum({"user_id", "start_time", "session_start"} <= columns for columns in shuffled(found)) == 1
    assert sum({"userId", "ts", "_session"} <= columns for columns in shuffled(found)) == 1


def test_repaired_fact_moves_once_for_song_and_artist(large, small_dir):
    wh = warehouse_jobs.load_usable_warehouse(large, small_dir, "moved_rows")
    assert sum("user_agent" in columns for columns in shuffled(key_repair.with_dimensions(wh))) == 3


def test_stored_slices_are_not_sorted_again(spark):
    sliced = sorted_slices(spark.range(100).withColumn("g", F.col("id") % 3), ["g"], [F.col("id").asc()])
    assert "Sort [_pos" not in scan(sliced, ["g"], previous=["id"])._jdf.queryExecution().executedPlan().toString()


def test_tracks_match_by_equal_values_alone(spark):
    tracks = [("a", "b", 0.0), ("a", "b", float("nan")), ("ab", "", 1.5), ("a", "b", 1.5), (None, "b", 1.5), ("a", None, 1.5), ("a", "b", None), ("A", "b", 1.5)]
    played = [(t, *((s, a, -0.0 if d == 0.0 else d))) for t, (s, a, d) in enumerate(tracks)]
    events = spark.createDataFrame(played, "ts long, song string, artist string, length float").selectExpr(
        "*", "'NextSong' AS page", "'1' AS userId", "'free' AS level", "1 AS sessionId", "'x' AS location", "'y' AS userAgent"
    )
    catalog = spark.createDataFrame([(*t, str(k), "r") for k, t in enumerate(tracks)], "title string, artist_name string, duration float, song_id string, artist_id string")
    found = star.fact_rows(events, catalog).collect()
    assert sorted((r.start_time, r.song_id) for r in found) == [(k, str(k)) for k in (0, 1, 2, 3, 7)]
