"""Warehouse tables: reset and drop, positional inserts, generated keys and write-time constraints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions.casts import strict_int
from starmart.plans import star
from starmart.schemas import SONGPLAY_ID_ORDER, TABLES, WAREHOUSE_TABLES
from starmart.sources.warehouse import Warehouse


def test_reset_is_repeatable_and_leaves_empty_typed_tables(spark):
    wh = Warehouse.fresh(spark, "ddl")
    wh.reset()
    wh.reset()
    for name in WAREHOUSE_TABLES:
        assert wh.exists(name)
        assert wh.table(name).count() == 0
        assert wh.table(name).schema.simpleString() == TABLES[name].schema.simpleString()
    wh.drop_tables()
    wh.drop_tables()
    assert not any(wh.exists(n) for n in WAREHOUSE_TABLES)


def test_insert_goes_by_position_not_by_name(spark):
    wh = Warehouse.fresh(spark, "positional")
    wh.create_tables(["users"])
    # Columns named out of order on purpose: the i-th column fills the i-th table column.
    rows = spark.createDataFrame([("u1", "Ann", "Lee", "F", "paid")], "level string, gender string, a string, b string, c string")
    wh.insert("users", rows)
    got = wh.table("users").first()
    assert tuple(got) == ("u1", "Ann", "Lee", "F", "paid")


def test_over_long_string_fails_the_write_and_leaves_nothing(spark):
    wh = Warehouse.fresh(spark, "limits")
    wh.create_tables(["staging_songs"])
    ok = [(1, "AR1", None, None, "", "Artist", "SO1", "Title", 1.5, "0")]
    bad = [(1, "AR2", None, None, "", "x" * 1025, "SO2", "Title", 1.5, "0")]
    schema = TABLES["staging_songs"].schema
    with pytest.raises(Exception, match="artist_name: value longer than 1024"):
        wh.insert("staging_songs", spark.createDataFrame(ok + bad, schema))
    assert wh.table("staging_songs").count() == 0
    wh.insert("staging_songs", spark.createDataFrame(ok, schema))
    assert wh.table("staging_songs").count() == 1


def test_songplay_requires_its_keys(spark):
    wh = Warehouse.fresh(spark, "required")
    wh.create_tables(["songplay"])
    rows = spark.createDataFrame([(1, "u", "free", None, "AR", 3, "here", "agent")],
                                 "start_time long, user_id string, level string, song_id string, artist_id string, "
                                 "session_id int, location string, user_agent string")
    with pytest.raises(Exception, match="song_id: NULL in a required column"):
        wh.append_songplay(rows)
    assert wh.table("songplay").count() == 0


def test_generated_ids_follow_the_column_order(spark):
    wh = Warehouse.fresh(spark, "generated")
    wh.create_tables(["songplay"])
    rows = spark.createDataFrame(
        [(30, "b", "free", "S", "A", 1, "x", "g"), (10, "a", "paid", "S", "A", 1, "x", "g"), (20, "c", None, "S", "A", 2, "y", "g")],
        ", ".join(f"{c} {t}" for c, t in zip(SONGPLAY_ID_ORDER, ["long", "string", "string", "string", "string", "int", "string", "string"])),
    )
    wh.append_songplay(rows)
    got = [(r["songplay_id"], r["start_time"]) for r in wh.table("songplay").orderBy("songplay_id").collect()]
    assert got == [(0, 10), (1, 20), (2, 30)]


def test_year_text_must_be_an_integer(spark):
    good = spark.createDataFrame([("2004",), ("0",), (" 7 ",), (None,)], "y string")
    assert [r[0] for r in good.select(strict_int(F.col("y"), "songs.year")).collect()] == [2004, 0, 7, None]
    for text in ("", "n/a", "19xx"):
        with pytest.raises(Exception, match="songs.year: not an integer"):
            spark.createDataFrame([(text,)], "y string").select(strict_int(F.col("y"), "songs.year")).collect()


def test_songs_build_fails_on_a_bad_year(spark):
    schema = TABLES["staging_songs"].schema
    catalog = spark.createDataFrame([(1, "AR1", None, None, "", "Artist", "SO1", "Title", 1.5, "n/a")], schema)
    with pytest.raises(Exception, match="not an integer"):
        star.songs_table(catalog).collect()
