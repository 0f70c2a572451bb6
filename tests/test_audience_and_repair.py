"""Listeners over ranges of days, subtotals, suggested catalog matches, and repaired keys."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.plans import audience, catalog_matches, key_repair, warehouse_jobs
from starmart.plans.activity import known_user
from starmart.plans.star import plays
from starmart.schemas import SONGPLAY_ID_ORDER, TABLES
from starmart.sources.tables import activity_log
from tests.conftest import assert_same_rows, rows_of


def test_rolling_listeners_stay_within_their_error(spark, tables_dir):
    events = activity_log(spark, tables_dir)
    users = defaultdict(set)
    for r in plays(events).where(known_user(events) & F.col("ts").isNotNull()).select((F.col("ts") / 86_400_000).cast("int").alias("day"), "userId").distinct().collect():
        users[datetime.date(1970, 1, 1) + datetime.timedelta(r.day)].add(r.userId)
    found = audience.rolling_listeners(spark, tables_dir).collect()
    assert {(r.day, r.window_days) for r in found} == {(day, w) for day in users for w in audience.WINDOWS}
    off = []
    for r in found:
        exact = len(set().union(*(users.get(r.day - datetime.timedelta(k), set()) for k in range(r.window_days))))
        off.append(abs(r.listeners - exact) / exact)
        assert exact > 10 or r.listeners == exact
    assert max(off) <= 0.1 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_subtotals_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(audience.plays_with_subtotals(spark, folder), folder, audience.PLAYS_WITH_SUBTOTALS_SQL)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_plays_find_every_song_within_two_edits(spark):
    """Made-up titles and misspellings of them, short and odd ones too."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcé ") for _ in range(draw.randint(0, 7)))
    songs = [(word(), word()) for _ in range(150)] + [(" The Song ", "SOMEONE"), (None, "x"), ("x", None), ("the song", "someone")]

    def misspelt(text: str) -> str:
        for _ in range(draw.randint(0, 2)):
            k = draw.randint(0, len(text))
            text = text[:k] + draw.choice(["", "z", "b"]) + text[k + draw.randint(0, 1) :]
        return text

    played = list({(misspelt(a), misspelt(b)) for a, b in songs if a is not None and b is not None}) + [("teh song　", "Someone")]
    plain = lambda text: text.strip().lower()
    want = set()
    for n, (song, artist) in enumerate(played):
        for title, name in songs:
            if title is not None and name is not None:
                far = edits(plain(song), plain(title)) + edits(plain(artist), plain(name))
                if far <= 2:
                    want.add((song, artist, title, name, far, n))
    unmatched = spark.createDataFrame([(a, b, n) for n, (a, b) in enumerate(played)], "song string, artist string, plays long")
    found = catalog_matches.suggest(unmatched, spark.createDataFrame(songs, "title string, artist_name string"))
    assert len(want) > 200
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_repaired_keys_neither_lose_nor_double_plays(spark, small_dir):
    wh = warehouse_jobs.load_usable_warehouse(spark, small_dir, "repair_test")
    before = {tuple(r[c] for c in SONGPLAY_ID_ORDER) for r in wh.table("songplay").collect()}
    artists = wh.table("artists").where("artist_id is not null").collect()
    key_repair.repair_keys(wh)
    once = {name: rows_of(wh.table(name)) for name in ("songplay", "users", "songs", "artists", "time")}
    for name in once:
        ids = [r[0] for r in wh.table(name).select(TABLES[name].key).collect()]
        assert None not in ids and len(ids) == len(set(ids))
    joined = key_repair.with_dimensions(wh).collect()
    assert sorted(tuple(r[c] for c in SONGPLAY_ID_ORDER) for r in joined) == sorted(before)
    for r in wh.table("artists").collect():
        same = [a for a in artists if a.artist_id == r.artist_id]
        for column in ("name", "location", "latitude", "longitude"):
            values = {a[column] for a in same}
            assert r[column] in values and (r[column] not in (None, "") or values <= {None, ""})
    key_repair.repair_keys(wh)
    assert {name: rows_of(wh.table(name)) for name in once} == once
