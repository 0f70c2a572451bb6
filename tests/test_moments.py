"""Questions about single moments of the log, against plain searches over made-up records."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starmart.operators.running import running
from starmart.plans import moments
from starmart.schemas import STAGING_EVENTS
from starmart.session import Scratch
from tests.conftest import rows_of

NAMES = [f.name for f in STAGING_EVENTS.fields]
DAY = 86_400_000


def log(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], STAGING_EVENTS).repartition(6)


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Made-up records; one user has most of them, and ts and places repeat."""
    draw = random.Random(5)
    pages = ["NextSong"] * 4 + ["Home", *moments.RATINGS]
    rows = []
    for k in range(3000):
        user = draw.choice(["7", "7", "7", "7", "8", "9", "", None, "10"])
        rows.append(dict(
            userId=user, sessionId=draw.choice([1, 2, None]), itemInSession=draw.choice([*range(9), None]), page=draw.choice(pages),
            ts=draw.choice([None, draw.randrange(400) * 1000, draw.randrange(3 * DAY // 1000) * 1000]), length=draw.choice([None, 0.0, -1.0, 0.0004, 30.25, 200.5, 5000.0, float("nan"), float("inf")]),
            song=draw.choice(["a", "b", None]), artist=draw.choice(["x", "y", None]), firstName=draw.choice([None, "Ann", ""]), lastName=None,
            gender=draw.choice([None, "F"]), level=draw.choice(["free", "paid", None, None]), location=draw.choice([None, "L", "M"]), userAgent="u",
        ))
    return rows + rows[:200]


@pytest.mark.parametrize("partitions", ["2", "40"])
def test_running_totals_cross_partitions(spark, partitions):
    draw = random.Random(3)
    rows = [("hot" if k % 3 else f"g{k % 50}", k, draw.randrange(100)) for k in range(2000)]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = running(spark.createDataFrame(rows, "g string, at int, n int"), ["g"], ["at"], {"top": "n"}, "max", Scratch(spark), before=True)
        got = {(r.g, r["at"]): r.top for r in found.collect()}
        total = running(spark.createDataFrame(rows, "g string, at int, n int"), [], ["at"], {"total": "n"}, "sum", Scratch(spark))
        sums = {r["at"]: r.total for r in total.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    top, so_far = {}, 0
    for g, at, n in rows:
        so_far += n
        assert got[g, at] == top.get(g) and sums[at] == so_far
        top[g] = max(n, top.get(g, 0))


def test_peak_listeners(spark, records):
    spans, days = defaultdict(list), set()
    for r in records:
        if r["page"] == "NextSong" and r["userId"] and r["ts"] is not None and r["length"] and 0 < r["length"] < float("inf"):
            spans[r["userId"]].append((r["ts"], r["ts"] + int(r["length"] * 1000 // 1)))
            days.add(r["ts"] // DAY)
    count = lambda at: sum(any(a <= at < b for a, b in s) for s in spans.values())
    ends = {t for s in spans.values() for span in s for t in span}
    want = []
    for day in days:
        at = sorted({day * DAY, *(t for t in ends if t // DAY == day)})
        peak = max(map(count, at))
        want.append((day, peak, next(t for t in at if count(t) == peak)))
    got = [((r.day.toordinal() - 719163), r.peak_listeners, r.peak_at) for r in moments.peak_listeners(log(spark, records)).collect()]
    assert sorted(got) == sorted(want)


def test_feedback_goes_to_the_track_then_playing(spark, records):
    placed = [r for r in records if r["userId"] and None not in (r["ts"], r["itemInSession"], r["sessionId"])]
    want, seen = Counter(), set()
    for r in placed:
        key = (r["userId"], r["sessionId"], r["ts"], r["itemInSession"], r["page"])
        if r["page"] not in moments.RATINGS or key in seen:
            continue
        seen.add(key)
        before = [p for p in placed if p["page"] == "NextSong" and (p["userId"], p["sessionId"]) == key[:2] and (p["ts"], p["itemInSession"]) < key[2:4]]
        last = max(((p["ts"], p["itemInSession"]) for p in before), default=None)
        tracks = [(p["song"], p["artist"]) for p in before if (p["ts"], p["itemInSession"]) == last and p["song"] and p["artist"]]
        if tracks:
            want[max(tracks), r["page"]] += 1
    got = {(r.song, r.artist): tuple(r)[2:] for r in moments.feedback(log(spark, records)).collect()}
    assert got == {t: tuple(want[t, page] for page in moments.RATINGS) for t in {t for t, _ in want}}


def test_details_are_those_of_the_moment(spark, records):
    delivered, earlier = records[::3], [r for k, r in enumerate(records) if k % 3]
    got = moments.fill_details(log(spark, delivered), log(spark, earlier))
    want = []
    by_user = defaultdict(list)
    for r in records:
        if r["ts"] is not None:
            by_user[r["userId"]].append(r)
    for r in delivered:
        full = dict(r)
        for d in moments.DETAILS if r["userId"] and r["ts"] is not None else ():
            if r[d] is None:
                full[d] = max(((o["ts"], o[d]) for o in by_user[r["userId"]] if o["ts"] <= r["ts"] and o[d] is not None), default=(0, None))[1]
        want.append(full)
    assert list(map(repr, rows_of(got))) == list(map(repr, rows_of(log(spark, want))))  # NaN differs from itself


def test_moments_of_an_empty_log(spark):
    nothing = log(spark, [])
    for found in (moments.peak_listeners(nothing), moments.feedback(nothing), moments.fill_details(nothing, nothing)):
        assert found.count() == 0


def test_records_are_dealt_out_before_they_are_sorted(spark, records, monkeypatch):
    seen = []
    monkeypatch.setattr(moments, "running", lambda rows, *a: seen.append(rows) or running(rows, *a))
    moments.fill_details(log(spark, records[:200]), log(spark, records[200:400])).count()
    plan = seen[0]._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = next(k for k, line in enumerate(plan) if "Exchange hashpartitioning(userId" in line and "ts#" in line)
    assert not any("SortAggregate" in line for line in plan[dealt:])
