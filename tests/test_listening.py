"""Skips, tracks played together and the upgrade steps: against plain SQL and rows written by hand."""

from __future__ import annotations

import pytest

from starmart.plans import listening
from starmart.schemas import STAGING_EVENTS
from starmart.sources.tables import activity_log
from tests.conftest import sql_engine

REPORTS = [
    ("track_skips", listening.track_skips, listening.TRACK_SKIPS_SQL),
    ("tracks_together", listening.tracks_together, listening.TRACKS_TOGETHER_SQL),
    ("upgrade_steps", listening.upgrade_steps, listening.UPGRADE_STEPS_SQL),
]


def _assert_close(got, want) -> None:
    """The same rows; fractions may differ in their last digits, as sums depend on the order of their terms."""

    def split(rows):
        keyed = [(tuple(v for v in r if not isinstance(v, float)), [v for v in r if isinstance(v, float)]) for r in rows]
        return sorted(keyed, key=repr)

    got, want = split(got), split(want)
    assert [k for k, _ in got] == [k for k, _ in want]
    for (_, a), (_, b) in zip(got, want):
        assert a == pytest.approx(b, rel=1e-9)


@pytest.mark.parametrize("name,build,sql", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_reports_match_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    _assert_close(build(activity_log(spark, path)).collect(), sql_engine(path).execute(sql).fetchall())


def _events(spark, rows: list[dict]):
    """A made-up activity log; columns that a row leaves out are NULL."""
    names = [f.name for f in STAGING_EVENTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING_EVENTS)


def _play(ts, song, user="1", session=1, length=100.0, level="free", **more) -> dict:
    return dict(page="NextSong", ts=ts, song=song, artist="A", userId=user, sessionId=session, length=length, level=level, **more)


def test_skips_count_up_to_the_next_greater_time(spark):
    rows = [
        _play(0, "x"),
        _play(0, "x"),  # redelivered
        _play(0, "y"),  # same time as x: both last until 40 s
        _play(40_000, "x"),  # followed after exactly its length: heard in full
        _play(140_000, "y"),  # the session's last play
        _play(150_000, "z", session=2, length=float("nan")),
    ]
    got = {r["song"]: (r["plays"], r["skips"], r["heard_seconds"]) for r in listening.track_skips(_events(spark, rows)).collect()}
    assert got == {"x": (2, 1, 140.0), "y": (2, 1, 140.0)}


def test_skips_tell_plays_apart_by_every_column(spark):
    # NULL and a value in swapped columns are no copies of each other, and nor are rows that differ in one column alone.
    rows = [_play(0, "x", firstName="a"), _play(0, "x", lastName="a"), _play(0, "x", itemInSession=1), _play(0, "x", itemInSession=1)]
    assert [r["plays"] for r in listening.track_skips(_events(spark, rows)).collect()] == [3]


def test_heard_seconds_do_not_depend_on_the_order_of_rows(spark):
    gaps = [100, 200, 300, 700, 1_100, 2_300]
    starts = [sum(gaps[:i]) for i in range(len(gaps) + 1)]
    found = set()
    for step in (1, 2, 3, 5):
        rows = [_play(at, "x", length=60.25) for at in starts]
        rows = [rows[i * step % len(rows)] for i in range(len(rows))]
        found |= {r["heard_seconds"] for r in listening.track_skips(_events(spark, rows).coalesce(1)).collect()}
    assert found == {sum(gaps) / 1000 + 60.25}


def test_skips_shuffle_slim_rows_once_for_repeats_and_windows(spark, tables_dir):
    report = listening.track_skips(activity_log(spark, tables_dir))
    plan = report._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 2 and "userAgent" not in "".join(dealt)


def test_pairs_come_once_in_order_and_rare_ones_stay_out(spark):
    rows = [_play(i, song, session=s) for s in (1, 2) for i, song in enumerate("bab")]
    rows += [_play(9, "c", session=2), _play(9, "a", session=3), _play(9, "d", session=4)]
    got = listening.tracks_together(_events(spark, rows), sessions_per_pair=2).collect()
    # Four sessions; a in 3, b in 2, both in 2.
    assert [tuple(r) for r in got] == [("a", "A", "b", "A", 2, 2 * 4 / (3 * 2))]


def test_upgrade_steps_need_their_order(spark):
    rows = [
        _play(1, "x"), dict(page="Upgrade", ts=2, userId="1"), dict(page="Submit Upgrade", ts=3, userId="1"), _play(4, "x", level="paid"),
        _play(5, "x", user="2"), dict(page="Upgrade", ts=5, userId="2"), dict(page="Submit Upgrade", ts=6, userId="2"),
        _play(1, "x", user=""),
    ]
    got = [tuple(r) for r in listening.upgrade_steps(_events(spark, rows)).orderBy("step_no").collect()]
    assert got == [(1, "free_play", 2, None), (2, "upgrade_page", 1, 0.5), (3, "upgrade_submitted", 1, 1.0), (4, "paid_play", 1, 1.0)]


def test_upgrade_steps_of_an_empty_log(spark):
    got = [tuple(r)[2:] for r in listening.upgrade_steps(_events(spark, [])).collect()]
    assert got == [(0, None)] * 4
