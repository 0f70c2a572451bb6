"""Physical plans: no row-at-a-time Python, no cartesian products, no unpartitioned windows,
filters pushed into the Parquet scan and only the needed columns read."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import activity, estimates, quality, reports, star
from starmart.sources.tables import activity_log, song_catalog

BANNED = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, mode: str = "simple") -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _reports(spark, folder):
    events, catalog = activity_log(spark, folder), song_catalog(spark, folder)
    fact = star.fact_rows(events, catalog)
    return {
        "top_users": reports.top_users(fact, star.users_table(events)),
        "top_locations": reports.top_locations(fact),
        "top_songs_per_month": reports.top_songs_per_month(fact),
        "level_mix": reports.level_mix_per_day(fact),
        "enrich": reports.enrich(fact, star.songs_table(catalog), star.artists_table(catalog)),
        "coverage": reports.catalog_coverage_daily(events, catalog),
        "unmatched": reports.unmatched_plays(events, catalog),
        "users": star.users_table(events),
        "time": star.time_table(events),
        "daily_users": activity.daily_active_users(events),
        "churned": activity.churned_users(events),
        "cohorts": activity.registration_cohort_retention(events),
        "latest_event": activity.latest_event(events),
        "duplicates": quality.catalog_duplicates(catalog),
        "approx_daily": estimates.approx_daily_active_users(events),
    }


def test_no_python_rows_cartesian_or_global_windows(spark, small_dir):
    for label, df in _reports(spark, small_dir).items():
        plan = _plan(df)
        assert not any(b in plan for b in BANNED), label
        # A window node prints its partition spec second; an empty one would gather every row in one task.
        assert not any("Window [" in line and "], [], [" in line for line in plan.splitlines()), label


def test_play_filter_and_columns_reach_the_scan(spark, small_dir):
    df = reports.top_locations(star.fact_rows(activity_log(spark, small_dir), song_catalog(spark, small_dir)))
    scans = [line for line in _plan(df, "formatted").splitlines() if "PushedFilters" in line or "ReadSchema" in line]
    text = "\n".join(scans)
    assert "EqualTo(page,NextSong)" in text
    assert "ReadSchema: struct<artist:string,length:float,location:string,page:string,song:string>" in text


def test_top_k_is_bounded_not_a_full_sort(spark, small_dir):
    df = reports.top_locations(star.fact_rows(activity_log(spark, small_dir), song_catalog(spark, small_dir)))
    assert "TakeOrderedAndProject" in _plan(df)


def test_newest_row_per_user_is_an_aggregate_not_a_window(spark, small_dir):
    plan = _plan(star.users_table(activity_log(spark, small_dir)))
    assert "Window" not in plan and "max_by" in plan and "partial_max_by" in plan


@pytest.mark.parametrize("build", [star.users_table, activity.latest_event])
def test_the_log_is_not_sorted_for_the_newest_rows(spark, small_dir, build):
    steps = [line for line in _plan(build(activity_log(spark, small_dir))).splitlines() if "Aggregate(" in line or "Sort [" in line]
    assert "HashAggregate(" in steps[-1] and "partial_max" in steps[-1]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    events, catalog = activity_log(spark, small_dir), song_catalog(spark, small_dir)
    once = sorted(map(tuple, activity.gap_sessions(events).collect()))
    spread = sorted(map(tuple, activity.gap_sessions(events.repartition(11)).collect()))
    assert once == spread
    ids = star.songplay_table(events, catalog).collect()
    ids_spread = star.songplay_table(events.repartition(5), catalog.repartition(3)).collect()
    assert sorted(map(tuple, ids)) == sorted(map(tuple, ids_spread))
