"""Log analytics and data-quality reports equal their plain-SQL statements over the same tables."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from starmart.plans import activity, quality
from starmart.sources.tables import activity_log, log_lines, song_catalog
from tests.conftest import assert_same_rows

EVENT_REPORTS = [
    ("count_events_by_page", activity.events_by_page, activity.COUNT_EVENTS_BY_PAGE_SQL),
    ("daily_active_users", activity.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    ("page_views_daily", activity.page_views_daily, activity.PAGE_VIEWS_DAILY_SQL),
    ("session_summary", activity.session_summary, activity.SESSION_SUMMARY_SQL),
    ("daily_listening_seconds", activity.daily_listening_seconds, activity.DAILY_LISTENING_SECONDS_SQL),
    ("listening_time", activity.listening_time, activity.LISTENING_TIME_SQL),
    ("repeat_listens", activity.repeat_listens, activity.REPEAT_LISTENS_SQL),
    ("first_play", activity.first_play_per_user, activity.FIRST_PLAY_SQL),
    ("user_top_artist", activity.user_top_artist, activity.USER_TOP_ARTIST_SQL),
    ("churned_users", activity.churned_users, activity.CHURNED_USERS_SQL),
    ("cohort_retention", activity.registration_cohort_retention, activity.REGISTRATION_COHORT_SQL),
    ("null_profile", activity.null_profile, activity.STAGING_NULL_PROFILE_SQL),
    ("latest_event", activity.latest_event, activity.LATEST_EVENT_SQL),
    ("rank_recent", activity.rank_recent, activity.RANK_RECENT_SQL),
    ("gap_sessions", activity.gap_sessions, activity.GAP_SESSIONS_SQL),
    ("level_history", activity.user_level_history, activity.USER_LEVEL_HISTORY_SQL),
    ("location_changes", activity.user_location_changes, activity.USER_LOCATION_CHANGES_SQL),
    ("song_transitions", activity.song_transitions, activity.SONG_TRANSITIONS_SQL),
]

CATALOG_REPORTS = [
    ("distinct_catalog", lambda c: c.distinct(), quality.DISTINCT_CATALOG_SQL),
    ("catalog_duplicates", quality.catalog_duplicates, quality.CATALOG_DUPLICATES_SQL),
    ("artist_conflicts", quality.artist_conflicts, quality.ARTIST_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,build,sql", EVENT_REPORTS, ids=[r[0] for r in EVENT_REPORTS])
def test_event_reports_match_sql(spark, tables_dir, name, build, sql):
    assert_same_rows(build(activity_log(spark, tables_dir)), tables_dir, sql)


@pytest.mark.parametrize("name,build,sql", EVENT_REPORTS, ids=[r[0] for r in EVENT_REPORTS])
def test_event_reports_on_odd_rows_match_sql(spark, odd_dir, name, build, sql):
    assert_same_rows(build(activity_log(spark, odd_dir)), odd_dir, sql)


@pytest.mark.parametrize("name,build,sql", CATALOG_REPORTS, ids=[r[0] for r in CATALOG_REPORTS])
def test_catalog_reports_match_sql(spark, odd_dir, name, build, sql):
    assert_same_rows(build(song_catalog(spark, odd_dir)), odd_dir, sql)


def test_dedup_lines_match_sql(spark, tables_dir):
    assert_same_rows(quality.dedup_lines(log_lines(spark, tables_dir)), tables_dir, quality.DEDUP_LOG_LINES_SQL)


def test_rank_numbers_run_without_gaps(spark, odd_dir):
    ranked = activity.rank_recent(activity_log(spark, odd_dir))
    per_user = ranked.groupBy("userId").agg({"row_num": "max", "*": "count"}).collect()
    assert all(r["max(row_num)"] == r["count(1)"] for r in per_user)


def _brute_force_late_lines(folder: str) -> list[tuple]:
    """The late-line report computed line by line with Python's JSON parser."""
    table = pq.read_table(f"{folder}/log_lines.parquet").to_pylist()
    out: dict[str, list] = {}
    for row in table:
        stats = out.setdefault(row["file_path"], [0, 0, 0, None])
        stats[0] += 1
        try:
            obj = json.loads(row["body"])
        except ValueError:
            continue
        ts = obj.get("ts") if isinstance(obj, dict) else None
        if not isinstance(ts, int) or isinstance(ts, bool) or not (-(2**63) <= ts < 2**63):
            continue
        stats[1] += 1
        file_day = date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})-events", row["file_path"]).group(1))
        ts_day = datetime.fromtimestamp(ts // 1000, tz=timezone.utc).date()
        lag = (file_day - ts_day).days
        if lag > 0:
            stats[2] += 1
            stats[3] = lag if stats[3] is None else max(stats[3], lag)
    return sorted((k, *v) for k, v in out.items())


def test_late_lines_match_brute_force(spark, tables_dir):
    got = sorted(tuple(r) for r in quality.late_lines(log_lines(spark, tables_dir)).collect())
    assert got == _brute_force_late_lines(tables_dir)


def test_songplay_sessions_match_sql(spark, odd_dir):
    events, catalog = activity_log(spark, odd_dir), song_catalog(spark, odd_dir)
    assert_same_rows(activity.songplay_sessions(events, catalog), odd_dir, activity.SONGPLAY_SESSIONS_SQL)
