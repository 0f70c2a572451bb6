"""The star tables and reports equal their plain-SQL statements over the same input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports, star
from starmart.sources.tables import activity_log, song_catalog
from tests.conftest import assert_same_rows

BUILDS = [
    ("songplay", lambda e, c: star.songplay_table(e, c), star.SONGPLAY_SQL),
    ("users", lambda e, c: star.users_table(e), star.USERS_SQL),
    ("songs", lambda e, c: star.songs_table(c), star.SONGS_SQL),
    ("artists", lambda e, c: star.artists_table(c), star.ARTISTS_SQL),
    ("time", lambda e, c: star.time_table(e), star.TIME_SQL),
    ("match", lambda e, c: star.match_plays(e, c), star.MATCH_PLAYS_SQL),
]

REPORTS = [
    (reports.top_users_report, reports.TOP_USERS_SQL),
    (reports.top_locations_report, reports.TOP_LOCATIONS_SQL),
    (reports.top_k_songs_report, reports.TOP_SONGS_SQL),
    (reports.top_artists_report, reports.TOP_ARTISTS_SQL),
    (reports.plays_per_hour_report, reports.PLAYS_PER_HOUR_SQL),
    (reports.plays_per_weekday_report, reports.PLAYS_PER_WEEKDAY_SQL),
    (reports.level_mix_per_day_report, reports.LEVEL_MIX_PER_DAY_SQL),
    (reports.plays_per_artist_location_report, reports.PLAYS_PER_ARTIST_LOCATION_SQL),
    (reports.top_songs_per_month_report, reports.TOP_SONGS_PER_MONTH_SQL),
    (reports.enrich_songplay_report, reports.ENRICH_SONGPLAY_SQL),
    (reports.catalog_coverage_daily_report, reports.CATALOG_COVERAGE_DAILY_SQL),
    (reports.unmatched_plays_report, reports.UNMATCHED_PLAYS_SQL),
]


@pytest.mark.parametrize("name,build,sql", BUILDS, ids=[b[0] for b in BUILDS])
def test_builds_match_sql(spark, tables_dir, name, build, sql):
    events, catalog = activity_log(spark, tables_dir), song_catalog(spark, tables_dir)
    assert_same_rows(build(events, catalog), tables_dir, sql)


@pytest.mark.parametrize("job,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_match_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_dimensions_on_odd_rows_match_sql(spark, odd_dir):
    events, catalog = activity_log(spark, odd_dir), song_catalog(spark, odd_dir)
    assert_same_rows(star.users_table(events), odd_dir, star.USERS_SQL)
    assert_same_rows(star.time_table(events), odd_dir, star.TIME_SQL)
    assert_same_rows(star.artists_table(catalog), odd_dir, star.ARTISTS_SQL)


def test_fact_with_null_user_fails_on_odd_rows(spark, odd_dir):
    events, catalog = activity_log(spark, odd_dir), song_catalog(spark, odd_dir)
    with pytest.raises(Exception, match="NULL in a required column"):
        star.songplay_table(events, catalog).count()


def test_fact_ids_are_dense_and_ordered(spark, tables_dir):
    events, catalog = activity_log(spark, tables_dir), song_catalog(spark, tables_dir)
    fact = star.songplay_table(events, catalog)
    stats = fact.agg(F.min("songplay_id"), F.max("songplay_id"), F.count("*"), F.countDistinct("songplay_id")).first()
    assert stats[0] == 0 and stats[1] == stats[2] - 1 and stats[3] == stats[2]
