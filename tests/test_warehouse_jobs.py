"""Warehouse jobs: appends, reruns, layouts, partitions and quarantine bookkeeping."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from starmart.operators.constraints import ConstraintError
from starmart.plans import star, warehouse_jobs
from starmart.schemas import TABLES
from starmart.session import scratch_path
from starmart.sources.tables import activity_log, song_catalog
from starmart.sources.warehouse import Warehouse
from tests.conftest import rows_of


def test_rerun_appends_as_the_original_job_does(spark, small_dir):
    counts = {r["table_name"]: (r["rows_after_first"], r["rows_after_second"])
              for r in warehouse_jobs.rerun_etl_append(spark, small_dir).collect()}
    first_fact, second_fact = counts["songplay"]
    assert second_fact == 5 * first_fact
    assert counts["staging_events"][1] == 2 * counts["staging_events"][0]
    for name in ("songs", "artists", "time", "users"):
        assert counts[name][1] == 2 * counts[name][0]


def test_rerun_continues_songplay_ids(spark, small_dir):
    events, catalog = activity_log(spark, small_dir), song_catalog(spark, small_dir)
    wh = Warehouse.fresh(spark, "ids")
    wh.create_tables(["songplay"])
    fact = star.fact_rows(events, catalog)
    wh.append_songplay(fact)
    wh.append_songplay(fact)
    ids = wh.table("songplay").agg(F.min("songplay_id"), F.max("songplay_id"), F.count("*"), F.countDistinct("songplay_id")).first()
    assert ids[0] == 0 and ids[1] == ids[2] - 1 == ids[3] - 1


def test_bucketed_tables_read_back_unchanged(spark, small_dir):
    events, catalog = activity_log(spark, small_dir), song_catalog(spark, small_dir)
    wh = Warehouse.fresh(spark, "layout")
    target = wh.write_bucketed("staging_events", events, 4)
    assert rows_of(spark.table(target)) == rows_of(events)
    users = star.users_table(events)
    assert rows_of(spark.table(wh.write_bucketed("users", users, 4))) == rows_of(users)
    joined = spark.table(target).groupBy("song").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain()
    assert "Exchange" not in out.getvalue()


def test_partitioned_fact_rewrites_one_month(spark, small_dir):
    events, catalog = activity_log(spark, small_dir), song_catalog(spark, small_dir)
    fact = star.numbered_fact(events, catalog)
    path = scratch_path(spark, "months")
    warehouse_jobs.write_partitioned_fact(fact, path)
    before = {(r["year"], r["month"]): r["count"] for r in spark.read.parquet(path).groupBy("year", "month").count().collect()}
    assert sum(before.values()) == fact.count()
    (year, month), _ = max(before.items())
    one = fact.where(F.month(F.date_from_unix_date(F.floor(F.col("start_time") / 86_400_000).cast("int"))) == month).limit(3)
    warehouse_jobs.overwrite_months(one.checkpoint(eager=True), path)
    after = {(r["year"], r["month"]): r["count"] for r in spark.read.parquet(path).groupBy("year", "month").count().collect()}
    assert after[(year, month)] == 3
    assert {k: v for k, v in after.items() if k != (year, month)} == {k: v for k, v in before.items() if k != (year, month)}


def test_build_fails_naming_the_table(spark, odd_dir):
    events, catalog = activity_log(spark, odd_dir), song_catalog(spark, odd_dir)
    wh = Warehouse.fresh(spark, "failing")
    wh.create_tables(["songplay"])
    with pytest.raises(ConstraintError, match="songplay"):
        warehouse_jobs.append_star(wh, events, catalog, ["songplay"])
    assert wh.table("songplay").count() == 0


def test_bucket_counts_follow_the_size():
    assert [warehouse_jobs.bucket_count(n, 100) for n in (0, 1, 100, 101, 200, 201, 1000)] == [1, 1, 1, 2, 2, 4, 16]


def test_clustered_fact_and_users_join_without_a_shuffle(spark, small_dir):
    wh = warehouse_jobs.load_usable_warehouse(spark, small_dir, "clustered")
    fact, users = (spark.table(wh.write_bucketed(name, wh.table(name), 4)) for name in ("songplay", "users"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(users.select("user_id", "last_name"), "user_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == wh.table("songplay").join(wh.table("users").select("user_id"), "user_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_key_audit_counts_nulls_and_repeats(spark, small_dir):
    found = {r["table_name"]: tuple(r)[1:] for r in warehouse_jobs.primary_key_audit(spark, small_dir).collect()}
    events, catalog = activity_log(spark, small_dir), song_catalog(spark, small_dir)
    for name, build in warehouse_jobs.star_tables(events, catalog, checked=False).items():
        key = TABLES[name].key
        keys = [r[0] for r in build.select(key).collect()]
        repeated = sum(keys.count(k) > 1 for k in {k for k in keys if k is not None})
        assert found[name] == (key, len(keys), keys.count(None), repeated), name
