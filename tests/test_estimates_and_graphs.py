"""Approximate reports against exact counts, and graph jobs against brute-force versions."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starmart.plans import activity, estimates, graphs
from starmart.plans.star import fact_rows
from starmart.sources.tables import activity_log, song_catalog


def _within(estimate: int, exact: int) -> bool:
    return estimate == exact if exact <= 10 else abs(estimate - exact) <= 0.1 * exact


def test_approx_daily_users_close_to_exact(spark, tables_dir):
    events = activity_log(spark, tables_dir)
    approx = {r["day"]: r["active_users"] for r in estimates.approx_daily_active_users(events).collect()}
    exact = {r["day"]: r["active_users"] for r in activity.daily_active_users(events).collect() if r["active_users"]}
    assert approx.keys() == exact.keys()
    close = [abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact]
    assert all(_within(approx[d], exact[d]) for d in exact) and sum(close) >= 0.95 * len(close)


def test_approx_listeners_close_to_exact(spark, tables_dir):
    fact = fact_rows(activity_log(spark, tables_dir), song_catalog(spark, tables_dir))
    approx = {r["song_id"]: r["listeners"] for r in estimates.approx_listeners_per_song(fact).collect()}
    exact = {r["song_id"]: r["n"] for r in fact.groupBy("song_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[s], exact[s]) for s in exact)


def test_session_quantiles_bracket_their_ranks(spark, tables_dir):
    events = activity_log(spark, tables_dir)
    lengths = np.sort(np.array([
        r["length"] for r in events.where(F.col("ts").isNotNull()).groupBy("userId", "sessionId")
        .agg((F.max("ts") - F.min("ts")).alias("length")).collect()
    ]))
    got = estimates.approx_session_length_quantiles(events).first()
    for q, value in zip((0.5, 0.9, 0.99), got):
        assert value in set(lengths.tolist())
        at_most = np.searchsorted(lengths, value, side="right") / len(lengths)
        below = np.searchsorted(lengths, value, side="left") / len(lengths)
        assert below - 0.01 <= q <= at_most + 0.01


def test_heavy_hitters_find_every_frequent_track(spark, tables_dir):
    events = activity_log(spark, tables_dir)
    p = events.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    n = p.count()
    exact = {(r["song"], r["artist"]): r["count"] for r in p.groupBy("song", "artist").count().collect()}
    got = {(r["song"], r["artist"]): r["est_plays"] for r in estimates.approx_heavy_hitters(events).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[t] >= 0.005 * n and abs(got[t] - exact[t]) <= 0.001 * n for t in got)


def test_heavy_hitters_with_few_counters_stay_within_bound(spark, tables_dir):
    events = activity_log(spark, tables_dir).repartition(6)
    p = events.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    n = p.count()
    exact = {(r["song"], r["artist"]): r["count"] for r in p.groupBy("song", "artist").count().collect()}
    k = 50
    got = {(r["song"], r["artist"]): r["est_plays"] for r in estimates.approx_heavy_hitters(events, 0.02, k).collect()}
    assert {t for t, c in exact.items() if c >= 0.02 * n} <= got.keys()
    assert all(0 <= exact[t] - got[t] <= n / (k + 1) for t in got)


def test_heavy_hitters_hold_few_counters_however_many_tracks_there_are(monkeypatch):
    # Made-up plays: every third is of one track, all others are of tracks played once.
    k, handled, reduce = 20, [], estimates._reduce_counters
    monkeypatch.setattr(estimates, "_reduce_counters", lambda counts, k: handled.append(len(counts)) or reduce(counts, k))
    names = ["hit" if i % 3 == 0 else f"song {i}" for i in range(30_000)]
    batches = (pd.DataFrame({"song": names[at : at + 100], "artist": "someone"}) for at in range(0, len(names), 100))
    (summary,) = estimates._misra_gries(k)(batches)
    assert max(handled) <= estimates.MOST_COUNTERS * k + 100
    assert sum(handled) <= 2 * len(names)
    assert summary["total"].sum() == len(names)
    assert 0 <= 10_000 - summary.loc[summary["song"] == "hit", "cnt"].sum() <= len(names) / (k + 1)


def _components_brute_force(pairs: pd.DataFrame) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in pairs.user_id:
        parent.setdefault(u, u)
    for _, group in pairs.groupby("song_id"):
        users = group.user_id.tolist()
        for other in users[1:]:
            a, b = find(users[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {u: find(u) for u in parent}
    smallest: dict[str, str] = {}
    for u, r in roots.items():
        smallest[r] = min(smallest.get(r, u), u)
    return {u: smallest[r] for u, r in roots.items()}


def test_components_match_union_find(spark, tables_dir):
    fact = fact_rows(activity_log(spark, tables_dir), song_catalog(spark, tables_dir))
    pairs = fact.select("user_id", "song_id").where(F.col("user_id").isNotNull()).distinct().toPandas()
    got = {r["user_id"]: r["component"] for r in graphs.listener_components(fact).collect()}
    assert got == _components_brute_force(pairs)


def test_components_of_a_chain(spark):
    # Users a..e linked in a chain through songs s1..s4, plus a lone pair.
    rows = [("e", "s4"), ("d", "s4"), ("d", "s3"), ("c", "s3"), ("c", "s2"), ("b", "s2"), ("b", "s1"), ("a", "s1"),
            ("y", "s9"), ("x", "s9"), ("", "s8")]
    fact = spark.createDataFrame(rows, "user_id string, song_id string")
    got = {r["user_id"]: r["component"] for r in graphs.listener_components(fact).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "": ""}


def test_pagerank_matches_dense_power_iteration(spark, tables_dir):
    events = activity_log(spark, tables_dir)
    trans = activity.song_transitions(events).toPandas()
    nodes = sorted(set(zip(trans.from_song, trans.from_artist)) | set(zip(trans.to_song, trans.to_artist)))
    index = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in trans.itertuples():
        u, v = index[(r.from_song, r.from_artist)], index[(r.to_song, r.to_artist)]
        if u != v:
            w[u, v] += r.cnt
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    got = {(x["song"], x["artist"]): x["rank"] for x in graphs.track_pagerank(events).collect()}
    assert len(got) == n
    assert max(abs(got[t] - r[index[t]]) for t in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_settles_within_few_blocks_of_steps(spark, monkeypatch):
    # A made-up graph: a ring of tracks with random jumps, a track that passes nothing on and one that is never reached.
    rng, n = np.random.default_rng(5), 60
    pairs = sorted({(u, (u + 1) % n) for u in range(n)} | {(u, int(v)) for u in range(n) for v in rng.integers(0, n, 4) if u != v} | {(0, n), (n + 1, 3)})
    p = np.zeros((n + 2, n + 2))
    p[tuple(zip(*pairs))] = 1
    p /= np.maximum(p.sum(axis=1, keepdims=True), 1)
    r = np.full(n + 2, 1 / (n + 2))
    for _ in range(300):
        r = 0.15 / (n + 2) + 0.85 * (r @ p + r[n] / (n + 2))
    frame, blocks = type(spark.range(0)), []
    whole = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, eager=True: blocks.append(1) or whole(self, eager))
    edges = spark.createDataFrame([(u, v, float(p[u, v])) for u, v in pairs], "src long, dst long, p double")
    got = {x["id"]: x["rank"] for x in graphs.pagerank(spark.range(n + 2), edges).collect()}
    assert max(abs(got[t] - r[t]) for t in range(n + 2)) < 1e-9
    assert len(blocks) <= 12


def test_pagerank_without_edges_is_even(spark):
    edges = spark.createDataFrame([], "src long, dst long, p double")
    assert [x["rank"] for x in graphs.pagerank(spark.range(4), edges).collect()] == [0.25] * 4


def _exact_similar(fact, min_songs: int) -> dict[tuple[str, str], float]:
    pairs = fact.select("user_id", "song_id").where(F.col("user_id").isNotNull()).distinct().toPandas()
    sets = {u: set(g.song_id) for u, g in pairs.groupby("user_id")}
    sets = {u: s for u, s in sets.items() if len(s) >= min_songs}
    users = sorted(sets)
    out = {}
    for i, a in enumerate(users):
        for b in users[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_similar_listeners_recall_and_exact_scores(spark):
    # Made-up listening sets: groups of users with heavily overlapping songs, plus noise users.
    rng = np.random.default_rng(3)
    rows = []
    for g in range(6):
        base = [f"g{g}s{i}" for i in range(12)]
        for m in range(5):
            kept = [s for s in base if rng.random() < 0.9] + [f"n{g}{m}{j}" for j in range(int(rng.integers(0, 3)))]
            rows += [(f"u{g}{m}", s) for s in kept]
    for u in range(30):
        rows += [(f"z{u}", f"r{int(x)}") for x in rng.integers(0, 300, 8)]
    fact = spark.createDataFrame(rows, "user_id string, song_id string")
    exact = _exact_similar(fact, graphs.MIN_SONGS)
    got = {(r["user_a"], r["user_b"]): r["similarity"] for r in graphs.similar_listeners(fact).collect()}
    strong = {k for k, v in exact.items() if v >= 0.6}
    assert strong and len(strong & got.keys()) >= 0.9 * len(strong)
    assert all(a < b and exact[(a, b)] >= 0.4 and abs(s - exact[(a, b)]) <= 1e-12 for (a, b), s in got.items())
