"""Graph jobs over listening data: listener communities, track PageRank and similar listeners.

All three iterate or join DataFrames; no graph is ever gathered on the driver
or in one task.  Iterations cut their lineage with ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes at most a few steps.

* Communities: connected components of the bipartite user-song graph, found by
  contracting paths to stars, in a number of rounds that grows with the
  logarithm of the longest path.
* PageRank: power iteration over the weighted track-transition graph (tracks
  numbered densely, so joins are on integers), with the rank of tracks
  without out-edges spread evenly, until the total change is below a
  tolerance.
* Similar listeners: MinHash signatures of each user's song set, banded into
  buckets (locality-sensitive hashing); users sharing a bucket are candidates,
  and the Jaccard similarity of every candidate pair is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.identity import with_dense_ids
from starmart.plans.activity import song_transitions
from starmart.plans.star import fact_rows
from starmart.sources.tables import activity_log, song_catalog

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-9
STEPS_PER_CHECK = 5
MINHASH_BANDS = 40
MINHASH_ROWS = 4
MIN_SONGS = 5
SIMILARITY_FLOOR = 0.5


# -- listener communities ---------------------------------------------------------


def listener_components(fact: DataFrame) -> DataFrame:
    """Each user_id of the fact rows with its component: the smallest user_id reachable through shared songs."""
    heard = fact.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    # users sort before songs, so the smallest node of a community is a user
    user, song = F.concat(F.lit("0"), "user_id"), F.concat(F.lit("1"), "song_id")
    linked = connected_components(heard.select(user.alias("a"), song.alias("b")).distinct())
    name = lambda node: F.substring(node, 2, F.length(node))
    return linked.where(F.col("node").startswith("0")).select(
        name(F.col("node")).alias("user_id"), name(F.col("root")).alias("component")
    )


# -- track PageRank ----------------------------------------------------------------


def transition_graph(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: every track in any transition with a dense integer id, and weighted edges.

    ``nodes`` holds ``id, song, artist``; ``edges`` holds ``src, dst, p`` between
    different tracks, with ``p = w / W(src)`` the share of the source's
    out-weight.  Ids are assigned by the distributed dense numbering, so the
    iterations join on integers instead of text.
    """
    ends = transitions.select(F.col("from_song").alias("song"), F.col("from_artist").alias("artist")).union(
        transitions.select(F.col("to_song").alias("song"), F.col("to_artist").alias("artist"))
    ).distinct()
    nodes = with_dense_ids(ends, "id", ["song", "artist"]).checkpoint(eager=True)
    src = nodes.select(F.col("id").alias("src"), F.col("song").alias("from_song"), F.col("artist").alias("from_artist"))
    dst = nodes.select(F.col("id").alias("dst"), F.col("song").alias("to_song"), F.col("artist").alias("to_artist"))
    weighted = (
        transitions.join(src, ["from_song", "from_artist"])
        .join(dst, ["to_song", "to_artist"])
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst", F.col("cnt").cast("double").alias("w"))
    )
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("_W"))
    edges = weighted.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOLERANCE) -> DataFrame:
    """``id, rank`` solving r = (1-d)/N + d * (sum of r(u) p(u,v) + D/N); ranks sum to 1.

    The rank of tracks without out-edges (D) is spread evenly, which makes the
    solution proportional to the solution x of the linear system
    x = 1/N + d * (sum of x(u) p(u,v)), where such tracks simply pass nothing
    on.  Power iteration on x needs no global sum per step, and a track
    without in-edges keeps x = 1/N, so only tracks with in-edges are carried:
    each step is one join of the edges to x and one aggregation by target.
    The ranks are x divided by its total.  Steps run in blocks of
    :data:`STEPS_PER_CHECK` per job, each block ending in a checkpoint, until
    a block changes x by less than ``tol`` of its total (L1).

    What steps alone correct slowest is the total of x.  The carried tracks'
    total has to be what they get from 1/N and from the others, plus ``d`` times
    what those of them with out-edges hold, so each block ends by scaling them to
    fit.  That cuts the steps to a fraction, unless the graph falls into parts.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    base = 1.0 / n
    # Dealt by source once and kept, so that a step only shuffles what it adds up by target.
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.checkpoint(eager=True).repartition(partitions, "src").persist()

    def step(x: DataFrame) -> DataFrame:
        sources = x.select(F.col("id").alias("src"), "x")
        return (
            edges.join(sources, "src", "left")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.coalesce("x", F.lit(base)) * F.col("p"))).alias("x"))
        )

    sources = edges.select(F.col("src").alias("id")).distinct().withColumn("_passes", F.lit(True)).checkpoint(eager=True)
    x = edges.select(F.col("dst").alias("id")).distinct().select("id", F.lit(base).alias("x")).checkpoint(eager=True)
    held = x.count()
    given = held * base + damping * base * sources.join(x, "id", "left_anti").count()
    while True:
        previous = x
        for _ in range(STEPS_PER_CHECK):
            x = step(x)
        x = x.checkpoint(eager=True)
        change, reached, passed = (
            x.join(previous.select("id", F.col("x").alias("_old")), "id")
            .join(sources, "id", "left")
            .agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x"), F.sum(F.when(F.col("_passes"), F.col("x"))))
            .first()
        )
        if held == 0 or change < tol * (reached + (n - held) * base):
            total = (reached or 0.0) + (n - held) * base
            edges.unpersist()
            return nodes.join(x, "id", "left").select(
                "id", (F.coalesce("x", F.lit(base)) / F.lit(total)).alias("rank")
            )
        x = x.select("id", (F.col("x") * F.lit(given / (reached - damping * (passed or 0.0)))).alias("x"))


def track_pagerank(events: DataFrame) -> DataFrame:
    """PageRank of every track (song, artist) in the within-session transition graph."""
    nodes, edges = transition_graph(song_transitions(events))
    return pagerank(nodes, edges).join(nodes, "id").select("song", "artist", "rank")


# -- similar listeners ---------------------------------------------------------------


def _minhash_signatures(sets: DataFrame, hashes: int) -> DataFrame:
    """Per user, the minimum over its songs of each of ``hashes`` seeded 64-bit hashes."""
    return sets.groupBy("user_id").agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("song_id"))).alias(f"h{i}") for i in range(hashes)]
    )


def similar_listeners(
    fact: DataFrame,
    min_songs: int = MIN_SONGS,
    floor: float = SIMILARITY_FLOOR,
    bands: int = MINHASH_BANDS,
    rows: int = MINHASH_ROWS,
) -> DataFrame:
    """Pairs ``user_a < user_b`` of users with at least ``min_songs`` songs and Jaccard similarity >= ``floor``.

    With ``bands`` bands of ``rows`` hashes, a pair of similarity s becomes a
    candidate with probability 1 - (1 - s^rows)^bands (over 0.99 at s = 0.6).
    Every candidate's similarity is exact: its shared songs are counted by a
    join on (user, song), and the set sizes come from the per-user counts.
    """
    pairs = fact.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()).select("user_id", "song_id").distinct()
    sizes = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_songs)
    sets = pairs.join(sizes.select("user_id"), "user_id", "left_semi").checkpoint(eager=True)
    sig = _minhash_signatures(sets, bands * rows)
    buckets = sig.select(
        "user_id",
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("band"),
                     F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"))
            for b in range(bands)
        ])).alias("_b"),
    ).select("user_id", "_b.band", "_b.bucket")
    a = buckets.select(F.col("user_id").alias("user_a"), "band", "bucket")
    b = buckets.select(F.col("user_id").alias("user_b"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct()
    candidates = candidates.checkpoint(eager=True)
    shared = (
        candidates.join(sets.select(F.col("user_id").alias("user_a"), "song_id"), "user_a")
        .join(sets.select(F.col("user_id").alias("user_b"), "song_id"), ["user_b", "song_id"])
        .groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    with_sizes = shared.join(sizes.select(F.col("user_id").alias("user_a"), F.col("size").alias("size_a")), "user_a").join(
        sizes.select(F.col("user_id").alias("user_b"), F.col("size").alias("size_b")), "user_b"
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return with_sizes.select("user_a", "user_b", similarity.alias("similarity")).where(F.col("similarity") >= floor)


# -- jobs over the input tables ----------------------------------------------------


def listener_graph_components_report(spark: SparkSession, tables: str) -> DataFrame:
    """Communities of users linked by songs they both played."""
    return listener_components(fact_rows(activity_log(spark, tables), song_catalog(spark, tables)))


def song_transition_pagerank_report(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of tracks over within-session transitions."""
    return track_pagerank(activity_log(spark, tables))


def similar_listeners_report(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of users whose played-song sets overlap strongly."""
    return similar_listeners(fact_rows(activity_log(spark, tables), song_catalog(spark, tables)))
