"""Mixing sources to target weights along a training run.

Every source has a weight that changes linearly over the run.  The integral of the
weight sets the source's share of the words; inverting the source's cumulative
demand gives each of its documents a position in the run.  Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.rows import read_table, whole_text
from starmart.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Mean weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: How far each of those weights moves: it starts at weight * (1 - drift) and ends at weight * (1 + drift).
DRIFTS = (-0.5, 0.0, 0.5)
#: Words of the mix for each word of the input, and how often a source may be repeated at most.
SHARE, MOST_REPEATS = 1.5, 2
#: Documents of one source that are added up in one sorted group.
GROUP_ROWS = 20_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Add ``place`` (rank of the source) and ``target`` (words to take) to rows (source, source_size).

    Sources share ``share`` of all words by weight.  A source that would exceed
    ``most_repeats`` times its size stops there and the others share the excess:
    each target is the smaller of that limit and weight * level, with one level for all.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    before = lambda column: F.coalesce(F.sum(column).over(by_limit), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before("_limit")) / (F.sum("_weight").over(everything) - before("_weight"))
    return (
        sizes.withColumn("place", place)
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * float(most_repeats))
        .withColumn("_level", level)
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_size", "place", "target")
    )


def mix(
    docs: DataFrame,
    carry: Sequence[str],
    weights: Sequence[float] = WEIGHTS,
    drifts: Sequence[float] = DRIFTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """Say how many words the mix takes of each row of ``docs``, and where in the run.

    Returns (row, size, source_size, target, taken, uses): ``row`` holds the
    columns named by ``carry``; ``uses`` lists each use of the document as
    (words, position), position running from 0 to 1.  A source is read in a fixed
    shuffled order, as often as its target needs, and the last use is cut so that
    the source gives its target to the word.  NULL text has no words; a NULL
    source is a source of its own; documents without words have no use.
    """
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    text = whole_text()
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), text)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col("source").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), order.alias("_order"),
        F.pmod(order, F.lit(groups)).alias("_group"),
    )
    group_sizes = stored(rows.groupBy("source", "_group").agg(F.sum("size").alias("_sum")), "mix-sizes")
    targets = source_targets(group_sizes.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = group_sizes.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_group").alias("_of"), "_before", "source_size", "place", "target"
    )
    within = Window.partitionBy("source", "_group").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_before") + F.sum("size").over(within) - F.col("size")
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of"))).withColumn("_start", start)

    drift = F.element_at(F.array(*map(F.lit, drifts)), (F.col("place") % len(drifts) + 1).cast("int"))
    words = F.round("target").cast("long")
    rows = rows.withColumn("_first_weight", 1 - drift).withColumn("_slope", 2 * drift).withColumn("_words", words)

    def use(repeat):
        began = repeat * F.col("source_size") + F.col("_start")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_words") - began))
        # demand up to t is first_weight * t + slope * t^2 / 2; solve it for the middle of this use
        demand = (began + taken / 2) / F.col("_words")
        position = 2 * demand / (F.col("_first_weight") + F.sqrt(F.col("_first_weight") ** 2 + 2 * F.col("_slope") * demand))
        return F.struct(taken.alias("words"), position.alias("position"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), use), lambda u: u["words"] > 0)
    return rows.withColumn("uses", uses).select(
        "row", "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]).alias("taken"), "uses",
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words the mix takes; in the order in which the run first meets them."""
    mixed = mix(read_table(spark, folder, "documents"), ["doc_id"])
    first = F.array_min(F.transform("uses", lambda u: u["position"]))
    return (
        mixed.select("row.doc_id", "size", "source_size", "target", "taken", first.alias("first_position"))
        .orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the run in training order, with the columns of ``docs``.

    A document that is used twice comes twice.  Texts stay whole: the last use of a
    source, which its target may ask for in part, counts in full or not at all,
    whichever comes nearer to the target.
    """
    used = mix(docs, docs.columns).select("row", "size", F.explode("uses").alias("use"))
    return used.where(2 * F.col("use.words") >= F.col("size")).orderBy("use.position").select("row.*")
