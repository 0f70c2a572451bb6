"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

The anchors are a stated query set.  They are read in blocks of bounded size, and each
block meets all rows once for its positives and once for its negatives.  The scores of
an anchor's positives are upper limits that split the scores into disjoint slots.
Every task keeps the best few rows of each slot, and so does the merge of all tasks.
What lies below any one limit is then the rest of the anchor's slots in descending
order, so overlapping windows are answered from one small list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import Scratch, ship_with_tasks, stored

#: Positives of an anchor, negatives of a positive, and the least score of a negative in hundredths of the positive's.
POSITIVES, NEGATIVES, LEAST_SHARE = 5, 5, 80
#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Anchors that are sent to all tasks at once, and scores that a task holds at once.
BLOCK_ANCHORS, CELLS = 4096, 2_000_000


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(valid, vectors): whether all components are finite, and the scaled vectors, cut or filled up with zeros to ``size``."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(flat)) - (np.cumsum(lengths) - lengths)[row]
    valid = column.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(flat)], minlength=len(column)) == 0)
    used = valid[row] & (place < size)
    vectors = np.zeros((len(column), size))
    vectors[row[used], place[used]] = np.floor(SCALE * flat[used])
    return valid, vectors


def best(cell: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each cell; of equal scores the smaller id comes first."""
    order = np.lexsort((vec_id, -score, cell))
    ordered = cell[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < most]


def _scan(block, same_label: bool, most: int):
    """From rows (vec_id, label, embedding) to the best (anchor_id, slot, vec_id, score) of a task.

    ``block`` has the anchors' ids, labels and vectors, the upper limits of their slots
    in descending order, and the least score that counts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, anchor_labels, vectors, upper, least = block.value
        slots = upper.shape[1]
        worst = np.repeat(least[:, None], slots, axis=1)  # what a row has to reach in a slot
        held = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        reach = np.sqrt((vectors**2).sum(axis=1).max(initial=0))
        for batch in batches:
            valid, others = whole_vectors(batch.column(2), vectors.shape[1])
            valid &= batch.column(0).is_valid().to_numpy(zero_copy_only=False) & batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            if not valid.any():
                continue
            ids, labels = (batch.column(k).filter(pa.array(valid)).to_numpy(zero_copy_only=False) for k in (0, 1))
            others = others[valid]
            # sums of whole numbers below 2**24 are exact in single precision
            exact = np.float32 if reach * np.sqrt((others**2).sum(axis=1).max()) < 2**24 else np.float64
            mine = vectors.astype(exact)
            for start in range(0, len(ids), max(1, CELLS // len(anchors))):
                part = slice(start, start + max(1, CELLS // len(anchors)))
                scores = mine @ others[part].astype(exact).T
                a, b = np.nonzero((scores <= upper[:, :1]) & (scores >= worst.min(axis=1)[:, None]))
                score = scores[a, b].astype(np.float64)
                b += start
                slot = (score[:, None] <= upper[a]).sum(axis=1) - 1
                fits = ((anchor_labels[a] == labels[b]) == same_label) & (anchors[a] != ids[b]) & (score >= worst[a, slot])
                held = [np.concatenate(x) for x in zip(held, (a[fits] * slots + slot[fits], score[fits], ids[b[fits]]), strict=True)]
                kept = best(*held, most)
                held = [x[kept] for x in held]
                full = np.bincount(held[0], minlength=worst.size) == most
                last = np.append(held[0][1:] != held[0][:-1], True)[: len(held[0])]
                ends = held[0][last]
                worst.ravel()[ends[full[ends]]] = held[1][last][full[ends]]
        cell, score, vec_id = held
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[cell // slots]), pa.array((cell % slots).astype(np.int32)), pa.array(vec_id), pa.array(score.astype(np.int64))],
            ["anchor_id", "slot", "vec_id", "score"],
        )

    return scan


def _top(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` best rows of each group, with their ``place`` from 1; Spark keeps only so many of a task before it shuffles."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_share: int = LEAST_SHARE, block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` chooses, among all ``rows`` (vec_id, label, embedding).

    A score is the whole inner product of two scaled vectors; higher comes first, on
    ties the smaller vec_id.  An anchor's positives are the first rows of its label.
    The negatives of a positive are the first rows of other labels that score at most
    as high as it and at least ``least_share`` percent of that.  Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a NULL id, label or vector, or with a component that is NULL or not
    finite, take no part.  Shorter vectors count as if zeros followed.  Of anchors that
    repeat an id one counts; other repeated rows count each.  Scores are exact up to 2**53.
    """
    ship_with_tasks(__name__)
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scratch = Scratch(spark)
    anchors = scratch.store(rows.where(is_anchor & usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("of")), "anchors")
    count, size = anchors.agg(F.count("*"), F.max(F.size("of.embedding"))).first()
    blocks = -(-count // block_anchors)
    found = []

    def scan(block: tuple, same_label: bool, most: int) -> DataFrame:
        return rows.mapInArrow(_scan(spark.sparkContext.broadcast(block), same_label, most), "anchor_id long, slot int, vec_id long, score long")

    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).select("vec_id", "of.label", "of.embedding").toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        vectors = whole_vectors(pa.concat_arrays(block["embedding"].chunks), max(1, size))[1]
        unlimited = np.full((len(ids), 1), np.inf)
        near = _top(scan((ids, labels, vectors, unlimited, -unlimited[:, 0]), True, positives), ["anchor_id"], positives)
        near = scratch.store(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("place").alias("nth")), "positives")
        limits = near.toArrow()  # at most ``positives`` rows for each anchor of the block
        order = np.argsort(ids)
        row = order[np.searchsorted(ids, limits["anchor_id"].to_numpy(), sorter=order)]
        score = limits["positive_score"].to_numpy()
        upper = np.full((len(ids), positives), -np.inf)
        upper[row, limits["nth"].to_numpy() - 1] = score
        least = np.full(len(ids), np.inf)  # a negative positive score has an empty window
        np.minimum.at(least, row[score >= 0], -(-least_share * score[score >= 0] // 100))
        slots = _top(scan((ids, labels, vectors, upper, least), False, negatives), ["anchor_id", "slot"], negatives)
        below = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("below"))
        found.append(stored(near.join(below, "anchor_id"), "hard-negatives"))
    scratch.clear()
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    limit = F.col("positive_score")
    window = F.filter("below", lambda n: (-n["order"] <= limit) & (-n["order"] * 100 >= limit * least_share))
    return every.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(window, 1, negatives)).alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.order")).alias("negative_score"),
    )
