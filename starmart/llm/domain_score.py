"""How much a document reads like a target domain: cross-entropy difference of two language models.

One model is counted over documents of the target domain, the other over the whole
corpus.  They share the vocabulary (the 256 byte values), the order, the smoothing
and, by scaling, the amount of text, so that a difference in loss per token comes
from the domain alone.  Both are one table of all n-grams that occur, each with its own
counts.  Its rows that share a context stay together, and so many contexts at a time are
sent to all tasks, which add up the losses of the tokens that follow them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.rows import read_table, whole_text
from starmart.llm.toxicity import held_out
from starmart.session import Scratch, ship_with_tasks

ORDER = 5
#: Weight of the shorter model, in occurrences.
SMOOTHING = 4.0
#: N-grams whose losses are sent to all tasks at once, and bytes of text that a task looks at once.
ROUND_GRAMS, SLICE_BYTES = 1 << 23, 4_000_000


def grams(bodies: list[bytes]) -> np.ndarray:
    """For each token of all texts in a row, its n-gram as one number; before a text stand zeros."""
    before = b"\x00" * (ORDER - 1)
    flat = np.frombuffer(before.join([b"", *bodies]), np.uint8).astype(np.int64)
    n = max(0, len(flat) - ORDER + 1)
    found = np.zeros(n, np.int64)
    for k in range(ORDER):
        found = found << 8 | flat[k : k + n]
    lengths = np.array(list(map(len, bodies)), np.int64)
    ends = np.cumsum(lengths + ORDER - 1)
    real = np.ones(len(flat), bool)
    real[((ends - lengths)[:, None] - np.arange(1, ORDER)).ravel()] = False
    return found[real[ORDER - 1 :]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches, the last column of which is the text as bytes, in parts of bounded size."""
    for batch in batches:
        start, size, bodies = 0, 0, []
        for k, body in enumerate(batch.column(batch.num_columns - 1)):
            bodies.append(body.as_py())
            size += len(bodies[-1])
            if size > SLICE_BYTES or k == batch.num_rows - 1:
                yield batch.slice(start, len(bodies)), bodies
                start, size, bodies = k + 1, 0, []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs, added up within the task while that takes bounded memory."""
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for _, bodies in _slices(batches):
        new = np.unique(grams(bodies), return_counts=True)
        both, place = np.unique(np.concatenate([held[0], new[0]]), return_inverse=True)
        counts = np.zeros(len(both), np.int64)
        np.add.at(counts, place, np.concatenate([held[1], new[1]]))
        held = [both, counts]
        if len(both) > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["gram", "n"])
            held = [both[:0], counts[:0]]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["gram", "n"])


def losses(gram: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Bits that a model needs for the last token of each n-gram.

    ``gram`` is sorted and has all n-grams of its contexts; ``pairs`` has the chance of each token after one token.
    """
    context = gram >> 8
    first = np.flatnonzero(np.diff(context, prepend=-1))
    total = np.repeat(np.add.reduceat(counts, first) if len(first) else counts, np.diff(np.append(first, len(gram))))
    return -np.log2((counts + SMOOTHING * pairs[gram & 0xFFFF]) / (total + SMOOTHING))


def after_one(counts: np.ndarray) -> np.ndarray:
    """The chance of each token after one other, with one count spread over the vocabulary."""
    pairs = counts.reshape(256, 256)
    return ((pairs + 1 / 256) / (pairs.sum(axis=1, keepdims=True) + 1)).ravel()


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *bits = model.value
        for batch, bodies in _slices(batches):
            found = grams(bodies)
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            here = known[place] == found
            lengths = np.array(list(map(len, bodies)), np.int64)
            ends = np.cumsum(lengths)
            sums = [np.diff(np.append(0, np.cumsum(np.where(here, b[place], 0), dtype=np.float64))[ends], prepend=0) for b in bits]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths), *map(pa.array, sums)], ["doc_id", "row_id", "n_tokens", "target", "corpus"])

    return score


def domain_scores(docs: DataFrame, target: DataFrame, round_grams: int = ROUND_GRAMS) -> DataFrame:
    """Rows (doc_id, n_tokens, target_loss, corpus_loss, difference), one for each row of ``docs``.

    ``target`` has the texts of the domain.  A negative difference means that the
    document reads more like the domain than like the corpus.  Losses are bits for each
    token.  Empty and NULL texts have no tokens and score 0; rows that repeat count each.
    The documents are read once for each ``round_grams`` distinct n-grams.
    """
    ship_with_tasks(toxicity.__name__)
    ship_with_tasks(__name__)
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    count = lambda texts: texts.select(whole_text().cast("binary").alias("body")).mapInArrow(_count, "gram long, n long")
    corpus, domain = count(docs).select("gram", F.col("n").alias("corpus"), F.lit(0).alias("target")), count(target).select("gram", F.lit(0).alias("corpus"), F.col("n").alias("target"))
    model = scratch.store(corpus.unionByName(domain).groupBy("gram").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus")), "n-grams")
    distinct, *sizes = model.agg(F.count("*"), F.sum("target"), F.sum("corpus")).first()
    scale = (1.0, (sizes[0] or 0) / max(1, sizes[1] or 0))  # as if both had read as much text
    pairs = np.zeros((2, 1 << 16))
    for r in model.groupBy((F.col("gram") % (1 << 16)).alias("pair")).agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus")).collect():
        pairs[:, r.pair] = r.target, r.corpus
    chances = [after_one(n * s) for n, s in zip(pairs, scale, strict=True)]

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), whole_text().cast("binary").alias("body"))
    rounds, parts = max(1, -(-distinct // round_grams)), []
    for number in range(rounds):
        here = F.pmod(F.xxhash64(F.shiftright("gram", 8)), F.lit(rounds)) == number
        table = model.where(here).toArrow().sort_by("gram")
        gram = table["gram"].to_numpy()
        bits = [losses(gram, table[name].to_numpy() * s, chance).astype(np.float32) for name, s, chance in zip(("target", "corpus"), scale, chances, strict=True)]
        if len(gram):
            parts.append(rows.mapInArrow(_score(spark.sparkContext.broadcast((gram, *bits))), f"doc_id {kind}, row_id long, n_tokens long, target double, corpus double"))
    scratch.clear()
    if not parts:
        parts = [rows.select("doc_id", "row_id", *[F.lit(0).alias(c) for c in ("n_tokens", "target", "corpus")])]
    scored = parts[0]
    if len(parts) > 1:
        scored = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "row_id", "n_tokens").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))
    tokens = F.greatest("n_tokens", F.lit(1))
    return scored.select("doc_id", F.col("n_tokens").cast("long"), (F.col("target") / tokens).alias("target_loss"), (F.col("corpus") / tokens).alias("corpus_loss")).withColumn(
        "difference", F.col("target_loss") - F.col("corpus_loss")
    )


def domain_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of all documents that were rated good and are not held out.

    Ratings grow with the corpus, so they are merged with the documents at every size instead of being sent to all tasks.
    """
    good = labels.where("quality = 1 AND toxic = 0").where(~held_out()).select("doc_id").distinct()
    return docs.select("doc_id", whole_text().alias("text")).join(good.hint("merge"), "doc_id", "left_semi").select("text")


def domain_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the documents that were rated good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return domain_scores(docs, domain_texts(docs, labels))
