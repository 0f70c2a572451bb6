"""Packing documents into training sequences with minimum bin slack.

Documents become pieces of at most one sequence.  Pieces of equal length are
interchangeable, so the packing itself needs only how many pieces there are of each
length: per bin, a bitset of reachable sums finds the fullest combination of
available lengths, and the combination is used as often as the counts allow.  That
table has one row for each length whatever the size of the corpus; handing the
pieces to their places is a join.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.rows import read_table, whole_text
from starmart.llm.word_tokens import WordTokens
from starmart.session import ship_with_tasks, stored

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
#: Characters that are tokenised at once.
SLICE_CHARS = 2_000_000

_tokens: dict[str, WordTokens] = {}


def slices(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges of about ``most`` characters, a longer row alone."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end


def _pieces(size: int, path: str | None):
    """A function from documents (doc_id, text) to their pieces.

    ``nth`` counts the pieces of one length within the task, from 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        if file not in _tokens:
            _tokens[file] = WordTokens(file)
        encode, task, seen = _tokens[file].encode, TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for a, b in slices(np.array(pa.compute.utf8_length(batch.column(1))), SLICE_CHARS):
                ids, ends = encode(batch.column(1).slice(a, b - a).to_pylist())
                ids = ids.astype("<u4")
                rows = []
                for k, (start, end) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)):
                    for piece, at in enumerate(range(start, end, size)):
                        length = min(size, end - at)
                        rows.append((a + k, piece, at - start, length, zlib.crc32(ids[at : at + length]), seen[length]))
                        seen[length] += 1
                row, piece, start, length, crc, nth = map(np.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x.astype(np.int64)) for x in (start, length, crc, nth)), pa.array([task] * len(row), pa.int32())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task"],
                )

    return cut


def fullest(available: dict[int, int], size: int) -> dict[int, int]:
    """The lengths, with counts, of the fullest bin that holds the longest available piece."""
    longest = max(available)
    room, reach, steps = size - longest, 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(available, reverse=True):
        for _ in range(min(available[length] - (length == longest), room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, found = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            found[length] = found.get(length, 0) + 1
            total -= length
    return found


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first nth, end nth, pieces in a bin, first sequence, offset).

    Each combination uses up at least one length or all but a few of its pieces,
    so the plan is bounded by ``size`` and not by the number of pieces.
    """
    left, given, plan, sequence = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), [], 0
    while left:
        found = fullest(left, size)
        times = min(left[length] // n for length, n in found.items())
        offset = 0
        for length, n in found.items():
            plan.append((length, given[length], given[length] + n * times, n, sequence, offset))
            given[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(docs: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Cut documents into pieces of at most ``size`` tokens and give each a place in a sequence.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).  A
    document is its token ids followed by id 0; NULL text is empty.  ``vocabulary``
    is a tokenizer file; by default each worker takes it from its TOKENIZER_DIR.
    """
    from starmart.llm import word_tokens

    ship_with_tasks(word_tokens.__name__)
    ship_with_tasks(__name__)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, nth long, task int"
    pieces = stored(docs.select("doc_id", whole_text().alias("text")).mapInArrow(_pieces(size, vocabulary), schema), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    columns = "of long, first long, end long, each long, sequence long, at long"
    plan = F.broadcast(docs.sparkSession.createDataFrame(packing_plan(counts, size), columns))
    rank = F.col("nth") + F.col("before")
    in_bin = F.col("rank") - F.col("first")
    return (
        pieces.join(before, ["length", "task"]).withColumn("rank", rank)
        .join(plan, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.floor(in_bin / F.col("each"))).alias("sequence_id"),
            (F.col("at") + in_bin % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def pack_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(read_table(spark, folder, "documents"))
