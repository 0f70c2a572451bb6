"""Packing documents into training sequences of equal length and similar cost.

A sequence costs time in proportion to its tokens plus, for attention, to the square
of each document in it.  Documents are taken by descending length, each into the
sequence of lowest cost that has room for it.  What fits nowhere is cut to fill the
gaps, so sequences are full.  Every task packs the documents it reads, some million
tokens at a time: nothing is shuffled, and the memory needed does not grow.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.rows import read_table, whole_text
from starmart.session import ship_with_tasks

SEQUENCE_TOKENS = 1024
#: Tokens that a task packs at once.
WINDOW_TOKENS = 2_000_000
#: Width of the model.  Its layers take six times as many steps for each token as attention takes for each pair of tokens.
MODEL_WIDTH = 1024
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary splits a text before it merges letters.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, object] = {}


def encoding(path: str | None = None):
    """The byte-level vocabulary of a rank file, by default that in the worker's TOKENIZER_DIR."""
    import tiktoken

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return _encodings[path]


def cost(tokens: int) -> int:
    """Time that a model takes for one document of so many tokens, in steps of attention."""
    return tokens * (6 * MODEL_WIDTH + tokens)


class Piece(NamedTuple):
    ids: np.ndarray
    doc_id: object
    start: int
    doc_tokens: int


class Place(NamedTuple):
    piece: Piece
    sequence: int
    offset: int


def fill(pieces: list[Piece], rooms: list[int]) -> tuple[list[Place], list[Piece]]:
    """Places for pieces in sequences with so much room each, and the pieces that are left when all are full.

    ``rooms`` may hold no more tokens than ``pieces`` do.
    """
    room, costs, placed, rest = list(rooms), [0] * len(rooms), [], []
    open_, asleep = [(0, s) for s in range(len(rooms))], {}
    longest = max(rooms, default=0)

    def put(piece: Piece, s: int) -> None:
        placed.append(Place(piece, s, rooms[s] - room[s]))
        room[s] -= len(piece.ids)
        costs[s] += cost(len(piece.ids))

    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        for size in range(len(piece.ids), longest):  # sequences that were too full for longer pieces
            for s in asleep.pop(size, ()):
                heappush(open_, (costs[s], s))
        longest = len(piece.ids)
        while open_ and room[open_[0][1]] < longest:
            s = heappop(open_)[1]
            asleep.setdefault(room[s], []).append(s)
        if open_:
            s = heappop(open_)[1]
            put(piece, s)
            heappush(open_, (costs[s], s))
        else:
            rest.append(piece)
    gaps = sorted((s for s in range(len(rooms)) if room[s]), key=lambda s: -costs[s])
    left = []
    for piece in rest:
        while gaps and len(piece.ids):
            part = room[gaps[-1]]
            put(piece._replace(ids=piece.ids[:part]), gaps[-1])
            if not room[gaps[-1]]:
                gaps.pop()
            piece = piece._replace(ids=piece.ids[part:], start=piece.start + part)
        if len(piece.ids):
            left.append(piece)
    return placed, left


def _pack(size: int, window: int, path: str | None):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoding(path).encode_to_numpy, TaskContext.get().partitionId() << 40
        waiting, held, kind = [], 0, None

        def table(places: list[Place]) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(places), 10_000):
                rows = [(p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, sequence + s, offset) for p, s, offset in places[k : k + 10_000]]
                first, *rest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(first, kind), *(pa.array(x, pa.int64()) for x in rest)], names)

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py(), allowed_special="all"), 0).astype("<u4")
                waiting.extend(Piece(ids[at : at + size], doc_id, at, len(ids)) for at in range(0, len(ids), size))
                held += len(ids)
                if held >= window:
                    full = held // size
                    placed, waiting = fill(waiting, [size] * full)
                    yield from table(placed)
                    sequence, held = sequence + full, held % size
        full, rest = divmod(held, size)
        # the last tokens go to sequences whose length is a power of two, which need no padding
        placed, _ = fill(waiting, [size] * full + [1 << k for k in reversed(range(size.bit_length())) if rest >> k & 1])
        yield from table(placed)

    return pack_task


def pack(docs: DataFrame, size: int = SEQUENCE_TOKENS, window: int = WINDOW_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Give every token of all documents a place in a sequence of ``size`` tokens.

    Returns one row for each piece: (doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset).  A document is its token ids followed by id 0; NULL text is
    empty.  All sequences are full, but for a few at the end of each task, whose lengths
    are smaller powers of two.  Repeated rows are packed each, and ids may be NULL.
    ``vocabulary`` is a rank file; by default each worker takes it from its TOKENIZER_DIR.
    """
    ship_with_tasks(__name__)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(_pack(size, window, vocabulary), schema)


def pack_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in full sequences of similar cost."""
    return pack(read_table(spark, folder, "documents"))
