"""Balanced packing: every token of every document in one place, sequences full and of similar cost."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm import balanced_packing
from starmart.llm.balanced_packing import Piece, cost, fill

SCHEMA = "doc_id long, text string, start string"


@pytest.mark.parametrize("window", [300, 2_000_000])
def test_packing_round_trip(spark, tables_dir, window):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up odd texts beside real rows
    odd = [None, "", " ", "a\r\n\n  b", "<|endoftext|> in a text", " 　", "ab" * 2000, "twice", "twice", "😀"]
    real = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("text").limit(150).collect()
    texts = odd + [r.text for r in real]
    pieces = balanced_packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), size=128, window=window).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        size = sum(n for _, n in places)
        assert size <= 128 and size & (size - 1) == 0
    assert sum(sum(n for _, n in p) < 128 for p in sequences.values()) <= 3 * 7


def test_costs_are_balanced():
    draw = random.Random(8)
    pieces = [Piece(np.zeros(int(min(1024, draw.expovariate(1 / 150) + 1)), np.uint32), k, 0, 0) for k in range(20_000)]
    sequences = sum(len(p.ids) for p in pieces) // 1024
    placed, rest = fill(pieces, [1024] * sequences)
    costs = np.zeros(sequences)
    for p in placed:
        costs[p.sequence] += cost(len(p.piece.ids))
    in_order, at = np.zeros(sequences + 1), 0
    for p in pieces:
        in_order[at // 1024] += cost(len(p.ids))
        at += len(p.ids)
    assert sum(len(p.ids) for p in rest) < 1024
    assert len(placed) < 1.05 * len(pieces)  # few documents are cut
    assert costs.std() < 0.5 * in_order[:-1].std()


def test_no_documents(spark):
    assert balanced_packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [p.length for p in balanced_packing.pack(spark.createDataFrame([(None, None, None)], SCHEMA)).collect()] == [1]
