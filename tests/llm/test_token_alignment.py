"""Token alignment against a plain count over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from starmart.llm import token_alignment

SCHEMA = "doc_id long, text string, n_a string"


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    names = {k: v for v, k in first.get_vocab().items()}

    def piece(token: int) -> bytes:
        name = second.id_to_piece(token)
        return bytes([int(name[3:5], 16)]) if second.is_byte(token) else name.replace("▁", " ").encode()

    links, shapes = [], []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [bytes(letters[c] for c in names[t]) for t in a], [piece(t) for t in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            links.append([])
            shapes.append((0, 0, 0, ""))
            continue
        end_a, end_b = np.cumsum(list(map(len, bytes_a))), np.cumsum(list(map(len, bytes_b)))
        start_a, start_b = np.append(0, end_a[:-1]), np.append(0, end_b[:-1])
        links.append([(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if start_a[i] < end_b[j] and start_b[j] < end_a[i]])
        groups, i, j = [], 0, 0
        for end in sorted(set(end_a.tolist()) & set(end_b.tolist())):
            x, y = int((end_a <= end).sum()), int((end_b <= end).sum())
            groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
            i, j = x, y
        shapes.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for found in links for pair in found)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        (k, *shape[:3], len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found), shape[3])
        for k, (found, shape) in enumerate(zip(links, shapes, strict=True))
    ]


@pytest.fixture(scope="module")
def texts(spark, tables_dir):
    """Some real rows and made-up odd ones: white space of all kinds, control letters, special tokens' names, long runs."""
    odd = [
        None, "", " ", "  ", "a", " a ", "a  b   c", "line\n\n  next\r\n\r\nlast\t", "x;\r y", "été   naïve　終", "<|endoftext|> <s> <0x41>", "▁ turns into a space",
        "\x00\x1c\x1d!\x1f", "😀 ok 👩‍👩‍👧", "don't I'll we've", "ab" * 4000, "a" * 3000 + " b", "same words", "same words", " x\x85y", "end  ", "é ﬁ ①",
    ]
    real = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).where("n_chars < 1500").select("text").limit(60)
    return odd + [r.text for r in real.collect()]


@pytest.mark.parametrize("bounds", [{}, {"shard_pairs": 50, "round_pairs": 400}])
def test_alignment_matches_a_plain_count(spark, texts, bounds):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA).repartition(5)
    assert sorted(map(tuple, token_alignment.align(docs, **bounds).collect())) == plain_alignment(texts)


def test_no_texts(spark):
    assert token_alignment.align(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = token_alignment.align(spark.createDataFrame([(None, None, None), (None, None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in blank] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2


def test_hash_function_numbers_each_pair_once():
    pairs = np.unique(np.random.default_rng(3).integers(0, 1 << 36, 20_000))
    bits, levels, ordered = token_alignment.hash_function(pairs)
    numbers = token_alignment.PairNumbers(1, [(0, levels, np.packbits(bits).tobytes(), ordered.tobytes())])
    which, found = numbers.find(pairs)
    assert len(which) == len(pairs) and sorted(found.tolist()) == list(range(len(pairs)))
    assert len(numbers.find(np.arange(1 << 36, (1 << 36) + 1000))[0]) == 0
