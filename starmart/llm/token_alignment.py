"""Which tokens of one vocabulary go with which of another: aligned by bytes, counted over the corpus.

Two tokens are linked where they cover a byte in common.  Neither vocabulary joins a
word to the space after it, so each distinct word of a worker is tokenised and aligned
once.  The corpus' distinct token pairs get consecutive numbers from a minimal perfect
hash function: a cascade of bit arrays, in each of which a pair is settled when no other
one falls on its bit.  Its counts are then dense vectors, one for each task, which are
summed as a tree.  A second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import balanced_packing, shingles
from starmart.llm.balanced_packing import encoding
from starmart.llm.rows import read_table, whole_text
from starmart.llm.shingles import mixed
from starmart.session import Scratch, ship_with_tasks

PIECES = "piece_bpe_32k.model"
#: Pairs that one task gives numbers to, and pairs whose counts are sent to all tasks at once.
SHARD_PAIRS, ROUND_PAIRS = 1 << 16, 1 << 22
#: Bits for each pair that a level of the hash function has left, and vectors that one task adds up.
SPARSITY, FAN_IN = 2, 32
#: Words a worker remembers, and bytes of the words it aligns at once.
REMEMBERED_WORDS, SLICE_CHARS = 400_000, 4_000_000
#: A token pair is one number: the first id times 2**20 plus the second.
SECOND_BITS = 20
#: All white space, as the inside of a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and a word.  A carriage return doesn't end a word, since pieces such as ";\r" hold one.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:\r[{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Alignments(dict):
    """Maps a word to its number; ``sizes``, ``links`` and ``texts`` say how the words with those numbers are aligned."""

    def __init__(self, ranks: str | None, pieces: str | None, with_texts: bool = False):
        import sentencepiece

        self.first, self.with_texts = encoding(ranks), with_texts
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(name)) else name.replace("\u2581", " ").encode() for name in names]
        self.first_length = np.array([len(self.first.decode_single_token_bytes(k)) for k in range(self.first.n_vocab)])
        self.second_length = np.array(list(map(len, self.second_bytes)))
        self.forgotten = 0
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.texts: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)  # tokens of either kind, groups, links, and whether the bytes differ
        self.links = np.zeros(0, np.int64)
        self.forgotten += 1

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.sizes) + len(self.new)
        self.new.append(word)
        return number

    def _learn(self) -> None:
        """Tokenise and align the new words, all in one row: each end of a token closes one link."""
        words, self.new = self.new, []
        first = list(map(self.first.encode_ordinary, words))
        # the line feed keeps the vocabulary from adding a space; it and that space are two tokens
        second = [ids[2:] for ids in self.second.encode(["\n" + w for w in words], num_threads=1)]
        same = [b"".join([self.second_bytes[t] for t in ids]) == word.encode() for word, ids in zip(words, second, strict=True)]
        first, second = ([ids if ok else [] for ids, ok in zip(tokens, same, strict=True)] for tokens in (first, second))
        n_first, n_second = (np.array(list(map(len, tokens)), np.int64) for tokens in (first, second))
        a, b = (np.array([t for ids in tokens for t in ids], np.int64) for tokens in (first, second))
        end_a, end_b = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        ends = np.union1d(end_a, end_b)
        links = a[np.searchsorted(end_a, ends)] << SECOND_BITS | b[np.searchsorted(end_b, ends)]
        both = np.isin(end_a, end_b)
        groups = np.bincount(np.repeat(np.arange(len(words)), n_first)[both], minlength=len(words))
        self.sizes = np.concatenate([self.sizes, np.column_stack([n_first, n_second, groups, n_first + n_second - groups, ~np.array(same, bool)])])
        self.links = np.concatenate([self.links, links])
        if self.with_texts:
            a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
            cut_a, cut_b = (np.append(0, np.flatnonzero(np.isin(x, y)) + 1).tolist() for x, y in ((end_a, end_b), (end_b, end_a)))
            parts = [f"{','.join(a[i:j])}|{','.join(b[k:m])}" for i, j, k, m in zip(cut_a[:-1], cut_a[1:], cut_b[:-1], cut_b[1:], strict=True)]
            at = np.append(0, np.cumsum(groups)).tolist()
            self.texts.extend(";".join(parts[i:j]) for i, j in zip(at[:-1], at[1:], strict=True))

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, ends, aligned): the numbers of all words in a row, where each text ends, and which texts align."""
        if len(self.sizes) > REMEMBERED_WORDS:
            self.forget()
        numbers, ends = [], []
        for text in texts:
            if text:
                numbers.extend(map(self.__getitem__, _WORD.findall(" " + text)))
            ends.append(len(numbers))
        if self.new:
            self._learn()
        words, ends = np.array(numbers, np.int64), np.array(ends, np.int64)
        return words, ends, (_sums(self.sizes[words, 4], ends) == 0) & (np.diff(ends, prepend=0) > 0)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that end at ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches, the last column of which is the text, in parts of bounded size."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for k, text in enumerate(batch.column(batch.num_columns - 1)):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > SLICE_CHARS or k == batch.num_rows - 1:
                yield batch.slice(start, len(texts)), texts
                start, size, texts = k + 1, 0, []


def _linked(batches: Iterator[pa.RecordBatch], known: Alignments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs, how often each is linked) in all texts of a task; a pair may come several times."""
    often = np.zeros(0, np.int64)
    for _, texts in _text_slices(batches):
        if len(known.sizes) > REMEMBERED_WORDS:  # reading on forgets these words
            yield known.links, np.repeat(often, known.sizes[:, 3])
            often = np.zeros(0, np.int64)
        words, ends, aligned = known.read(texts)
        now = np.bincount(words[np.repeat(aligned, np.diff(ends, prepend=0))], minlength=len(known.sizes))
        now[: len(often)] += often
        often = now
    yield known.links, np.repeat(often, known.sizes[:, 3])


def _shard_of(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(pairs.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)


def _bit(pairs: np.ndarray, level: int, size) -> np.ndarray:
    return (mixed(pairs.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def hash_function(pairs: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """(bits, size of each level, the pairs in the order of their numbers) of a minimal perfect hash of distinct pairs."""
    levels, settled = [], []
    while len(pairs):
        place = _bit(pairs, len(levels), SPARSITY * len(pairs))
        alone = np.bincount(place, minlength=SPARSITY * len(pairs)) == 1
        levels.append(alone)
        done = alone[place]
        settled.append(pairs[done][np.argsort(place[done])])
        pairs = pairs[~done]
    return np.concatenate([np.zeros(0, bool), *levels]), list(map(len, levels)), np.concatenate([np.zeros(0, np.int64), *settled])


class PairNumbers:
    """The hash functions of some shards as one: from token pairs to consecutive numbers.

    ``rows`` are (shard, levels, bits, pairs), the pairs of a shard in the order of their numbers.
    """

    def __init__(self, shards: int, rows: list[tuple]):
        depth = max(len(levels) for _, levels, _, _ in rows)
        self.shards, self.first, self.size = shards, np.zeros((shards, depth), np.int64), np.zeros((shards, depth), np.int64)
        start, bits = 0, []
        for shard, levels, packed, _ in rows:
            ends = start + np.cumsum(levels)
            self.size[shard, : len(levels)], self.first[shard, : len(levels)] = levels, ends - levels
            bits.append(np.unpackbits(np.frombuffer(packed, np.uint8), count=sum(levels)))
            start = int(ends[-1])
        bits = np.concatenate(bits)
        self.number = np.where(bits, np.cumsum(bits, dtype=np.int64) - 1, -1)
        self.pairs = np.concatenate([np.frombuffer(pairs, np.int64) for *_, pairs in rows])
        self.ends = dict(zip([r[0] for r in rows], np.cumsum([len(r[3]) // 8 for r in rows]).tolist(), strict=True))

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which, numbers): the places of those pairs that have a number in these shards, and their numbers.

        Any pair falls on some bit, so the pair that owns the number is compared.
        """
        shard, found = _shard_of(pairs, self.shards), np.full(len(pairs), -1)
        which = left = np.flatnonzero(self.size[shard, 0])
        for level in range(self.size.shape[1]):
            size = self.size[shard[left], level]
            left, size = left[size > 0], size[size > 0]
            found[left] = self.number[self.first[shard[left], level] + _bit(pairs[left], level, size)]
            left = left[found[left] < 0]
        which = which[found[which] >= 0]
        which = which[self.pairs[found[which]] == pairs[which]]
        return which, found[which]


def _packed(vector: np.ndarray) -> bytes:
    return pa.compress(vector.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, decompressed_size=8 * size, codec="zstd", asbytes=True), np.int64)


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    """The sum of some vectors of one shard."""
    size = int(frame["size"].iat[0])
    total = reduce(np.add, (_unpacked(p, size) for p in frame["counts"]))
    return pd.DataFrame({"shard": frame["shard"].iloc[:1], "branch": frame["branch"].iloc[:1] // FAN_IN, "size": [size], "counts": [_packed(total)]})


def _count(numbering):
    """From (pair, often) to one vector for each shard: how often each of its pairs is linked in the task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = PairNumbers(*numbering.value)
        total, start = np.zeros(len(numbers.pairs), np.int64), 0
        for batch in batches:
            which, place = numbers.find(batch.column(0).to_numpy())
            np.add.at(total, place, batch.column(1).to_numpy()[which])
        for shard, end in numbers.ends.items():
            row = (shard, TaskContext.get().partitionId(), end - start, _packed(total[start:end]))
            if total[start:end].any():
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["shard", "branch", "size", "counts"])
            start = end

    return count


def _look_up(numbering, counted, ranks: str | None, pieces: str | None):
    """From (doc_id, row_id, text) to sizes, corpus counts and groups, with the counts of the numbered pairs alone."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, known = PairNumbers(*numbering.value), Alignments(ranks, pieces, with_texts=True)
        counts, highest = counted.value
        best = counts == highest[numbers.pairs & (1 << SECOND_BITS) - 1]
        forgotten, looked_up, sums = 0, 0, np.zeros((0, 2), np.int64)  # links that are best, and the counts of all, for each known word
        for batch, texts in _text_slices(batches):
            words, ends, aligned = known.read(texts)
            if forgotten != known.forgotten:
                forgotten, sums, looked_up = known.forgotten, sums[:0], 0
            which, place = numbers.find(known.links[looked_up:])
            values = np.zeros((len(known.links) - looked_up, 2), np.int64)
            values[which] = np.column_stack([best[place], counts[place]])
            at, looked_up = np.cumsum(known.sizes[len(sums) :, 3]), len(known.links)
            sums = np.concatenate([sums, np.column_stack([_sums(values[:, k], at) for k in (0, 1)])])
            columns = [*known.sizes[words, :4].T, *sums[words].T]
            starts = np.append(0, ends[:-1])
            digests = ["" if not ok else hashlib.sha256(";".join(map(known.texts.__getitem__, words[i:j].tolist())).encode()).hexdigest() for i, j, ok in zip(starts, ends, aligned, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(_sums(c, ends) * aligned) for c in columns), pa.array(digests, pa.string())],
                ["doc_id", "row_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return look_up


def align(
    docs: DataFrame, ranks: str | None = None, pieces: str | None = None, shard_pairs: int = SHARD_PAIRS, round_pairs: int = ROUND_PAIRS
) -> DataFrame:
    """How the tokens of two vocabularies cover each document of ``docs``, and how common their links are.

    Returns one row for each row of ``docs``: doc_id, n_a and n_b (tokens), n_groups
    (the finest parts that both cut the text into), n_links (pairs of tokens that
    overlap), n_best (links whose pair no other pair with the same second token beats
    in the whole corpus), count_sum (the corpus counts of all links) and groups_sha256.
    Both read the text with a space before it.  Texts that are NULL, empty or not
    kept byte for byte have no tokens.  ``ranks`` and ``pieces`` are the two
    vocabularies' files; by default each worker takes them from its TOKENIZER_DIR.
    Beyond ``round_pairs`` distinct pairs the second pass is repeated for each further
    so many, so that what tasks hold stays bounded.
    """
    for module in (shingles.__name__, balanced_packing.__name__, __name__):
        ship_with_tasks(module)
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), whole_text().alias("text"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for linked, often in _linked(batches, Alignments(ranks, pieces)):
            pairs, place = np.unique(linked[often > 0], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, often[often > 0])
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "often"])

    linked = scratch.store(texts.select("text").mapInArrow(link, "pair long, often long"), "links")
    every = scratch.store(linked.select("pair").distinct(), "token-pairs")
    shards = max(1, every.count() // shard_pairs)

    def with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_shard_of(batch.column(0).to_numpy(), shards))], ["pair", "shard"])

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        bits, levels, ordered = hash_function(frame["pair"].to_numpy())
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "levels": [levels], "bits": [np.packbits(bits).tobytes()], "pairs": [ordered.tobytes()]})

    built = every.mapInArrow(with_shard, "pair long, shard long").groupBy("shard").applyInPandas(build, "shard long, levels array<long>, bits binary, pairs binary")
    built = scratch.store(built, "pair-numbers")

    schema, rounds = "shard long, branch long, size long, counts binary", []
    highest = np.zeros(1 << SECOND_BITS, np.int64)  # the greatest count of any pair, for each second token
    for start in range(0, shards, max(1, round_pairs // shard_pairs)):
        here = F.col("shard").between(start, start + max(1, round_pairs // shard_pairs) - 1)
        rows = [(r.shard, r.levels, bytes(r.bits), bytes(r.pairs)) for r in built.where(here).orderBy("shard").collect()]
        if not rows:
            continue
        numbering = spark.sparkContext.broadcast((shards, rows))
        vectors = scratch.store(linked.mapInArrow(_count(numbering), schema), "pair-counts")
        branches = vectors.agg(F.max("branch")).first()[0]
        while branches:
            vectors, branches = vectors.groupBy("shard", F.floor(F.col("branch") / FAN_IN)).applyInPandas(_summed, schema), branches // FAN_IN
        counts = np.concatenate([_unpacked(r.counts, r["size"]) for r in vectors.orderBy("shard").collect()])
        np.maximum.at(highest, np.concatenate([np.frombuffer(r[3], np.int64) for r in rows]) & (1 << SECOND_BITS) - 1, counts)
        rounds.append((numbering, counts))
    scratch.clear()
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = [
        texts.mapInArrow(
            _look_up(numbering, spark.sparkContext.broadcast((counts, highest)), ranks, pieces),
            f"doc_id {kind}, row_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
        for numbering, counts in rounds
    ]
    if not found:  # no text has tokens
        return texts.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in columns[1:-1]], F.lit("").alias("groups_sha256"))
    if len(found) == 1:
        return found[0].select(columns)
    same = ["doc_id", "row_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return reduce(DataFrame.unionByName, found).groupBy(same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).select(columns)


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the two vocabularies cover each document."""
    return align(read_table(spark, folder, "documents"))
