"""Long passages that occur more than once in the corpus, found by prefix-free parsing.

A rolling hash picks trigger positions that depend on nearby bytes only, so equal
passages are parsed alike wherever they lie.  Each trigger starts a phrase; sorting
the phrases and then what surrounds them brings equal stretches of the corpus
together, and the dictionary of distinct stretches holds every repeated one once,
however often it occurs.  Only where a phrase repeats but its surroundings differ,
that is at the ends of a repeated passage, single windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import shingles
from starmart.llm.rows import read_table, whole_text
from starmart.llm.shingles import mixed, prefix_hashes, stretch
from starmart.session import Scratch, ship_with_tasks, stored

REPEATED_BYTES = 400
#: Bytes of the rolling hash, and positions of which the smallest hash is a trigger.
ROLLED, SPACING = 16, 192
SLICE_BYTES = 1_000_000
#: Stretches around one phrase whose windows are compared in one task.
BLOCK = 2_000


def _slices(bodies: pd.Series, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of bodies with at least ``least`` bytes, cut into slices of bounded total size."""
    sizes = np.array([len(b) for b in bodies], np.int64)
    rows = np.flatnonzero(sizes >= least)
    if len(rows):
        for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // SLICE_BYTES)) + 1):
            yield part, np.append(0, np.cumsum(sizes[part]))


def phrases(flat: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trigger, first, last): which trigger each window of ``length`` bytes is found by.

    A window's trigger is the leftmost smallest rolling hash among its first
    ``SPACING`` positions, so it depends on the window's bytes alone.  Windows from
    ``first`` to ``last`` have the same one.
    """
    rolled, width, base = mixed(flat.astype(np.uint64) + np.uint64(1)), 1, 0x9E3779B97F4A7C15
    while width < ROLLED:
        rolled = rolled[:-width] * np.uint64(pow(base, width, 1 << 64)) + rolled[width:]
        width *= 2
    at = np.uint64(max(1, int(len(flat)).bit_length()))
    smallest = (mixed(rolled) >> at << at) | np.arange(len(rolled), dtype=np.uint64)
    width = 1
    while 2 * width <= SPACING:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(smallest) - (SPACING - width)], smallest[SPACING - width :])
    trigger = (smallest & np.uint64((1 << int(at)) - 1)).astype(np.int64)
    inside = np.zeros(len(flat) + 1, np.int8)
    np.add.at(inside, edges[:-1], 1)
    np.add.at(inside, edges[1:] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1]))
    trigger = trigger[windows]
    new = np.flatnonzero(np.diff(trigger, prepend=-1))
    return trigger[new], windows[new], windows[np.append(new[1:], len(windows)) - 1]


def _parse(length: int):
    """From (doc, body) to one row for each phrase: its name and that of the stretch around it."""
    phrase_bytes = length - SPACING + 1

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows, edges in _slices(frame["body"], length):
                flat = np.frombuffer(b"".join(frame["body"].iloc[rows]), np.uint8)
                trigger, first, last = phrases(flat, edges, length)
                sums = prefix_hashes(flat)
                row = np.searchsorted(edges, first, "right") - 1
                around = mixed(stretch(sums, first, last + length) + ((trigger - first) << 20 | (last - first)).astype(np.uint64))
                yield pd.DataFrame({
                    "phrase": stretch(sums, trigger, trigger + phrase_bytes).view(np.int64), "around": around.view(np.int64),
                    "doc": frame["doc"].to_numpy()[rows[row]], "first": (first - edges[row]).astype(np.int32), "count": (last - first + 1).astype(np.int32),
                })

    return parse


def _packed(texts: DataFrame) -> DataFrame:
    """Replace ``body`` by ``packed`` and ``size``: compressed texts take half the disk when they are shuffled."""

    def pack(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: pa.compress(bytes(body), codec="zstd", asbytes=True))

    pack.__annotations__ = {"bodies": pd.Series, "return": pd.Series}
    others = [c for c in texts.columns if c != "body"]
    return texts.select(*others, F.octet_length("body").alias("size"), F.pandas_udf(pack, "binary")("body").alias("packed"))


def _unpacked(frame: pd.DataFrame) -> Iterator[bytes]:
    for packed, size in zip(frame["packed"], frame["size"].tolist(), strict=True):
        yield pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def _windows(length: int):
    """From documents with open stretches to the hashes of the windows in them."""

    def open_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, body, places in zip(frame["doc"], _unpacked(frame), frame["places"], strict=True):
                sums = prefix_hashes(np.frombuffer(body, np.uint8))
                for place in places:
                    starts = np.arange(place["first"], place["first"] + place["count"])
                    hashes = stretch(sums, starts, starts + length)
                    part = (hashes % np.uint64(place["parts"])).astype(np.int64)
                    for k in np.unique(part).tolist():
                        mine = part == k
                        out.append((place["phrase"], k, doc, place["first"], np.flatnonzero(mine).astype(np.uint8).tobytes(), hashes[mine].tobytes()))
            yield pd.DataFrame(out, columns=["phrase", "part", "doc", "first", "offsets", "hashes"])

    return open_windows


def _repeated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of windows whose hash occurs again in the stretches around the same phrase."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = (frame["phrase"] == frame["phrase"].iat[-1]) & (frame["part"] == frame["part"].iat[-1])
        rest = frame[last]
        yield _again(frame[~last])
    if rest is not None:
        yield _again(rest)


def _again(frame: pd.DataFrame) -> pd.DataFrame:
    counts = np.array([len(o) for o in frame["offsets"]], np.int64)
    row = np.repeat(np.arange(len(frame)), counts)
    start = frame["first"].to_numpy()[row] + np.frombuffer(b"".join(frame["offsets"]), np.uint8)
    _, name, often = np.unique(np.frombuffer(b"".join(frame["hashes"]), np.uint64), return_inverse=True, return_counts=True)
    met = often[name] > 1
    row, start = row[met], start[met]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
    return pd.DataFrame({"doc": frame["doc"].to_numpy()[row[new]], "first": start[new].astype(np.int32), "count": np.diff(np.append(new, len(row))).astype(np.int32)})


def spans(first: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the bytes that runs of windows cover, joined where they touch or overlap."""
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate((first + count - 1 + length)[order])
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
    return begin[new], end[np.append(new[1:], len(end)) - 1]


def _removed(length: int):
    """From documents and the runs in them to the kept bytes and what was cut."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for body, runs in zip(_unpacked(frame), frame["runs"], strict=True):
                begins, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if runs is not None and len(runs):
                    begins, ends = spans(np.array([r["first"] for r in runs], np.int64), np.array([r["count"] for r in runs], np.int64), length)
                kept = b"".join(body[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(body)], strict=True))
                out.append((len(body), int((ends - begins).sum()), len(begins), hashlib.sha256(kept).hexdigest()))
            yield frame[["doc_id"]].assign(**dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), map(list, zip(*out, strict=True)), strict=True)))

    return cut


def repeated_runs(texts: DataFrame, length: int = REPEATED_BYTES, block: int = BLOCK) -> DataFrame:
    """Runs (doc, first, count) of window starts in ``texts`` (doc, body) whose window also starts elsewhere.

    Every window of ``length`` bytes that occurs twice, in one document or in two,
    is reported for each place where it starts.
    """
    for module in (shingles.__name__, __name__):
        ship_with_tasks(module)
    scratch = Scratch(texts.sparkSession)
    every = scratch.store(texts.mapInPandas(_parse(length), "phrase long, around long, doc long, first int, count int"), "phrases")
    often = every.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1")
    parsed = stored(every.join(often, "phrase", "left_semi"), "repeated-phrases")  # others are in no repeated window
    scratch.clear()
    one = F.min(F.struct("doc", "first", "count")).alias("one")
    dictionary = stored(parsed.groupBy("phrase", "around").agg(F.count("*").alias("n"), one), "dictionary")
    closed = parsed.join(dictionary.where("n > 1").select("phrase", "around"), ["phrase", "around"]).select("doc", "first", "count")
    several = dictionary.groupBy("phrase").agg(F.count("*").alias("stretches")).where("stretches > 1")
    place = F.struct("phrase", "one.first", "one.count", F.ceil(F.col("stretches") / block).alias("parts"))
    places = dictionary.join(several, "phrase").groupBy("one.doc").agg(F.collect_list(place).alias("places"))
    windows = _packed(texts).join(places, "doc").mapInPandas(_windows(length), "phrase long, part long, doc long, first int, offsets binary, hashes binary")
    windows = windows.repartition("phrase", "part").sortWithinPartitions("phrase", "part")
    return closed.unionByName(windows.mapInPandas(_repeated, "doc long, first int, count int"))


def remove_repeated(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """What is left of each document without the bytes that a repeated string of ``length`` bytes covers.

    Returns one row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (runs removed) and kept_sha256.  Every copy of a repeated string goes.  Texts
    are UTF-8 bytes; NULL counts as empty; shorter texts stay whole.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", whole_text()).alias("doc"), whole_text().cast("binary").alias("body"))
    runs = repeated_runs(texts.select("doc", "body"), length)
    by_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _packed(texts).join(by_doc, "doc", "left").select("doc_id", "size", "packed", "runs").mapInPandas(
        _removed(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left once passages that occur elsewhere are cut."""
    return remove_repeated(read_table(spark, folder, "documents"))
