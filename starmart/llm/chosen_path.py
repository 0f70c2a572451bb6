"""Near-duplicate documents: a Jaccard similarity join on word shingles by chosen paths.

Each document follows a few random paths: at every step it moves on along those of
its shingles whose hash, drawn anew for each path, falls under 1 / (floor * size).
Two similar documents share most shingles and so, with a known chance, a path;
dissimilar ones part.  Buckets of documents that share a path are split further
while they are large, and the rest is compared exactly.  Runs repeat until a pair at
the similarity floor is missed no more often than the target allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import shingles
from starmart.llm.rows import keep_listed, read_table, text_key, whole_text
from starmart.llm.shingles import mixed, shingle_sets
from starmart.operators.components import connected_components
from starmart.session import Scratch, ship_with_tasks, stored

FLOOR = 0.8
MISSED = 0.001
MOST_STEPS = 3
#: Documents of a bucket that are compared with one another in one task.
BLOCK = 400
SLICE_CHARS = 2_000_000


def runs_needed(missed: float = MISSED, steps: int = MOST_STEPS) -> int:
    """Runs after which a pair at the floor shares no bucket ``steps`` deep with chance ``missed`` at most.

    Such a pair has one common choice at each step on average, spread like rare events.
    """
    shared = 1.0
    for _ in range(steps):
        shared = 1 - math.exp(-shared)
    return math.ceil(math.log(missed) / math.log(1 - shared))


def choices(tokens: np.ndarray, paths: np.ndarray, floor: float) -> np.ndarray:
    """The next steps from ``paths`` of a set: a 64-bit name for each chosen shingle of each path."""
    limit = np.uint64(min(2**64 - 1, int(2**64 / (floor * len(tokens)))))
    found = []
    for path in paths:
        drawn = mixed(tokens ^ path)
        found.append(mixed(drawn[drawn <= limit] + path))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _text_slices(texts: pd.Series) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _first_steps(words: int, floor: float, runs: int):
    roots = mixed(np.arange(1, runs + 1, dtype=np.uint64))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names, paths = [], []
            for tokens in _token_sets(frame["text"], words):
                names.append(mixed(np.array([tokens.sum(dtype=np.uint64) ^ np.uint64(len(tokens))]))[0] if len(tokens) else None)
                paths.append(np.unique(choices(tokens, roots, floor)).view(np.int64) if len(tokens) else [])
            names = pd.array([None if n is None else int(n.view(np.int64)) for n in names], "Int64")
            yield frame[["doc_id", "text_key"]].assign(set_id=names, paths=paths)

    return describe


def _token_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    return (tokens for part in _text_slices(texts) for tokens in shingle_sets(part, words))


def _next_steps(words: int, floor: float):
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(choices(t, np.array(p, np.int64).view(np.uint64), floor)).view(np.int64) for t, p in zip(_token_sets(frame["text"], words), frame["paths"], strict=True)]
            yield pd.DataFrame({"path": np.concatenate([np.zeros(0, np.int64), *found]), "set_id": np.repeat(frame["set_id"].to_numpy(), list(map(len, found)))})

    return split


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    if len(sets) == 2:
        both = np.concatenate(sets)
        both.sort()
        n = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    met = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[met], number[column[met]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared.astype(np.int64)


def whole_frames(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a sorted stream in frames that hold each group whole, though batches may cut it."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        new = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)) + 1
        cut = int(new[-1]) if len(new) else 0
        if cut:
            yield frame.iloc[:cut]
        rest = frame.iloc[cut:] if len(frame) else None
    if rest is not None and len(rest):
        yield rest


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a sorted stream, each whole."""
    for frame in whole_frames(frames, keys):
        new = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)) + 1
        bounds = [0, *new.tolist(), len(frame)]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield frame.iloc[a:b]


def _compare(similar: Callable[[pd.DataFrame], np.ndarray]):
    """Links within each block of a bucket.

    A pair that meets in several buckets counts in the one with the smallest path.
    """

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = [], 0
        for group in whole_groups(frames, ["path", "part_a", "part_b"]):
            if len(group) < 2:
                continue
            path, across = group["path"].iat[0], group["part_a"].iat[0] != group["part_b"].iat[0]
            linked = similar(group)
            np.fill_diagonal(linked, False)
            if across:
                linked &= np.not_equal.outer(group["part"].to_numpy(), group["part"].to_numpy())
            if not linked.any():
                continue
            earlier = [np.array([p for p in paths if p < path], np.int64) for paths in group["paths"]]
            first = linked & (common_counts(earlier) == 0) if sum(map(len, earlier)) else linked
            root = np.arange(len(group))
            while True:  # the smallest row that each row reaches
                near = np.minimum(root, np.where(linked, root[None, :], len(group)).min(axis=1))
                if (near == root).all():
                    break
                root = near
            ids = group["set_id"].to_numpy()
            some = linked.any(axis=1)
            out.append(pd.DataFrame({"set_id": ids[some], "near": ids[root][some], "links": (first @ group["copies"].to_numpy())[some]}))
            held += int(some.sum())
            if held > 10_000:
                yield pd.concat(out)
                out, held = [], 0
        if out:
            yield pd.concat(out)

    return links


def linked_sets(buckets: DataFrame, sets: DataFrame, compare: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], scratch: Scratch, block: int = BLOCK) -> DataFrame:
    """Compare all sets that share a bucket: rows (set_id, near, links), several for one set.

    ``buckets`` has (path, set_id), ``sets`` has (set_id, copies) and what
    ``compare`` needs to find the links within each bucket of a sorted stream, where ``paths`` are
    the set's buckets before this one.  ``near`` is a set
    that this one is linked to, itself or through others; the sum of ``links`` is
    the number of documents alike, copies of another text counted each.  A bucket
    of more than ``block`` sets is cut into parts and each two parts are compared
    in a task of their own.
    """
    sizes = buckets.groupBy("path").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who")).where("n > 1")
    # buckets with the same members say the same
    told = sizes.groupBy("n", "who").agg(F.min("path").alias("path")).select("path", F.ceil(F.col("n") / block).cast("int").alias("parts"))
    wanted = scratch.store(buckets.join(told, "path"), "buckets")
    by_set = wanted.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("path", "parts"))).alias("in"))
    a, b = F.least("part", "other"), F.greatest("part", "other")
    rows = (
        sets.join(by_set, "set_id")
        .select("*", F.posexplode("in").alias("_at", "_in")).withColumn("paths", F.slice("in.path", F.lit(1), F.col("_at"))).drop("in", "_at")
        .select("*", F.col("_in.path").alias("path"), F.pmod(F.xxhash64("set_id"), F.col("_in.parts")).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("_in.parts") - 1)).alias("other"))
        .drop("_in").withColumn("part_a", a).withColumn("part_b", b).drop("other")
    )
    rows = rows.repartition("path", "part_a", "part_b").sortWithinPartitions("path", "part_a", "part_b")
    kind = sets.schema["set_id"].dataType.simpleString()
    return rows.mapInPandas(compare, f"set_id {kind}, near {kind}, links long")


def _alike(words: int, floor: float):
    def similar(group: pd.DataFrame) -> np.ndarray:
        tokens = list(_token_sets(group["text"], words))
        shared, size = common_counts(tokens), np.array(list(map(len, tokens)))
        return shared >= floor * (size[:, None] + size[None, :] - shared) - 1e-9

    return similar


def near_duplicates(
    docs: DataFrame, floor: float = FLOOR, words: int = shingles.WORDS, missed: float = MISSED, block: int = BLOCK
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``floor`` or more.

    Returns one row for each row of ``docs``: doc_id, class_id (the smallest
    doc_id that it is linked to, directly or through others), links (documents
    alike), kept (true for one row of each class) and text_key.  Copies are
    compared once and counted each.  Texts without words are linked to nothing,
    and a NULL doc_id comes last.
    """
    for module in (shingles.__name__, __name__):
        ship_with_tasks(module)
    keyed = docs.select("doc_id", text_key().alias("text_key"), whole_text().alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = keyed.mapInPandas(_first_steps(words, floor, runs_needed(missed)), f"doc_id {id_type}, text_key long, set_id long, paths array<long>")
    rows = stored(described.withColumn("row_id", F.monotonically_increasing_id()), "shingled")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id", "text_key", "paths")
    reps = stored(
        rows.where("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"), F.min(order).alias("first")),
        "distinct-sets",
    )
    scratch = Scratch(docs.sparkSession)
    steps = reps.select(F.explode("first.paths").alias("path"), "set_id")
    crowded = lambda df: df.join(df.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "path")
    steps = scratch.store(crowded(steps), "paths")

    one_text = reps.join(steps.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "first.doc_id", "first.text_key")
    same_row = keyed["text_key"].eqNullSafe(one_text["text_key"]) & keyed["doc_id"].eqNullSafe(one_text["doc_id"])
    # texts travel, not their shingles, which take several times the space
    sets = scratch.store(keyed.join(one_text, same_row).select("set_id", "text"), "sets").dropDuplicates(["set_id"])

    done = steps.where(F.col("n") <= block).select("path", "set_id")
    large = steps.where(F.col("n") > block)
    for _ in range(MOST_STEPS - 1):
        if large.isEmpty():
            break
        walking = large.groupBy("set_id").agg(F.collect_list("path").alias("paths")).join(sets, "set_id")
        steps = scratch.store(crowded(walking.mapInPandas(_next_steps(words, floor), "path long, set_id long")), "paths")
        done = done.union(steps.where(F.col("n") <= block).select("path", "set_id"))
        large = steps.where(F.col("n") > block)
    buckets = done.union(large.select("path", "set_id"))
    found = stored(linked_sets(buckets, sets.join(reps.select("set_id", "copies"), "set_id"), _compare(_alike(words, floor)), scratch, block), "links")
    scratch.clear()

    classes = connected_components(found.select(F.col("set_id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = (
        reps.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
        .select("set_id", F.coalesce("root", "set_id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.struct("first.last", "first.doc_id", "first.row_id").alias("first"))
    )
    heads = labelled.groupBy("root").agg(F.min("first").alias("head"))
    labelled = labelled.join(heads, "root").select("set_id", "links", "head")
    return rows.drop("paths").join(labelled, "set_id", "left").select(
        "doc_id", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce(F.col("row_id") == F.col("head.row_id"), F.lit(True)).alias("kept"), "text_key",
    )


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of each document and how many documents are like it."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with the columns of ``docs``."""
    return keep_listed(docs, near_duplicates(docs).where("kept").select("doc_id", "text_key"))
