"""Exact duplicate documents by deterministic block naming.

A normalised text is cut into blocks of fixed size.  All blocks of the corpus are
sorted, and each distinct block gets an integer name.  Adjacent names are then
paired, the pairs are sorted and named in turn, and so on until every document has
one name.  Two documents of the same height have the same name exactly when their
texts are equal: names stand for content, not for hashes, so nothing can collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.rows import WHITE_SPACE, keep_listed, read_table, text_key, whole_text
from starmart.session import ship_with_tasks, stored

BLOCK_BYTES = 2048


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal keys in a sorted partition, then report its first and last key.

    The last row of a partition has ``edge`` true and carries both keys, so that a
    run which goes on in the next partition can be given one name afterwards.
    """
    partition = TaskContext.get().partitionId()
    base, run, first, last, names = partition << 40, -1, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(batch.num_columns - 1)
        starts = pc.cast(pc.not_equal(key.slice(1), key.slice(0, len(key) - 1)), pa.int64())
        opens = last is None or key[0].as_py() != last
        first = key[0].as_py() if last is None else first
        run += int(opens)
        index = pc.cumulative_sum(pa.concat_arrays([pa.array([run], pa.int64()), starts]))
        run, last = index[-1].as_py(), key[-1].as_py()
        names = [*batch.schema.names[:-1], "name", "edge", "first_key", "last_key"]
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pc.add(index, base), pa.array([False] * n), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())],
            names,
        )
        types = [c.type for c in batch.columns[:-1]]
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(1, t) for t in types], pa.array([base + run]), pa.array([True]), pa.array([first], pa.binary()), pa.array([last], pa.binary())],
            names,
        )


def integer_names(rows: DataFrame, label: str) -> DataFrame:
    """Replace the last column, a binary ``key``, by a ``name`` that is equal exactly where keys are.

    Rows are range-partitioned by (key, salt), so copies of one frequent key
    spread over many tasks.  Only runs that cross a partition edge need mending;
    there is at most one for each partition.
    """
    ship_with_tasks(__name__)
    carried = rows.columns[:-1]
    ordered = (
        rows.withColumn("_salt", F.xxhash64(*carried))
        .repartitionByRange("key", "_salt")
        .drop("_salt")
        .sortWithinPartitions("key")
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    named = stored(ordered.mapInArrow(_name_runs, f"{schema}, name long, edge boolean, first_key binary, last_key binary"), label)
    renamed, previous_key, previous_name = [], None, None
    for edge in named.where("edge").select("name", "first_key", "last_key").orderBy("name").collect():
        first_name, last_name = edge.name >> 40 << 40, edge.name
        if previous_key is not None and edge.first_key == previous_key:
            renamed.append((first_name, previous_name))
            last_name = previous_name if last_name == first_name else last_name
        previous_key, previous_name = edge.last_key, last_name
    named = named.where("not edge").select(*carried, "name")
    if not renamed:
        return named
    mended = F.broadcast(rows.sparkSession.createDataFrame(renamed, "name long, one_name long"))
    return named.join(mended, "name", "left").select(*carried, F.coalesce("one_name", "name").alias("name"))


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (row_id, doc_id, text_key, text_sha256, height, name), one for each row of ``docs``.

    (height, name) is the identity of the normalised text.  NULL text counts as
    empty, and the empty text has one empty block.
    """
    text = F.regexp_replace(whole_text(), WHITE_SPACE, " ")
    blocks = (
        docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", text_key().alias("text_key"), text.cast("binary").alias("body"))
        .withColumn("n_blocks", F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1)).cast("int"))
        .withColumn("text_sha256", F.sha2("body", 256))
        .withColumn("seq", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "row_id", "doc_id", "text_key", "n_blocks", "seq",
            F.when(F.col("seq") == 0, F.col("text_sha256")).alias("text_sha256"),
            F.substring("body", F.col("seq") * block_bytes + 1, F.lit(block_bytes)).alias("key"),
        )
    )
    named = integer_names(blocks, "block-names")
    rows = named.where("seq = 0").select("row_id", "doc_id", "text_key", "text_sha256", "n_blocks", "name")
    done = [rows.where("n_blocks = 1").select("row_id", F.lit(0).alias("height"), "name")]
    level = named.where("n_blocks > 1").select("row_id", "n_blocks", "seq", "name")
    most = level.agg(F.max("n_blocks")).first()[0] or 1
    height = 0
    while most > 1:
        height, most = height + 1, (most + 1) // 2
        side = F.col("seq") % 2
        # an odd last name is paired with -1, which names nothing
        left, right = F.max(F.when(side == 0, F.col("name"))), F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1))
        pairs = (
            level.groupBy("row_id", ((F.col("n_blocks") + 1) / 2).cast("int").alias("n_blocks"), (F.col("seq") / 2).cast("int").alias("seq"))
            .agg(F.encode(F.format_string("%016x%016x", left, right), "UTF-8").alias("key"))
        )
        named = integer_names(pairs, "pair-names")
        done.append(named.where("n_blocks = 1").select("row_id", F.lit(height).alias("height"), "name"))
        level = named.where("n_blocks > 1")
    names = done[0]
    for part in done[1:]:
        names = names.unionByName(part)
    return rows.drop("name", "n_blocks").join(names, "row_id")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Returns one row for each row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256 and text_key.  The row with the smallest doc_id stays; a NULL
    doc_id comes last, and of rows that tie, one stays.  NULL text counts as empty.
    """
    names = stored(name_documents(docs, block_bytes), "document-names")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    groups = names.groupBy("height", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return names.join(groups, ["height", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"), "text_sha256", "text_key",
    )


def exact_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one exactly, and which one of each group stays."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with the columns of ``docs``."""
    return keep_listed(docs, exact_duplicates(docs).where("kept").select("doc_id", "text_key"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents),
g AS (SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY body)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM d JOIN g USING (body)
"""
