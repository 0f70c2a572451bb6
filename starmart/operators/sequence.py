"""Skew-safe ordered scans within groups: row numbers, previous/next values, running sums.

``Window.partitionBy(user)`` sends all rows of a user to one task, and one user
may hold a large share of the log.  Here the rows are instead range-partitioned
and sorted by (group, order) once, so a hot group is spread over many
partitions, and the sorted data is checkpointed so the partition contents are
fixed.  Each partition is then scanned in order by a pandas function inside its
own task (no further shuffle), which numbers rows and reads neighbours within
the partition.

Only a group that runs across a partition boundary needs state from other
partitions.  Such a group is the first or last group of some partition, so
there are at most two per partition: their per-partition summaries (row count,
last and first values, sums) form a table bounded by the partition count,
which is broadcast and joined back to the scanned rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.operators.identity import with_positions
from starmart.session import ship_with_tasks

GROUP_KEY = "_gk"


def sorted_slices(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Sort by (group, order), checkpoint, and add ``_pid`` (partition) and ``_pos`` (global position).

    Group values sort NULLs last, so NULL forms a group of its own.
    """
    keys = [F.col(g).asc_nulls_last() for g in group]
    ordered = df.orderBy(*keys, *order).checkpoint(eager=True)
    return with_positions(ordered).withColumnRenamed("_mid", "_pos").drop("_in_part")


def _same(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Element-wise equality with NULL equal to NULL."""
    return ((a == b) | (a.isna() & b.isna())).to_numpy(dtype=bool)


def _is_null(v) -> bool:
    return v is None or bool(pd.isna(v))


def _same_value(a, b) -> bool:
    return (_is_null(a) and _is_null(b)) or (not _is_null(a) and not _is_null(b) and a == b)


def _scan_batch(b: pd.DataFrame, state: dict | None, nxt: pd.DataFrame | None, group, previous, following, sums):
    """Scan one batch of a partition, given the state at the end of the previous batch and the next row."""
    n = len(b)
    same_prev = np.ones(n, dtype=bool)
    for g in group:
        same_prev &= _same(b[g], b[g].shift(1))
    same_prev[0] = state is not None and all(_same_value(b[g].iloc[0], state["key"][i]) for i, g in enumerate(group))
    same_next = np.append(same_prev[1:], False)
    if nxt is not None:
        same_next[-1] = all(_same_value(b[g].iloc[-1], nxt[g].iloc[0]) for g in group)
    run = np.cumsum(~same_prev)
    continuing = (run == run[0]) & same_prev[0]
    ln = pd.Series(run).groupby(run).cumcount().to_numpy(dtype="int64") + 1
    if state is not None:
        ln = ln + np.where(continuing, state["ln"], 0)
    head = np.zeros(n, dtype=bool)
    head[0] = state is None
    tail = np.zeros(n, dtype=bool)
    tail[-1] = nxt is None
    out = {c: b[c] for c in b.columns}
    out.update({"_ln": ln, "_head": head, "_tail": tail})
    for c in previous:
        prev = b[c].shift(1).astype(object).where(same_prev, None)
        if same_prev[0]:
            prev.iloc[0] = state["last"][c]
        out[f"prev_{c}"] = prev
    for c in following:
        nexts = b[c].shift(-1).astype(object)
        if nxt is not None:
            nexts.iloc[-1] = nxt[c].iloc[0]
        out[f"next_{c}"] = nexts.where(same_next, None)
    new_state = {"key": [b[g].iloc[-1] for g in group], "ln": int(ln[-1]), "last": {c: b[c].iloc[-1] for c in previous}, "sum": {}}
    for c in sums:
        local = pd.Series(b[c].to_numpy(dtype="int64")).groupby(run).cumsum().to_numpy(dtype="int64")
        if state is not None:
            local = local + np.where(continuing, state["sum"][c], 0)
        out[f"_sum_{c}"] = local
        new_state["sum"][c] = int(local[-1])
    return pd.DataFrame(out), new_state


def _local_scan(group, previous, following, sums):
    """A mapInPandas function scanning each partition in order, one batch of look-ahead at a time."""

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, pending = None, None
        for batch in batches:
            if len(batch) == 0:
                continue
            if pending is not None:
                out, state = _scan_batch(pending, state, batch.iloc[:1], group, previous, following, sums)
                yield out
            pending = batch.reset_index(drop=True)
        if pending is not None:
            out, state = _scan_batch(pending, state, None, group, previous, following, sums)
            yield out

    return scan_partition


def _beside_rows(scan_partition, needed: list[str], extra: pa.Schema):
    """Run a scan on the columns it needs and put its results beside the untouched Arrow rows.

    Only those columns pass through pandas, which would turn NaN into NULL and
    round large integers beside NULLs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()

        def frames() -> Iterator[pd.DataFrame]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    yield batch.select(needed).to_pandas()

        for found in scan_partition(frames()):
            batch = waiting.popleft()
            added = pa.RecordBatch.from_pandas(found[extra.names], schema=extra, preserve_index=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.columns], [*batch.schema.names, *extra.names])

    return run


def scan(
    sliced: DataFrame,
    group: Sequence[str],
    *,
    row_number: str | None = None,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    running_sum: Sequence[str] = (),
) -> DataFrame:
    """Per-group ordered values over a frame from :func:`sorted_slices` (or a filtered subset of it).

    Adds ``row_number`` (1, 2, ... within the group), ``prev_<c>`` and
    ``next_<c>`` (the value in the group's previous or next row, NULL at its
    ends) and ``sum_<c>`` (running sum of a non-NULL integer column from the
    group's first row up to this one).  Keeps ``_pid`` and ``_pos``, so scans
    can be chained.
    """
    group, previous, following, running_sum = list(group), list(previous), list(following), list(running_sum)
    schema = sliced.schema
    extra = [T.StructField("_ln", T.LongType()), T.StructField("_head", T.BooleanType()), T.StructField("_tail", T.BooleanType())]
    extra += [T.StructField(f"prev_{c}", schema[c].dataType) for c in previous]
    extra += [T.StructField(f"next_{c}", schema[c].dataType) for c in following]
    extra += [T.StructField(f"_sum_{c}", T.LongType()) for c in running_sum]
    needed = list(dict.fromkeys([*group, *previous, *following, *running_sum, "_pid", "_pos"]))
    # The slices are stored in order and nothing since has moved a row, so they are not sorted again.
    local = sliced.mapInArrow(
        _beside_rows(_local_scan(group, previous, following, running_sum), needed, to_arrow_schema(T.StructType(extra))),
        T.StructType(list(schema.fields) + extra),
    )

    # Groups that may cross a partition boundary: each partition's first and last group.
    key = F.struct(*[F.col(g) for g in group])
    ends = sliced.groupBy("_pid").agg(F.min_by(key, "_pos").alias("_f"), F.max_by(key, "_pos").alias("_l"))
    candidates = ends.select(F.explode(F.array("_f", "_l")).alias(GROUP_KEY)).distinct()
    aggs = [F.count(F.lit(1)).alias("_n")]
    if previous:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in previous]), "_pos").alias("_last"))
    if following:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in following]), "_pos").alias("_first"))
    aggs += [F.sum(c).alias(f"_s_{c}") for c in running_sum]
    slices = (
        sliced.select("*", key.alias(GROUP_KEY))
        .join(F.broadcast(candidates), GROUP_KEY, "left_semi")
        .groupBy(GROUP_KEY, "_pid")
        .agg(*aggs)
    )
    across = Window.partitionBy(GROUP_KEY).orderBy("_pid")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(GROUP_KEY), F.col("_pid"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")]
    if previous:
        carry.append(F.lag("_last").over(across).alias("_carry_last"))
    if following:
        carry.append(F.lead("_first").over(across).alias("_carry_first"))
    carry += [F.coalesce(F.sum(f"_s_{c}").over(earlier), F.lit(0)).alias(f"_carry_{c}") for c in running_sum]
    # At most three slices per partition: bounded by the partition count, so safe to broadcast.
    carried = slices.select(*carry)

    joined = local.select("*", key.alias(GROUP_KEY)).join(F.broadcast(carried), [GROUP_KEY, "_pid"], "left")
    out = [F.col(c) for c in sliced.columns]
    if row_number:
        out.append((F.col("_ln") + F.coalesce(F.col("_before"), F.lit(0))).cast("int").alias(row_number))
    out += [F.when(F.col("_head"), F.col("_carry_last")[c]).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in previous]
    out += [F.when(F.col("_tail"), F.col("_carry_first")[c]).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in following]
    out += [(F.col(f"_sum_{c}") + F.coalesce(F.col(f"_carry_{c}"), F.lit(0))).alias(f"sum_{c}") for c in running_sum]
    return joined.select(*out)


def drop_slice_columns(df: DataFrame) -> DataFrame:
    return df.drop("_pid", "_pos")


ship_with_tasks(__name__)
