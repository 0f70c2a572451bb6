"""Dense, repeatable surrogate keys: an identity column with seed and step.

A global ``row_number()`` would move every row into one task.  Instead the rows
are range-partitioned and sorted by the id order (the sampler spreads even a hot
key over many partitions), the sorted result is checkpointed so that partition
contents cannot change under recomputation, and each row gets

    id = seed + step * (rows in earlier partitions + position in its partition)

The per-partition row counts form a table with one row per partition, so its
size is bounded by the partition count and it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import Scratch

# monotonically_increasing_id() keeps the partition index in its upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def sort_keys(columns: Sequence[str | Column]) -> list[Column]:
    """Ascending sort keys with NULLs last; columns given as Column keep their own order."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in columns]


def with_positions(ordered: DataFrame) -> DataFrame:
    """Add ``_pid`` and ``_pos`` (global position in the stored order) to a checkpointed frame."""
    mid = F.monotonically_increasing_id()
    return ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        mid.alias("_mid"),
    ).select(
        "*",
        (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)).alias("_in_part"),
    )


def with_dense_ids(
    df: DataFrame,
    name: str,
    order: Sequence[str | Column],
    seed: int | Column = 0,
    step: int = 1,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Number the rows ``seed, seed + step, ...`` in ``order`` (NULLs last), without gaps.

    Rows equal in every order column get consecutive numbers in an unspecified
    order; the numbering does not depend on partitioning or time zone.
    ``seed`` may be a literal or a one-row scalar subquery column (for appends
    that continue after an existing maximum).  With ``scratch`` the sorted rows are
    kept there instead of in a checkpoint, so that its owner can free them.
    """
    ordered = df.orderBy(*sort_keys(order))
    positioned = scratch.store(with_positions(ordered), "numbered") if scratch else with_positions(ordered.checkpoint(eager=True))
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total runs in a single task by design.
    before = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    numbered = positioned.join(F.broadcast(before), "_pid").select(
        (seed_col.cast("long") + F.lit(step) * (F.col("_before") + F.col("_in_part"))).alias(name),
        *[F.col(c) for c in df.columns],
    )
    return numbered
