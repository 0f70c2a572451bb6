"""Running totals within groups, or over everything, without a task that holds a whole group.

The rows are sorted by (group, order) once, which spreads a large group over many
partitions.  Each partition adds up its own rows, and a group that crosses partitions
carries its total over from the earlier ones.  At most two groups for each partition
do, so what is carried is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import Scratch


def _sum(a, b):
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


_HOW = {"sum": (F.sum, _sum), "max": (F.max, F.greatest)}


def running(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], totals: Mapping[str, str], how: str, scratch: Scratch, before: bool = False
) -> DataFrame:
    """Add, for each ``name: column`` of ``totals``, the ``how`` ("sum" or "max") of the column from the group's first row on.

    The row itself counts, or with ``before`` only the rows before it.  Groups hold no
    NULL, and no two rows of a group have the same place in ``order``.  The sorted
    rows lie in ``scratch``, which may be cleared once the result is written.
    """
    fold, join = _HOW[how]
    ordered = scratch.store(rows.orderBy(*group, *order).withColumn("_pid", F.spark_partition_id()), "ordered")
    slices = ordered.groupBy("_pid", *group).agg(*[fold(column).alias(f"_slice_{name}") for name, column in totals.items()])
    across = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    crossing = F.count("*").over(Window.partitionBy(*group)) > 1
    carried = slices.select("_pid", *group, crossing.alias("_crossing"), *[fold(f"_slice_{name}").over(across).alias(f"_carried_{name}") for name in totals])
    carried = F.broadcast(carried.where("_crossing").drop("_crossing"))
    within = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    local = ordered.select("*", *[fold(column).over(within).alias(name) for name, column in totals.items()])
    return local.join(carried, ["_pid", *group], "left").select(
        *[F.col(c) for c in rows.columns], *[join(F.col(f"_carried_{name}"), F.col(name)).alias(name) for name in totals]
    )
