"""Grouping operators: counts per key, whole-row DISTINCT, newest row per key, top-k.

All of them are plain aggregations, so Spark combines partial results before the
shuffle and a hot key costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """``COUNT(*)`` per key; NULL forms a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT: NULL equals NULL, text compares exactly, floats by their bits."""
    return df.distinct()


def distinct_parts(df: DataFrame, *columns: str, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Only ``columns`` of whole-row DISTINCT: rows that differ elsewhere alone each stay.

    The other columns are compared by one 64-bit hash, so they are neither
    shuffled nor held in memory.  NULLs do not enter the hash, so what is NULL is
    hashed too.  With ``dealt_by``, some of the columns, rows are shuffled once by
    these, and windows or groups by the same ones need no further shuffle.
    """
    others = [F.col(c) for c in df.columns if c not in columns]
    rest = F.xxhash64(*others, *[c.isNull() for c in others])
    slim = df.select(*columns, rest.alias("_rest"))
    return (slim.repartition(*dealt_by) if dealt_by else slim).distinct().select(*columns)


def newest_first_parts(ts: str, *more_desc_nulls_first: str) -> list[Column]:
    """Sort-key parts whose maximum is the newest row: greatest ``ts``, NULL above every value.

    Further columns break ties the same way (greatest first, NULL before values).
    """
    parts: list[Column] = []
    for c in (ts, *more_desc_nulls_first):
        parts += [F.col(c).isNull(), F.col(c)]
    return parts


def tie_break_desc(*columns: str) -> list[Column]:
    """Key parts preferring, under max, the greatest value with NULLs last."""
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return parts


def newest_of_equal(df: DataFrame, ts: str, *columns: str) -> DataFrame:
    """Each distinct row of ``columns`` with its greatest ``ts``, or NULL if one of its ``ts`` is NULL.

    Numbers alone are aggregated, so Spark counts them in a hash table; the
    greatest text or struct of a group would first sort all rows of each task.
    """
    newest = df.groupBy(*columns).agg(F.max(F.col(ts).isNull()).alias("_open"), F.max(ts).alias("_newest"))
    return newest.select(*columns, F.when(~F.col("_open"), F.col("_newest")).alias(ts))


def latest_per_key(
    df: DataFrame,
    key: str,
    order_key: Column,
    values: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """For each ``key`` value (NULL one group), the ``values`` of the row with the greatest ``order_key``.

    This is ``ROW_NUMBER() OVER (PARTITION BY key ORDER BY ...) = 1`` written as a
    ``max_by`` aggregate, which is combined map-side and so never gathers a
    hot key's rows in one task.  Rows with equal order keys carry equal values
    when ``order_key`` includes them, so the result is deterministic.
    """
    names = list(names or values)
    picked = F.max_by(F.struct(*[F.col(v).alias(n) for v, n in zip(values, names)]), order_key)
    return df.groupBy(key).agg(picked.alias("_row")).select(F.col(key), *[F.col("_row")[n].alias(n) for n in names])


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie_break`` ascending, NULLs last.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each partition keeps
    its own best ``k`` rows and only those reach the final task.
    """
    order = [F.col(by).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    k: int,
    tie_break: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``by`` in each group, numbered 1..k.

    The ``row_number() <= k`` filter is planned as a group limit on both sides
    of the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(by).desc(), *[F.col(c).asc_nulls_last() for c in tie_break])
    return df.select("*", F.row_number().over(w).alias(rank_name)).where(F.col(rank_name) <= k)


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery column."""
    return df.scalar()
