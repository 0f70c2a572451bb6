"""Write-time checks (length limits, required columns) and primary-key audits.

Parquet tables store NULLs in ``NOT NULL`` columns and know no primary keys, so
the checks are expressions inside the written columns: a violating row fails
the write job, and the job's commit protocol then leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import TableSpec


class ConstraintError(RuntimeError):
    """A write was rejected by a table constraint."""


def enforce(df: DataFrame, spec: TableSpec, check_lengths: bool = True) -> DataFrame:
    """Guard each column of ``df`` (laid out as ``spec``) with the table's constraints.

    A string longer than its limit (counted in Unicode code points) or a NULL
    in a required column raises, naming the table and column.  Passing rows are
    unchanged.
    """
    cols = []
    for name in df.columns:
        c = F.col(name)
        limit = spec.max_lengths.get(name) if check_lengths else None
        if limit is not None:
            c = F.when(
                F.char_length(c) > limit,
                F.raise_error(F.lit(f"{spec.name}.{name}: value longer than {limit} characters")),
            ).otherwise(c)
        if name in spec.required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{spec.name}.{name}: NULL in a required column"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def audit_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: table_name, key_column, row_count, null_keys, duplicated_keys.

    ``duplicated_keys`` counts distinct non-NULL key values held by two or more
    rows.  The audit reads only the key column and changes nothing.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") >= 2), F.lit(1))).cast("long").alias("duplicated_keys"),
    )
