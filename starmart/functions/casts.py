"""Casts applied when staging values move into the star tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_int(text: Column, column_name: str) -> Column:
    """Read integer text; text that is not an integer fails the query, naming the column.

    NULL stays NULL.  Leading and trailing spaces, a sign and digits are
    accepted; anything else (``''``, ``'n/a'``, ``'19xx'``) raises.
    """
    parsed = text.try_cast("int")
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"{column_name}: not an integer: '"), text, F.lit("'"))),
        ).otherwise(parsed)
    ).cast("int")


def widen_float(value: Column) -> Column:
    """Widen a 32-bit float to 64 bits exactly (218.93179 becomes 218.93179321289062)."""
    return value.cast("double")
