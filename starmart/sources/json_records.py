"""Typed extraction of staging columns from JSON text, with a reason for every rejected value.

Each JSON text is parsed once into a ``VARIANT``; every column is then looked up
by its exact, case-sensitive key (``$['name']``) and checked against the type
the column can store:

* numeric columns take JSON numbers only; integer columns take integral
  numbers within range, and ``FLOAT`` columns round to 32 bits;
* string columns take strings (escapes decoded) and numbers (their text);
* a JSON ``null`` or a missing key is NULL, extra keys are ignored.

Everything runs as built-in expressions inside whole-stage code generation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
TOO_LONG = "too_long"
BAD_YEAR = "bad_year"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A JSON text that parses as one value and starts with '{' after JSON white space is an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
_SQL_TYPE = {
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.StringType: "string",
    T.BooleanType: "boolean",
}


@dataclass(frozen=True)
class Extracted:
    """One column read from a JSON object."""

    present: Column  # the key holds a non-null JSON value
    value: Column  # the typed value, NULL when absent or not storable
    wrong_type: Column  # the key holds a value the column cannot store


def parse_single_object(text: Column) -> tuple[Column, Column]:
    """Parse text that must be exactly one complete JSON object.

    Returns ``(object, is_object)``; see :func:`_sealed`.
    """
    wrapped = F.try_parse_json(_sealed(text))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = F.coalesce(F.schema_of_variant(first).startswith("OBJECT") & _seal_holds(wrapped, text), F.lit(False))
    return first, is_object


def _sealed(text: Column) -> Column:
    """The text as the first of two array elements, the second being the text's own hash.

    The parser ignores whatever follows the first complete array, so trailing
    content could close the array early.  It can't also supply the hash, which
    therefore stands in second place only if the text is one complete value.
    """
    return F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))


def _seal_holds(wrapped: Column, text: Column) -> Column:
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def key_path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _check(kind: Column, sub: Column, typed: Column, data_type: T.DataType, booleans_as_text: bool) -> Extracted:
    """Presence, value and type error of one key, from its sub-variant, its kind and its typed read."""
    present = sub.isNotNull() & (kind != F.lit("VOID"))
    is_integer = kind.isin(*_INTEGER_TYPES) | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))
    is_number = is_integer | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        storable = is_integer & typed.isNotNull()
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        storable = is_number & typed.isNotNull()
    elif isinstance(data_type, T.BooleanType):
        storable = kind == F.lit("BOOLEAN")
    else:
        storable = (kind == F.lit("STRING")) | is_number
        if booleans_as_text:
            storable = storable | (kind == F.lit("BOOLEAN"))
    wrong = F.coalesce(present & ~storable, F.lit(False))
    value = F.when(present & storable, typed).cast(data_type)
    return Extracted(present=F.coalesce(present, F.lit(False)), value=value, wrong_type=wrong)


def extract(obj: Column, name: str, data_type: T.DataType, booleans_as_text: bool = False) -> Extracted:
    """Read key ``name`` of a parsed object as ``data_type``, as one expression."""
    path = key_path(name)
    sub = F.try_variant_get(obj, path, "variant")
    typed = F.try_variant_get(obj, path, _SQL_TYPE[type(data_type)])
    return _check(F.schema_of_variant(sub), sub, typed, data_type, booleans_as_text)


OBJECT = "_obj"
IS_OBJECT = "_is_object"


def with_object(df: DataFrame, text: str) -> DataFrame:
    """Add ``_obj`` (the parsed object, NULL unless the text is exactly one JSON object) and ``_is_object``.

    Parsing happens in its own projection, so every later lookup reads the
    parsed value instead of repeating the parse.
    """
    wrapped = df.select("*", F.try_parse_json(_sealed(F.col(text))).alias("_wrapped"))
    parts = wrapped.select(
        "*",
        F.try_variant_get(F.col("_wrapped"), "$[0]", "variant").alias("_first"),
        _seal_holds(F.col("_wrapped"), F.col(text)).alias("_single"),
    ).drop("_wrapped")
    is_object = F.coalesce(
        F.col("_first").isNotNull() & F.col("_single") & F.col(text).rlike(_OBJECT_START), F.lit(False)
    )
    flagged = parts.select("*", is_object.alias(IS_OBJECT)).drop("_single")
    return flagged.select("*", F.when(F.col(IS_OBJECT), F.col("_first")).alias(OBJECT)).drop("_first")


def _as_written(text: Column, path: str, number: Column) -> Column:
    """A number in the form the JSON text gives it, such as ``10.0`` or ``1e5``, which parsing loses.

    The text after the path's last key counts if it has the parsed value.
    """
    keys = re.findall(r"\['((?:[^'\\]|\\.)*)'\]", path)
    if not keys:
        return number
    pattern = '"' + re.escape(keys[-1]) + r'"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'
    written = F.regexp_extract(text, pattern, 1)
    return F.when(written.try_cast("double") == number.try_cast("double"), written).otherwise(number)


def with_fields(
    df: DataFrame,
    fields: list[T.StructField],
    text: str,
    booleans_as_text: bool = False,
    paths: list[str] | None = None,
) -> DataFrame:
    """Add, for each field, its typed value (named as the field), ``_w_<name>`` and ``_k_<name>``.

    The i-th field is read from the i-th JSON path of ``paths`` (bracket
    notation such as ``$['userId']``); by default each field from the key
    with exactly its name.  ``text`` names the column that holds the JSON text.

    ``_w_`` marks a key whose value the column cannot store and ``_k_`` is the
    JSON kind of the value.  Each step is its own projection over column
    references (look up the key, then read its kind and typed value, then
    check them), which keeps the generated code of every step small enough
    to compile.
    """
    paths = paths or [key_path(f.name) for f in fields]
    if len(paths) != len(fields):
        raise ValueError(f"{len(paths)} JSON paths for {len(fields)} columns")
    looked_up = df.select("*", *[
        F.try_variant_get(F.col(OBJECT), path, "variant").alias(f"_s_{f.name}") for f, path in zip(fields, paths)
    ])
    typed = looked_up.select("*", *[
        c for f in fields for c in (
            F.schema_of_variant(F.col(f"_s_{f.name}")).alias(f"_k_{f.name}"),
            F.try_variant_get(F.col(f"_s_{f.name}"), "$", _SQL_TYPE[type(f.dataType)]).alias(f"_t_{f.name}"),
        )
    ])
    checks = {}
    for f, path in zip(fields, paths):
        kind, value = F.col(f"_k_{f.name}"), F.col(f"_t_{f.name}")
        if isinstance(f.dataType, T.StringType):
            value = F.when(kind.startswith("DECIMAL") | (kind == F.lit("DOUBLE")), _as_written(F.col(text), path, value)).otherwise(value)
        checks[f.name] = _check(kind, F.col(f"_s_{f.name}"), value, f.dataType, booleans_as_text)
    staged = [f"_s_{f.name}" for f in fields] + [f"_t_{f.name}" for f in fields]
    return typed.select(
        "*",
        *[checks[f.name].value.alias(f.name) for f in fields],
        *[checks[f.name].wrong_type.alias(f"_w_{f.name}") for f in fields],
    ).drop(*staged)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, else NULL."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def any_of(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def too_long(values: dict[str, Column], limits: dict[str, int]) -> Column:
    """True when any string value exceeds its column's limit in Unicode code points."""
    return any_of(
        [F.coalesce(F.char_length(values[n]) > F.lit(limit), F.lit(False)) for n, limit in limits.items() if n in values]
    )


class BadInputError(ValueError):
    """A strict load met a line, object or file it cannot load."""
