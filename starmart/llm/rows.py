"""Row helpers shared by the corpus operators: reading tables and telling rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(text: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def keep_listed(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each (doc_id, text_key) of ``kept``, with the columns of ``docs``.

    ``text_key`` is ``text_key()`` of the row's text.  A NULL doc_id is matched
    like a value.  Rows that repeat both doc_id and text count as one document.
    """
    columns = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.col("doc_id").alias("_id"), text_key().alias("_key"))
    wanted = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")).distinct()
    match = F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key"))
    found = keyed.join(wanted, match, "left_semi")
    return found.groupBy("_id", "_key").agg(F.first("_row").alias("_row")).select("_row.*")


def text_key() -> Column:
    """A 64-bit key of the text that, with doc_id, tells rows apart when ids repeat."""
    return F.xxhash64(whole_text())
