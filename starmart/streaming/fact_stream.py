"""Streaming songplay fact: plays matched against the catalog as they arrive.

A stream-static join: the catalog is a fixed table, each micro-batch of plays
joins it (broadcast when the catalog is small), and the file sink appends the
fact rows exactly once.  No state is kept, so a late play is matched like any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import fact_rows
from starmart.session import scratch_path
from starmart.streaming.common import read_or_empty, run_available, table_stream
from starmart.sources.tables import song_catalog

FACT_SCHEMA = "start_time bigint, user_id string, level string, song_id string, artist_id string, " \
    "session_id int, location string, user_agent string"


def fact_stream(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows (without ids) of a stream of log records against a fixed catalog."""
    return fact_rows(events, catalog)


def append_fact_stream(events: DataFrame, catalog: DataFrame, root: str) -> str:
    """Append the fact rows of the ``events`` stream to ``root/songplay``; return that path."""
    path = f"{root.rstrip('/')}/songplay"
    writer = fact_stream(events, catalog).writeStream.format("parquet").option("path", path)
    run_available(writer, f"{root.rstrip('/')}/_checkpoint")
    return path


def stream_songplay_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Build fact rows from the streaming log; the rows appended to songplay."""
    root = scratch_path(spark, "stream_songplay_fact")
    path = append_fact_stream(table_stream(spark, tables, "activity_log"), song_catalog(spark, tables), root)
    return read_or_empty(spark, path, FACT_SCHEMA)
