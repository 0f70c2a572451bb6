"""Streaming jobs over raw log lines: validated ingest, redelivery removal and the users upsert.

Each job reads ``log_lines`` as a stream of files and keeps its progress in a
checkpoint folder, so a stopped job restarts where it committed.  Results do
not depend on how lines are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.aggregates import tie_break_desc
from starmart.schemas import USERS
from starmart.session import scratch_path
from starmart.sources import log_json
from starmart.streaming.common import (
    read_or_empty,
    read_upserted,
    run_available,
    table_stream,
    upsert_writer,
    write_batch_partition,
)

USER_VALUES = ["firstName", "lastName", "gender", "level"]


class LogIngest:
    """Validated ingest of a stream of raw log lines into staging and a quarantine, under ``root``.

    Each micro-batch is parsed once; its good lines go to ``staging_events``
    (with file_path and line_no) and its bad lines with their reason to
    ``log_quarantine``, each batch in its own idempotently rewritten partition.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging_events"
        self.quarantine = f"{self.root}/log_quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            good = parsed.where(F.col("reason").isNull()).select("file_path", "line_no", *log_json.STAGING_COLUMNS)
            bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
            write_batch_partition(good, batch_id, self.staging)
            write_batch_partition(bad, batch_id, self.quarantine)
        finally:
            parsed.unpersist()

    def run(self, lines: DataFrame) -> None:
        """Ingest everything available in the ``lines`` stream."""
        parsed = log_json.parse_lines(lines).where(~F.col("blank"))
        run_available(parsed.writeStream.foreachBatch(self._write), self.checkpoint)

    def staged(self, spark: SparkSession) -> DataFrame:
        schema = log_json.extract_lenient(spark.createDataFrame([], "file_path string, line_no int, body string")).schema
        return read_or_empty(spark, self.staging, schema).drop("batch_id")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.quarantine, "file_path string, line_no int, reason string").drop("batch_id")


def distinct_lines_stream(lines: DataFrame) -> DataFrame:
    """Each distinct non-empty body once, however far apart its copies arrive (state keyed by body)."""
    return lines.where(F.col("body") != F.lit("")).select("body").dropDuplicates(["body"])


def newest_user_rows(lines: DataFrame) -> DataFrame:
    """Per userId, the values of its loadable line with the greatest ts, as a streaming aggregation.

    Lines tied on ts are told apart by their values, so the choice does not
    depend on arrival order.  Unusable lines are left out inside the
    aggregate rather than by a filter above the parse, which the optimizer
    would otherwise push down by inlining the whole extraction.
    """
    parsed = log_json.parse_lines(lines)
    usable = ~F.col("blank") & F.col("reason").isNull() & F.col("ts").isNotNull() & F.col("userId").isNotNull()
    ties = [part.alias(f"_t{i}") for i, part in enumerate(tie_break_desc(*USER_VALUES))]
    best = F.max(F.when(usable, F.struct(F.col("ts"), *ties, *[F.col(v).alias(v) for v in USER_VALUES])))
    return parsed.groupBy("userId").agg(best.alias("_b")).where(F.col("_b").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("_b.firstName").alias("first_name"),
        F.col("_b.lastName").alias("last_name"),
        F.col("_b.gender").alias("gender"),
        F.col("_b.level").alias("level"),
    )


class DistinctLines:
    """Each distinct non-empty raw line passed on once, appended to ``root/lines`` by the file sink."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def run(self, lines: DataFrame) -> None:
        writer = distinct_lines_stream(lines).writeStream.format("parquet").option("path", f"{self.root}/lines")
        run_available(writer, f"{self.root}/_checkpoint")

    def result(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.root}/lines", "body string")


class UsersUpsert:
    """A users table at ``root/users`` kept current from a raw log stream by upserting newest rows."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def run(self, lines: DataFrame) -> None:
        writer = newest_user_rows(lines).writeStream.outputMode("update").foreachBatch(
            upsert_writer(f"{self.root}/users")
        )
        run_available(writer, f"{self.root}/_checkpoint")

    def result(self, spark: SparkSession) -> DataFrame:
        return read_upserted(spark, f"{self.root}/users", USERS, ["user_id"])


def stream_log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the raw log stream into staging with a quarantine; the staged lines."""
    ingest = LogIngest(scratch_path(spark, "stream_log_ingest"))
    ingest.run(table_stream(spark, tables, "log_lines"))
    return ingest.staged(spark)


def stream_dedup_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Pass each distinct raw log line on once; the lines written by the stream."""
    job = DistinctLines(scratch_path(spark, "stream_dedup_log_lines"))
    job.run(table_stream(spark, tables, "log_lines"))
    return job.result(spark)


def stream_users_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Keep a users table current from the raw log stream; the table after the stream is drained."""
    job = UsersUpsert(scratch_path(spark, "stream_users_upsert"))
    job.run(table_stream(spark, tables, "log_lines"))
    return job.result(spark)
