"""The whole star schema, kept current while raw log lines and catalog files arrive.

Both sources feed one stream, and each micro-batch is one version of the warehouse:
its plays meet all songs so far, its songs all earlier plays.  A batch that is replayed
after a stop finds its version and changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star_versions import deliver_raw, open_tables, read_table
from starmart.schemas import STAR_TABLES
from starmart.session import scratch_path
from starmart.sources.versions import VersionedTables
from starmart.streaming.common import run_available, table_stream


class StarStream:
    """A versioned warehouse under ``root`` that follows a stream of log lines and one of catalog files."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables: VersionedTables = open_tables(spark, f"{root.rstrip('/')}/tables")
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        is_line = F.col("line_no").isNotNull()
        deliver_raw(self.tables, f"batch {batch_id}", batch.where(is_line), batch.where(~is_line).drop("line_no"))

    def run(self, lines: DataFrame, files: DataFrame) -> None:
        """Take in everything that has arrived on both streams since the saved progress."""
        both = lines.select("file_path", "line_no", "body").unionByName(files.select("file_path", F.lit(None).cast("int").alias("line_no"), "body"))
        run_available(both.writeStream.foreachBatch(self._write), self.checkpoint)

    def row_counts(self) -> DataFrame:
        counts = [read_table(self.tables, name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in STAR_TABLES]
        return reduce(DataFrame.unionByName, counts)


def stream_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the raw log and catalog with the whole star schema; the rows of its five tables."""
    job = StarStream(spark, scratch_path(spark, "star_stream"))
    job.run(table_stream(spark, folder, "log_lines"), table_stream(spark, folder, "song_files"))
    return job.row_counts()
