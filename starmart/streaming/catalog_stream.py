"""Streaming ingest of catalog files into ``staging_songs``, quarantining bad files and objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sources import catalog_json
from starmart.streaming.common import read_or_empty, run_available, table_stream, write_batch_partition

STAGED_SCHEMA = "file_path string, object_no int, num_songs int, artist_id string, artist_latitude float, " \
    "artist_longitude float, artist_location string, artist_name string, song_id string, title string, " \
    "duration float, year string"


class CatalogIngest:
    """Validated ingest of a stream of catalog files under ``root``: staging_songs and catalog_quarantine."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging_songs"
        self.quarantine = f"{self.root}/catalog_quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            good = parsed.where(F.col("reason").isNull()).select("file_path", "object_no", *catalog_json.SONG_COLUMNS)
            bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "object_no", "reason")
            write_batch_partition(good, batch_id, self.staging)
            write_batch_partition(bad, batch_id, self.quarantine)
        finally:
            parsed.unpersist()

    def run(self, files: DataFrame) -> None:
        run_available(catalog_json.parse_files(files).writeStream.foreachBatch(self._write), self.checkpoint)

    def staged(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.staging, STAGED_SCHEMA).drop("batch_id")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.quarantine, "file_path string, object_no int, reason string").drop("batch_id")


def stream_catalog_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the catalog file stream; the loaded objects with file_path and object_no."""
    ingest = CatalogIngest(scratch_path(spark, "stream_catalog_ingest"))
    ingest.run(table_stream(spark, tables, "song_files"))
    return ingest.staged(spark)
