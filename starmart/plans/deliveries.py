"""New deliveries of raw files: how they differ from what is loaded, and bringing the star schema up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star_versions import deliver, deliver_raw, open_tables
from starmart.schemas import STAGING_SONGS
from starmart.session import scratch_path
from starmart.sources import catalog_json
from starmart.sources.tables import activity_log, log_lines, song_catalog, song_files
from starmart.sources.versions import VersionedTables

# Stands for the whole record among the names of its columns.
_RECORD = ""


def _column_values(songs: DataFrame, loaded: bool) -> DataFrame:
    """Each record's values as text, one row per column and one for the record as a whole."""

    def text(field) -> F.Column:
        value = F.col(field.name)
        # Adding zero makes -0.0 the same text as 0.0, which it equals.
        return (value if field.dataType.typeName() == "string" else value + F.lit(0).cast(field.dataType)).cast("string")

    texts = {f.name: text(f) for f in STAGING_SONGS.fields}
    entries = [F.struct(F.lit(_RECORD).alias("column"), F.array(*texts.values()).alias("value"))]
    entries += [
        F.struct(F.lit(name).alias("column"), F.array(value).alias("value")) for name, value in texts.items() if name != "song_id"
    ]
    return songs.select("song_id", F.lit(loaded).alias("loaded"), F.inline(F.array(*entries)))


def delivery_diff(delivered: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per delivered song: its records, whether it is new, the same or changed, and in which columns.

    Both sides are counted by value before they meet, so a song with very many
    records costs no more than its distinct values.
    """
    delivered = delivered.where(F.col("song_id").isNotNull())
    known = catalog.join(delivered.select("song_id").distinct(), "song_id", "left_semi")
    values = _column_values(delivered, False).unionByName(_column_values(known, True))
    per_value = values.groupBy("song_id", "column", "value").agg(
        F.count_if(~F.col("loaded")).alias("delivered"), F.max("loaded").alias("loaded")
    )
    whole = F.col("column") == F.lit(_RECORD)
    lacking = (F.col("delivered") > 0) & ~F.col("loaded")
    songs = per_value.groupBy("song_id").agg(
        F.sum(F.when(whole, F.col("delivered"))).alias("records"),
        F.max("loaded").alias("_known"),
        F.max(whole & lacking).alias("_differs"),
        F.collect_set(F.when(~whole & lacking, F.col("column"))).alias("_columns"),
    )
    status = F.when(~F.col("_known"), "new").when(F.col("_differs"), "changed").otherwise("same")
    return songs.select("song_id", "records", status.alias("status"), "_columns").select(
        "song_id",
        "records",
        "status",
        F.when(F.col("status") == "changed", F.array_join(F.sort_array("_columns"), ",")).alias("changed_columns"),
    )


def catalog_delivery_diff(spark: SparkSession, tables: str) -> DataFrame:
    """What the good records of the raw catalog files would change in the loaded catalog."""
    delivered, _ = catalog_json.split_valid(song_files(spark, tables))
    return delivery_diff(delivered, song_catalog(spark, tables))


def refresh(tables: VersionedTables, delivery: str, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Take raw log lines and catalog files into a filled warehouse as one version; return songplay with ``is_new``.

    Only pairs with a new play or a new catalog record are joined, and existing
    fact rows keep their ids.  A delivery that was taken in before changes nothing,
    so a run that was stopped can be repeated.
    """
    earlier = tables.versions()
    before = earlier[earlier.index(delivery) - 1] if delivery in earlier else earlier[-1]
    deliver_raw(tables, delivery, lines, files)
    top = tables.table("songplay", before).agg(F.max("songplay_id")).first()[0]
    return tables.table("songplay", delivery).withColumn("is_new", F.col("songplay_id") > F.lit(-1 if top is None else top))


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a warehouse of the typed log and catalog up to date with the raw files, doubling nothing."""
    tables = open_tables(spark, scratch_path(spark, "refresh"))
    deliver(tables, "loaded", activity_log(spark, folder), song_catalog(spark, folder))
    return refresh(tables, "delivery", log_lines(spark, folder), song_files(spark, folder))
