"""A warehouse that takes deliveries of log lines and songs, all tables in one commit each.

A delivery's plays are joined to all songs, and its songs to all earlier plays, so a
play finds its song however long before or after it that arrives.  Users, songs,
artists and times are kept as what each delivery adds, reduced: the newest record of
the newest records is the newest, and distinct rows of distinct rows are distinct.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.aggregates import distinct_rows, latest_per_key, newest_first_parts, tie_break_desc
from starmart.operators.identity import with_dense_ids
from starmart.plans import star
from starmart.plans.ingest_jobs import CATALOG_QUARANTINE, LOG_QUARANTINE
from starmart.schemas import SONGPLAY_ID_ORDER, STAGING_EVENTS, TABLES
from starmart.session import Scratch, scratch_path
from starmart.sources import catalog_json, log_json
from starmart.sources.tables import log_lines, song_catalog
from starmart.sources.versions import Kept, VersionedTables

#: What is kept of each user's newest log record.
USER_RECORDS = T.StructType([STAGING_EVENTS[c] for c in ("ts", "userId", "firstName", "lastName", "gender", "level")])


def newest_records(records: DataFrame) -> DataFrame:
    """Each user's newest record, with its time, by the same order as ``star.users_table``."""
    values = [c for c in USER_RECORDS.names if c != "userId"]
    newest = F.struct(*newest_first_parts("ts"), *tie_break_desc("firstName", "lastName", "gender", "level"))
    return latest_per_key(records, "userId", newest, values)


#: Loaded files with the numbers of their good and bad lines.
LOADED_FILES = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("loaded_lines", T.LongType()), T.StructField("quarantined_lines", T.LongType())])

KEPT: dict[str, Kept] = {
    "staging_events": Kept(TABLES["staging_events"].schema),
    "staging_songs": Kept(TABLES["staging_songs"].schema),
    "songplay": Kept(TABLES["songplay"].schema),
    "users": Kept(USER_RECORDS, newest_records),
    **{name: Kept(TABLES[name].schema, distinct_rows) for name in ("songs", "artists", "time")},
    "log_quarantine": Kept(LOG_QUARANTINE),
    "song_quarantine": Kept(CATALOG_QUARANTINE),
    "loaded_files": Kept(LOADED_FILES),
}


def open_tables(spark: SparkSession, root: str) -> VersionedTables:
    """The versioned warehouse in the folder ``root``, empty where nothing was committed."""
    return VersionedTables(spark, root, KEPT)


def read_table(tables: VersionedTables, name: str, version: str | None = None) -> DataFrame:
    """A table in the columns of its warehouse definition, as of a version or of now."""
    rows = tables.table(name, version)
    return star.users_table(rows) if name == "users" else rows


def deliver(tables: VersionedTables, version: str, events: DataFrame, songs: DataFrame | None = None, also: Mapping[str, DataFrame] | None = None) -> bool:
    """Add log records and songs to staging and to all star tables, as one version.

    Afterwards each star table holds what a single build from all of staging gives,
    without fact rows that lack a start time or a user.  Earlier fact rows keep their
    ids.  ``also`` has rows for further tables.  Returns false if the version exists.
    """
    if version in tables.versions():
        return False
    earlier_songs, fact = tables.table("staging_songs"), tables.table("songplay")
    facts = star.usable_fact_rows(events, earlier_songs if songs is None else earlier_songs.unionByName(songs))
    added = {"staging_events": events, "users": events, "time": star.time_table(events)}
    if songs is not None:
        facts = facts.unionByName(star.usable_fact_rows(tables.table("staging_events"), songs))
        added |= {"staging_songs": songs, "songs": star.songs_table(songs), "artists": star.artists_table(songs)}
    top = fact.agg(F.max("songplay_id")).first()[0]
    scratch = Scratch(tables.spark)
    added["songplay"] = with_dense_ids(facts, "songplay_id", SONGPLAY_ID_ORDER, 0 if top is None else top + 1, scratch=scratch)
    committed = tables.commit(version, {**added, **(also or {})})
    scratch.clear()
    return committed


def parsed_lines(lines: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(good, bad) lines, parsed once: with file_path, line_no and the staging columns, or with the reason."""
    parsed = scratch.store(log_json.parse_lines(lines).where(~F.col("blank")), "parsed-lines")
    good = parsed.where(F.col("reason").isNull()).select("file_path", "line_no", *log_json.STAGING_COLUMNS)
    return good, parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def parsed_songs(files: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(good, bad) records of catalog files, parsed once: the staging columns, or where the record is and the reason."""
    parsed = scratch.store(catalog_json.parse_files(files), "parsed-songs")
    return parsed.where(F.col("reason").isNull()).select(*catalog_json.SONG_COLUMNS), parsed.where(F.col("reason").isNotNull()).select("file_path", "object_no", "reason")


def deliver_raw(tables: VersionedTables, version: str, lines: DataFrame, files: DataFrame) -> bool:
    """``deliver`` the good lines and records of raw files, and set the bad ones aside in the same version."""
    if version in tables.versions():
        return False
    scratch = Scratch(tables.spark)
    good_lines, bad_lines = parsed_lines(lines, scratch)
    songs, bad_songs = parsed_songs(files, scratch)
    events = good_lines.select(*log_json.STAGING_COLUMNS)
    done = deliver(tables, version, events, None if songs.isEmpty() else songs, {"log_quarantine": bad_lines, "song_quarantine": bad_songs})
    scratch.clear()
    return done


# -- months -----------------------------------------------------------------------

#: The month in the name of a log file: ``2026-01-31-events-00.json`` belongs to 2026-01.
MONTH = r"(\d{4}-\d{2})-\d{2}-[^/]*$"


def load_by_month(tables: VersionedTables, lines: DataFrame) -> None:
    """Deliver log lines month by month, in order; months that are there already are skipped."""
    lines = lines.withColumn("_month", F.regexp_extract("file_path", MONTH, 1))
    months = [r[0] for r in lines.select("_month").distinct().orderBy("_month").collect()]
    for month in months:
        if month not in tables.versions():
            scratch = Scratch(tables.spark)
            good, bad = parsed_lines(lines.where(F.col("_month") == month).drop("_month"), scratch)
            deliver(tables, month, good.select(*log_json.STAGING_COLUMNS), also={"log_quarantine": bad})
            scratch.clear()


def versioned_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw log month by month beside a fixed catalog; the rows of each table after each month."""
    tables = open_tables(spark, scratch_path(spark, "monthly_warehouse"))
    tables.commit("catalog", {"staging_songs": song_catalog(spark, folder)})
    load_by_month(tables, log_lines(spark, folder))
    counts = [
        read_table(tables, name, version).agg(F.count("*").alias("row_count")).select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "row_count")
        for version in tables.versions() if version != "catalog"
        for name in ("staging_events", "songplay", "users", "time")
    ]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "version string, table_name string, row_count long")


# -- files, each once -----------------------------------------------------------------


def load_new_files(tables: VersionedTables, lines: DataFrame) -> None:
    """Append the good lines of files that were not loaded yet to staging_events.

    The files' lines, their bad lines and the record that they are loaded are one
    commit, so a run that stops at any point leaves no part of a file.
    """
    scratch = Scratch(tables.spark)
    todo = lines.join(tables.table("loaded_files").select("file_path"), "file_path", "left_anti")
    good, bad = parsed_lines(todo, scratch)
    lines_of = lambda rows, loaded: rows.groupBy("file_path").agg(F.count("*").alias("n")).withColumn("loaded", F.lit(loaded))
    nothing = todo.select("file_path").distinct().select("file_path", F.lit(0).cast("long").alias("n"), F.lit(True).alias("loaded"))
    every = lines_of(good, True).unionByName(lines_of(bad, False)).unionByName(nothing)
    total = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0))
    files = every.groupBy("file_path").agg(total(F.col("loaded")).alias("loaded_lines"), total(~F.col("loaded")).alias("quarantined_lines"))
    files = scratch.store(files, "new-files")
    if not files.isEmpty():
        tables.commit(uuid.uuid4().hex, {"staging_events": good, "log_quarantine": bad, "loaded_files": files})
    scratch.clear()


def incremental_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log files that were not loaded yet; per file, its loaded and quarantined line counts."""
    tables = open_tables(spark, scratch_path(spark, "incremental_log"))
    load_new_files(tables, log_lines(spark, folder))
    return tables.table("loaded_files")
