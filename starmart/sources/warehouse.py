"""The warehouse: seven Parquet catalog tables in one database, and the writes into them.

Tables live in a database whose location is a folder the caller chooses (a
shared folder on a cluster).  Inserts are positional, as in SQL ``INSERT INTO
t SELECT ...``: the i-th column of the query fills the i-th column of the table
after an explicit cast to its type, and each write is guarded by the table's
constraints, so a failing check leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import enforce
from starmart.operators.identity import with_dense_ids
from starmart.schemas import SONGPLAY_ID_ORDER, TABLES, WAREHOUSE_TABLES, TableSpec
from starmart.session import Scratch, scratch_path


def _ddl_columns(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in spec.schema.fields)


def _successor(name: str) -> str:
    """The table that is about to take the place of table ``name``."""
    return f"{name}_successor"


class Warehouse:
    """A database of warehouse tables at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty warehouse in a new folder under the session's checkpoint folder."""
        name = f"starmart_{re.sub(r'[^A-Za-z0-9_]', '_', label)}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, scratch_path(spark, label))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    # -- DDL -----------------------------------------------------------------

    def create_tables(self, names: Sequence[str] = WAREHOUSE_TABLES) -> None:
        """Create each table, empty and typed, unless it exists."""
        for name in names:
            if not self.exists(name) and self.exists(_successor(name)):
                self._rename_successor(name)  # a replacement was stopped just before its end
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({_ddl_columns(TABLES[name])}) USING parquet"
            )

    def drop_tables(self, names: Sequence[str] = WAREHOUSE_TABLES) -> None:
        """Drop each table if it exists; safe to repeat."""
        for name in names:
            for table in (name, _successor(name)):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def reset(self) -> None:
        """Drop and recreate every table: the full-refresh starting point."""
        self.drop_tables()
        self.create_tables()

    # -- reads ---------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def row_counts(self, names: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
        """``table_name, row_count`` for each table, as one lazy DataFrame."""
        parts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), F.col("row_count").cast("long")
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes --------------------------------------------------------------

    def conform(self, df: DataFrame, name: str) -> DataFrame:
        """Lay ``df`` out as table ``name`` by position, with explicit casts and the table's checks."""
        spec = TABLES[name]
        if len(df.columns) != len(spec.schema.fields):
            raise ValueError(f"{name}: expected {len(spec.schema.fields)} columns, got {len(df.columns)}")
        cast = df.select(
            *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, spec.schema.fields)]
        )
        return enforce(cast, spec)

    def insert(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to table ``name`` by position (``INSERT INTO name SELECT ...``)."""
        self.conform(df, name).write.insertInto(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Let table ``name`` hold exactly the rows of ``df``, which may be read from the table itself.

        The rows are written as a table of their own, which then takes the old
        one's place.  No stored file keeps a row that ``df`` leaves out, and a
        stop at any point leaves one of the two tables whole.
        """
        successor = self.qualified(_successor(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {successor}")
        self.spark.sql(f"CREATE TABLE {successor} ({_ddl_columns(TABLES[name])}) USING parquet")
        self.conform(df, name).write.insertInto(successor)
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self._rename_successor(name)

    def _rename_successor(self, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(_successor(name))} RENAME TO {self.qualified(name)}")

    def insert_columns(self, name: str, df: DataFrame, columns: Sequence[str]) -> None:
        """Append into the listed columns only; the omitted columns are NULL, except songplay's key, which is generated."""
        spec = TABLES[name]
        named, scratch = df.toDF(*columns), Scratch(self.spark)
        if name == "songplay" and "songplay_id" not in columns:
            named = with_dense_ids(named, "songplay_id", SONGPLAY_ID_ORDER, seed=self.next_songplay_id(), scratch=scratch)
        full = named.select(
            *[(F.col(c) if c in named.columns else F.lit(None)).cast(f.dataType).alias(c) for c, f in zip(spec.columns, spec.schema.fields)]
        )
        self.insert(name, full)
        scratch.clear()

    def next_songplay_id(self) -> int:
        """The id after the current maximum of songplay (0 when empty).

        Read once before the append, so the new rows never depend on the
        table they are being written into.
        """
        top = self.table("songplay").agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def append_songplay(self, fact_rows: DataFrame) -> None:
        """Append fact rows (the eight non-key columns), numbering them after the current maximum id."""
        self.insert_columns("songplay", fact_rows.select(*SONGPLAY_ID_ORDER), list(SONGPLAY_ID_ORDER))

    def write_bucketed(self, name: str, df: DataFrame, buckets: int, table_name: str | None = None) -> str:
        """Write ``df`` as table ``name`` clustered into buckets by its distribution key and sorted by its sort key.

        Rows with the same key value (NULL and '' included) land in the same
        bucket and next to each other within each file, sorted by the sort column, so later joins and
        groupings on the key read the table without a shuffle.  Each task writes
        its own bucket files instead of first gathering every bucket into one
        task, so a hot key (or the many rows with a NULL key) costs no skewed
        shuffle at write time.
        """
        spec = TABLES[name]
        target = self.qualified(table_name or f"{name}_clustered")
        writer = self.conform(df, name).write.mode("overwrite").format("parquet")
        writer = writer.bucketBy(buckets, spec.cluster_by)
        order = dict.fromkeys(c for c in (spec.cluster_by, spec.sort_by) if c)
        writer = writer.sortBy(*order)
        writer.saveAsTable(target)
        return target
