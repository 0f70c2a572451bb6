"""Tables that change together: each version is one commit over all of them, and stays readable.

Every change is written to folders of its own, which no reader looks at yet.  One small
file then records the version with all its folders, and by that file's appearance the
whole version becomes visible, in every table or in none.  A run that stops before
leaves only folders that nothing refers to; done again, it writes the version once.

One job may write to a set of tables at a time; any number may read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from starmart.streaming.common import read_or_empty

COMMITS = "number long, version string, table_name string, folder string, replaces boolean"
#: Changes of a table after which it is written anew, so that readers open few files.
MOST_CHANGES = 30


class Kept(NamedTuple):
    """How a table is kept: its columns, and how the rows of several changes become those of one."""

    schema: T.StructType
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows


class VersionedTables:
    """The tables ``kept`` under the folder ``root``, which are changed by ``commit`` alone."""

    def __init__(self, spark: SparkSession, root: str, kept: Mapping[str, Kept]):
        self.spark, self.root, self.kept = spark, root.rstrip("/"), kept

    def _commits(self) -> list[Row]:
        """What each version changed: one row for each version and table."""
        return sorted(read_or_empty(self.spark, f"{self.root}/commits", COMMITS).collect())

    def versions(self) -> list[str]:
        """All committed versions, oldest first."""
        return list(dict.fromkeys(c.version for c in self._commits()))

    def _folders(self, commits: list[Row], name: str, version: str | None = None) -> list[str]:
        if version is not None and version not in {c.version for c in commits}:
            raise KeyError(f"no version {version!r}")
        folders: list[str] = []
        last = max((c.number for c in commits if version in (None, c.version)), default=-1)
        for c in commits:
            if c.table_name == name and c.number <= last:
                folders = [c.folder] if c.replaces else [*folders, c.folder]
        return folders

    def table(self, name: str, version: str | None = None) -> DataFrame:
        """Table ``name`` as of a version, by default the newest one; without rows if nothing was committed."""
        return self._read(name, self._folders(self._commits(), name, version))

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema, reduce = self.kept[name]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])
        return reduce(rows) if len(folders) > 1 else rows

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.select(*self.kept[name].schema.names).write.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, version: str, added: Mapping[str, DataFrame]) -> bool:
        """Add rows to some tables as one version; false, and no change, if the version is there already."""
        commits = self._commits()
        if version in {c.version for c in commits}:
            return False
        number = commits[-1].number + 1 if commits else 0
        rows = []
        for name, new in added.items():
            folders = [*self._folders(commits, name), self._write(name, self.kept[name].reduce(new))]
            anew = len(folders) > MOST_CHANGES
            rows.append((number, version, name, self._write(name, self._read(name, folders)) if anew else folders[-1], anew))
        # one file, which the writer moves into place whole
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True
