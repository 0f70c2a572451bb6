"""Session helpers: a shared scratch folder for lineage cuts and job outputs."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session without that setting gets a folder of its own, since a
    machine-local folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/starmart/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation, and
    values such as generated ids are fixed from here on.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables that a job needs for a while; ``clear`` empties them all."""

    def __init__(self, spark: SparkSession):
        self.spark, self.tables = spark, []

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Like ``stored``, and remembered for ``clear``."""
        path = scratch_path(self.spark, label)
        df.write.parquet(path)
        self.tables.append((path, df.schema))
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Free the disk; no DataFrame that reads these tables may be used afterwards."""
        for path, schema in self.tables:
            self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)
        self.tables = []


def build_session(
    master: str = "local[*]", app_name: str = "starmart", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time (broadcasting sides that turn
    out small and splitting skewed partitions); the session time zone is pinned
    to UTC, although no job depends on it.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_with_tasks(module_name: str) -> None:
    """Send the Python functions of a module to executors by value.

    Pandas UDFs and ``mapInPandas``/``applyInPandasWithState`` functions are
    otherwise pickled by reference to their module, which then has to be
    installed on every executor; by value they travel inside the task.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
