"""A folder of Parquet tables with atomic publication of table sets.

Plain Parquet has no transactions, and overwriting a path while reading it
destroys it.  Each publication therefore writes every table of the set under
a new version folder and only then appends one row to the ``_commits`` log.
Readers take, per table, the newest version named in that log, so a set is
visible completely or not at all, and earlier versions stay readable when a
load fails halfway.  Append-only tables (bronze, fact) are plain partitioned
Parquet appends, which Spark's commit protocol makes visible per job.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
RUNS = "_runs"
SCHEMAS = "_schemas"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class TableStore:
    """Versioned and append-only Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # versioned snapshots -------------------------------------------------
    def current_version(self, name: str) -> str | None:
        """The newest committed version of a table; the commit log is aggregated, not collected."""
        if not self.exists(COMMITS):
            return None
        log = self.spark.read.parquet(self.path(COMMITS))
        return log.where(F.col("table_name") == name).agg(F.max("version")).first()[0]

    def read(self, name: str) -> DataFrame | None:
        """The newest published version of a snapshot table, or None."""
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v={version}")

    def stage(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> "Staged":
        """Write all tables under a new, not yet visible version.

        Each table is written once; a failing expression (a bad cast) aborts
        before anything is committed.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            parts = (partition_by or {}).get(name)
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(f"{self.path(name)}/v={version}")
        return Staged(self, version, list(tables))

    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> dict[str, int]:
        """Write all tables, then commit them together; returns row counts."""
        return self.stage(tables, partition_by).commit()

    # append-only tables --------------------------------------------------
    def read_appended(self, name: str, schema: str | None = None) -> DataFrame | None:
        if not self.exists(name):
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        declared = self.spark.read.text(self.path(f"{SCHEMAS}/{name}")).first()[0]
        return self.spark.read.schema(StructType.fromJson(json.loads(declared))).parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if not self.exists(f"{SCHEMAS}/{name}"):  # a table without rows has no file that would tell its columns
            self.spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.text(self.path(f"{SCHEMAS}/{name}"))
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    # run log -------------------------------------------------------------
    def log_run(self, run_id: str, step: str, state: str) -> None:
        row = self.spark.createDataFrame([(run_id, step, state)], "run_id string, step string, state string")
        row.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path(RUNS))

    def unfinished_runs(self, step: str) -> list[str]:
        """Run ids that started ``step`` but never finished it."""
        if not self.exists(RUNS):
            return []
        log = self.spark.read.parquet(self.path(RUNS)).where(F.col("step") == step)
        done = log.groupBy("run_id").agg(F.max((F.col("state") == "finished").cast("int")).alias("done"))
        return [r.run_id for r in done.where(F.col("done") == 0).select("run_id").collect()]


class Staged:
    """Tables written under a version that is not committed yet."""

    def __init__(self, store: TableStore, version: str, names: list[str]):
        self.store, self.version, self.names = store, version, names

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.store.path(name)}/v={self.version}")

    def commit(self) -> dict[str, int]:
        """Make the staged tables the current ones, all at once; returns row counts."""
        counts = {name: self.read(name).count() for name in self.names}
        log = self.store.spark.createDataFrame(
            [(name, self.version, counts[name]) for name in self.names],
            "table_name string, version string, row_count bigint")
        log.coalesce(1).write.mode("append").parquet(self.store.path(COMMITS))
        return counts
