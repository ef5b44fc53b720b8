"""Readings that run-by-run loads left out of the availability fact.

A load only adds readings newer than all stored ones.  What lands late, or
behind another system's newest reading, is so never stored, nor is a reading
that a newer one of its station replaced within one run.  The backfill adds
these readings later and leaves stored rows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators.joins import join_on_keys
from ..operators.latest import latest_per_key
from ..session import new_work_dir
from ..sources import tables
from ..sources.store import TableStore
from . import feeds
from .readings import readings, status_record_texts, typed_counts

STORED = "availability_readings"
KEY = ["station_id", "last_reported"]
COLUMNS = [*KEY, "fetch_id", "num_bikes_available", "num_docks_available"]


def readings_stored_by_runs(fetches: DataFrame) -> DataFrame:
    """The readings that the fact holds after every run was loaded on its own, in the order in which runs landed.

    A run changes the current status of a station if it has a newer fetch
    than all runs before it, and stores it if it was reported after all
    readings that were current by then.  Both follow from running maxima, so
    no load has to wait for the one before it.
    """
    runs = fetches.groupBy("load_batch_id").agg(F.min("fetch_id").alias("run"))
    records = status_record_texts(fetches).withColumn("last_reported", F.col("last_reported_text").try_cast("long"))
    latest = latest_per_key(records.drop("last_reported_text", "source_name"), ["load_batch_id", "station_id"], feeds.NEWEST)
    before = Window.partitionBy("station_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    fetch = F.struct(*feeds.NEWEST)
    current = latest.join(runs, "load_batch_id").withColumn("known", F.max(fetch).over(before))
    current = current.where(F.col("known").isNull() | (fetch > F.col("known"))).drop("known")
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = current.groupBy("run").agg(F.max("last_reported").alias("newest")).select("run", F.max("newest").over(earlier).alias("mark"))
    stored = current.join(marks, "run").where(F.col("last_reported") > F.coalesce("mark", F.lit(-(2 ** 62))))
    return typed_counts(stored).select(*COLUMNS)


def with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("snapshot_date", calendar.local_date(F.timestamp_seconds("last_reported")))


def add_missing_readings(store: TableStore, recorded: DataFrame) -> DataFrame:
    """Append the recorded readings that the stored fact lacks; returns them.  A reading without a time is no fact."""
    folder = new_work_dir(store.spark, "missing-readings")
    stored = store.read_appended(STORED)
    missing = with_date(recorded.where("last_reported IS NOT NULL").select(*COLUMNS))
    if stored is not None:
        missing = join_on_keys(missing, stored.select(*KEY), KEY, "left_anti")
    missing.write.parquet(folder)
    added = store.spark.read.parquet(folder)
    store.append(STORED, added, ["snapshot_date"])
    return added.select(*COLUMNS)


def backfill_missed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store what run-by-run loads store, then add all other recorded readings; returns those added."""
    fetches = tables.feed_fetches(spark, tables_dir)
    store = TableStore(spark, new_work_dir(spark, "backfill"))
    store.append(STORED, with_date(readings_stored_by_runs(fetches)), ["snapshot_date"])
    return add_missing_readings(store, readings(fetches))
