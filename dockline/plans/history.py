"""Histories: Type 2 versions over every fetch and change logs derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators.joins import join_on_keys
from ..operators.keys import assign_keys, max_key
from ..operators.scd2 import nulls_differ, versions_from_changes
from ..operators.sequence import neighbour_values
from ..session import new_work_dir
from ..sources import tables
from ..sources.store import TableStore
from . import feeds, silver

DAY_BUCKET = "_day"


def _with_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(DAY_BUCKET, calendar.local_date(F.col(ts)))


def change_history(records: DataFrame, keys: list[str], order: list[str], tracked: list[str], ts: str) -> DataFrame:
    """Versions of ``tracked`` per key from records in ``order``; NULL equals NULL.

    Each record is compared with the previous record of its key (the open
    version always equals its latest record).  Sequences are split by day so
    no single task holds a key's whole history.
    """
    dated = _with_day(records, ts)
    prev = neighbour_values(dated, keys, order, tracked, DAY_BUCKET, "previous", "_p_")
    changed = ~F.col("_p_exists")
    for c in tracked:
        changed = changed | nulls_differ(F.col(c), F.col(f"_p_{c}"))
    flagged = prev.withColumn("_opens", changed).withColumn("valid_from", F.col(ts))
    versions = versions_from_changes(flagged, keys, order, "_opens", "valid_from", DAY_BUCKET)
    return versions.drop(DAY_BUCKET, "_opens", "_p_exists", *[f"_p_{c}" for c in tracked])


def station_versions(fetches: DataFrame) -> DataFrame:
    """Type 2 history of capacity and configuration over every main-source fetch."""
    typed = silver.type_station_information(silver.station_information_texts(fetches),
                                            keep=("fetch_id", "fetched_at", "position"))
    hist = change_history(typed, ["station_id"], feeds.NEWEST[:2] + ["position"],
                          ["capacity", "physical_configuration"], "fetched_at")
    return hist.select("station_id", "valid_from", "valid_to", "is_current", "capacity", "physical_configuration",
                       F.col("name").alias("station_name"))


def station_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full Type 2 history of every station's capacity and configuration."""
    return station_versions(tables.feed_fetches(spark, tables_dir))


def station_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a station's capacity or configuration, old and new values side by side."""
    v = _with_day(station_versions(tables.feed_fetches(spark, tables_dir)), "valid_from")
    prev = neighbour_values(v, ["station_id"], ["valid_from"], ["capacity", "physical_configuration"],
                            DAY_BUCKET, "previous", "old_")
    return prev.where("old_exists").select(
        "station_id", F.col("valid_from").alias("changed_at"),
        F.col("old_capacity"), F.col("capacity").alias("new_capacity"),
        F.col("old_physical_configuration").alias("old_configuration"),
        F.col("physical_configuration").alias("new_configuration"))


def plan_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of every pricing plan's price across all main-source fetches."""
    from ..functions import casts
    recs = feeds.json_records(tables.feed_fetches(spark, tables_dir), "system_pricing_plans", "plans", feeds.PLAN_RECORD)
    typed = recs.select("fetch_id", "fetched_at", "position", "plan_id",
                        casts.strict_decimal(F.col("price"), "price", 10, 2).alias("price"))
    hist = change_history(typed, ["plan_id"], feeds.NEWEST, ["price"], "fetched_at")
    return hist.select("plan_id", "valid_from", "valid_to", "price", "is_current")


def assign_station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys for station versions, assigned in two runs that never change stored keys."""
    versions = station_versions(tables.feed_fetches(spark, tables_dir)).select("station_id", "valid_from")
    split = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    store = TableStore(spark, new_work_dir(spark, "station-keys"))

    def run(rows, existing):
        fresh = rows if existing is None else join_on_keys(rows, existing.select("station_id", "valid_from"),
                                                                  ["station_id", "valid_from"], "left_anti")
        keyed = assign_keys(fresh, "station_key", ["station_id", "valid_from"], max_key(existing, "station_key"))
        return keyed if existing is None else existing.unionByName(keyed.select(*existing.columns))

    store.publish({"station_keys": run(versions.where(F.col("valid_from") < F.lit(split)), None)})
    store.publish({"station_keys": run(versions, store.read("station_keys"))})
    return store.read("station_keys").select("station_id", "valid_from", "station_key")
