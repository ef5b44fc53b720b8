"""Stations over time: regular snapshots, the version valid at each reading, and use per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators.latest import latest_per_key
from ..operators.sequence import carry_forward
from ..sources import tables
from .availability import station_capacity
from .history import station_versions
from .movements import bike_changes, bike_counts
from .readings import readings

SNAPSHOT_SECONDS = 12 * 3600


def periodic_snapshots(rows: DataFrame, step: int = SNAPSHOT_SECONDS) -> DataFrame:
    """Every station's newest reading at each multiple of ``step`` seconds, without gaps.

    Only the newest reading before each snapshot can show in it, so readings
    are reduced to one per station and snapshot before they are put in order.
    A silent station repeats its last reading until it reports again.
    """
    due = rows.where(F.col("last_reported").isNotNull()).withColumn(
        "due", F.ceil(F.col("last_reported") / step).cast("long") * step)
    newest = latest_per_key(due, ["station_id", "due"], ["last_reported"])
    following = F.lead("due").over(Window.partitionBy("station_id").orderBy("due"))
    until = F.coalesce(following - step, F.col("due"))
    return newest.withColumn("_until", until).withColumn(
        "snapshot", F.explode(F.sequence("due", "_until", F.lit(step).cast("long")))).drop("due", "_until")


def station_snapshots_12h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability of every station at 00:00 and 12:00 UTC, with the age of the reading it rests on."""
    rows = readings(tables.feed_fetches(spark, tables_dir)).select(
        "station_id", "last_reported", "num_bikes_available", "num_docks_available", "status")
    return periodic_snapshots(rows).select(
        "station_id", F.timestamp_seconds("snapshot").alias("snapshot_at"), "last_reported", "num_bikes_available",
        "num_docks_available", "status", (F.col("snapshot") - F.col("last_reported")).alias("age_seconds"))


def versions_as_of(rows: DataFrame, versions: DataFrame, attributes: list[str]) -> DataFrame:
    """``rows`` with the ``attributes`` of the station's version at ``last_reported``; NULL before the first one.

    Versions follow each other without gaps, so the last one that began is
    valid.  Both sides are put in one order per station and day; what is valid
    at the end of a day is carried to the next.
    """
    began = versions.where(F.col("station_id").isNotNull()).select(
        "station_id", F.col("valid_from").alias("_at"), F.lit(False).alias("_is_row"), F.col("valid_to").alias("_valid_to"),
        F.struct(*attributes).alias("_version"))
    events = rows.withColumn("_at", F.timestamp_seconds("last_reported")).withColumn("_is_row", F.lit(True)).unionByName(
        began, allowMissingColumns=True).withColumn("_day", calendar.local_date(F.col("_at")))
    known = carry_forward(events, ["station_id"], ["_at", "_is_row", "_valid_to"], "_version", "_day", "_valid")
    return known.where("_is_row").select(*rows.columns, *(F.col(f"_valid.{a}").alias(a) for a in attributes))


def station_versions_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status reading with the station's capacity, configuration and name at that time."""
    fetches = tables.feed_fetches(spark, tables_dir)
    rows = readings(fetches).select("station_id", "last_reported").where(F.col("last_reported").isNotNull())
    return versions_as_of(rows, station_versions(fetches), ["valid_from", "capacity", "physical_configuration", "station_name"])


def weekly_movements(messages: DataFrame) -> DataFrame:
    """Bikes taken or returned per station and week (from Monday, UTC), counted between consecutive messages."""
    day = calendar.local_date(F.timestamp_seconds("last_reported"))
    monday = F.date_sub(day, F.weekday(day))
    return bike_changes(messages).groupBy("system_id", "station_id", monday.alias("week_start")).agg(
        F.sum(F.abs("change")).alias("movements"))


def station_usage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of each system and week ranked by bike movements per dock, the most used first."""
    capacity = station_capacity(tables.feed_fetches(spark, tables_dir)).where("capacity != 0")
    used = weekly_movements(bike_counts(tables.station_messages(spark, tables_dir))).join(capacity, "station_id").withColumn(
        "movements_per_dock", F.col("movements") / F.col("capacity"))
    week = Window.partitionBy("system_id", "week_start")
    return used.select("system_id", "station_id", "week_start", "movements", "movements_per_dock",
                       F.rank().over(week.orderBy(F.col("movements_per_dock").desc())).alias("usage_rank"),
                       F.count(F.lit(1)).over(week).cast("int").alias("stations_ranked"))
