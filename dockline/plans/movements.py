"""Bikes taken and returned, read from how the bike counts of live messages change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators.fifo import fifo_matches
from ..operators.sequence import neighbour_values
from ..sources import tables
from .messages import distinct_messages, valid_messages
from .silver import system_information_kept


def bike_counts(messages: DataFrame) -> DataFrame:
    """``msg_id, system_id, station_id, last_reported, num_bikes_available`` of every usable message, once each."""
    counted = valid_messages(messages).where(F.col("num_bikes_available").isNotNull())
    return distinct_messages(counted.select("msg_id", "system_id", "station_id", "last_reported", "num_bikes_available"))


def bike_changes(counts: DataFrame) -> DataFrame:
    """``msg_id, system_id, station_id, last_reported, change``: bikes more (or less, negative) than in the station's previous message."""
    day = F.floor(F.col("last_reported") / 86400).cast("int")
    rows = neighbour_values(counts.withColumn("_day", day), ["system_id", "station_id"], ["last_reported", "msg_id"],
                            ["num_bikes_available"], "_day").where("prev_exists")
    change = F.col("num_bikes_available").cast("long") - F.col("prev_num_bikes_available")
    return rows.select("msg_id", "system_id", "station_id", "last_reported", change.alias("change"))


def usage_by_local_hour(changes: DataFrame, zones: DataFrame) -> DataFrame:
    """Movements of each system by month, weekday and hour of its own clock; ``zones`` has ``system_id`` and ``timezone``.

    A system without a known zone name runs on UTC.
    """
    known = F.col("timezone").isin(calendar.zone_names(changes.sparkSession))
    zone = F.coalesce(F.when(known, F.col("timezone")), F.lit("UTC"))
    at = F.timestamp_seconds("last_reported")
    local = changes.join(zones.select("system_id", "timezone"), "system_id", "left").withColumn("_zone", zone)
    date, hour = (part(at, F.col("_zone")) for part in (calendar.local_date, calendar.local_hour))
    # Days first: an hour of a day becomes one row before days are counted.
    days = local.groupBy("system_id", date.alias("date"), hour.alias("hour_of_day")).agg(F.sum(F.abs("change")).alias("movements"))
    month, weekday = F.trunc("date", "month"), (F.weekday("date") + 1).cast("int")
    return days.groupBy("system_id", month.alias("month"), weekday.alias("day_of_week"), "hour_of_day").agg(
        F.sum("movements").alias("movements"), F.count(F.lit(1)).alias("days_observed"))


def usage_by_hour_day_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How bike use in each system changes by hour, weekday and month, in local time."""
    changes = bike_changes(bike_counts(tables.station_messages(spark, tables_dir)))
    return usage_by_local_hour(changes, system_information_kept(tables.feed_fetches(spark, tables_dir)))


def trip_flows(changes: DataFrame) -> DataFrame:
    """Trips between stations, if in each system the bike that left first is the first to arrive."""
    left = changes.withColumn("_taken", -F.col("change"))
    trips = fifo_matches(left, "system_id", ["last_reported", "msg_id"], "_taken", ["station_id", "last_reported"])
    seconds = F.col("units") * (F.col("left.last_reported") - F.col("entered.last_reported"))
    return trips.groupBy("system_id", F.col("entered.station_id").alias("from_station_id"), F.col("left.station_id").alias("to_station_id")).agg(
        F.sum("units").alias("trips"), (F.sum(seconds) / F.sum("units")).alias("avg_duration_seconds"))


def estimated_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated trips between each pair of stations with their mean duration, without any trip records."""
    return trip_flows(bike_changes(bike_counts(tables.station_messages(spark, tables_dir))))
