"""Availability analytics over status readings.

All jobs start from :func:`readings` (one row per station and report
second) and aggregate with grouped aggregations, which Spark computes
partially before shuffling, so busy stations do not concentrate in a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar, measures
from ..functions.json import vtext
from ..operators.latest import after_high_water, latest_per_key
from ..sources import tables
from . import feeds
from .readings import readings
from .silver import station_information_kept


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.feed_fetches(spark, tables_dir)


def station_capacity(fetches: DataFrame) -> DataFrame:
    """station_id and capacity of current silver station information."""
    return station_information_kept(fetches).select("station_id", "capacity")


def readings_with_capacity(fetches: DataFrame) -> DataFrame:
    """Readings inner-joined to the capacity of current station information.

    Tasks get the capacities, one short row per station.  Left to the planner
    it could be the readings: before they are unnested they are few documents.
    """
    return readings(fetches).join(F.broadcast(station_capacity(fetches)), "station_id", "inner")


def with_measures(df: DataFrame) -> DataFrame:
    b, d, c = F.col("num_bikes_available"), F.col("num_docks_available"), F.col("capacity")
    return df.select(
        "*",
        measures.availability_rate(b, c).alias("availability_rate"),
        measures.utilization_pct(d, c).alias("utilization_pct"),
        F.coalesce(F.col("type_ebikecount"), F.lit(0)).alias("ebikes_available"),
        F.coalesce(F.col("type_mechanical_count"), F.lit(0)).alias("mechanical_bikes_available"),
        measures.rebalancing_needed(b, d, c).alias("rebalancing_needed"),
        measures.rebalance_action(b, d, c).alias("rebalance_action"))


def reading_instant(df: DataFrame) -> DataFrame:
    return df.withColumn("reported_at", F.timestamp_seconds(F.col("last_reported")))


def exact_rate(df: DataFrame):
    """bikes / capacity as an unrounded double, NULL at capacity 0 or NULL."""
    c = F.col("capacity")
    return F.when(c != 0, F.col("num_bikes_available").cast("double") / c.cast("double"))


# ------------------------------------------------------------------ jobs
def availability_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability rate, utilization and bike-type counts of every reading."""
    df = with_measures(readings_with_capacity(_fetches(spark, tables_dir)))
    return df.select("station_id", "last_reported", "capacity", "num_bikes_available", "num_docks_available",
                     "availability_rate", "utilization_pct", "ebikes_available", "mechanical_bikes_available")


def rebalancing_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebalancing need and action of every reading."""
    df = with_measures(readings_with_capacity(_fetches(spark, tables_dir)))
    return df.select("station_id", "last_reported", "rebalancing_needed", "rebalance_action")


def station_empty_full_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each known station was empty or full over all its readings."""
    fetches = _fetches(spark, tables_dir)
    known = station_information_kept(fetches).select("station_id")
    r = readings(fetches).join(known, "station_id", "left_semi")
    b, d = F.col("num_bikes_available"), F.col("num_docks_available")
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(b == 0).alias("empty"),
        F.count_if((b > 0) & (d == 0)).alias("full"))


def inconsistent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose bikes and docks add up to more than the station's capacity."""
    r = readings_with_capacity(_fetches(spark, tables_dir)).where(F.col("capacity").isNotNull())
    total = sum((F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
                 ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled"]),
                F.lit(0).cast("long"))
    return (r.select("station_id", "last_reported", "capacity", total.alias("total"))
            .where(F.col("total") > F.col("capacity"))
            .withColumn("excess", F.col("total") - F.col("capacity")))


def station_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical availability of each station by UTC hour of day."""
    r = reading_instant(readings_with_capacity(_fetches(spark, tables_dir)))
    return (r.withColumn("hour", calendar.local_hour(F.col("reported_at")))
            .groupBy("station_id", "hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(exact_rate(r)).alias("avg_availability"),
                 (F.count_if(F.col("num_bikes_available") == 0) / F.count(F.lit(1))).alias("empty_share")))


def peak_offpeak_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's availability in peak hours (7-9, 16-19 UTC) against the rest."""
    r = reading_instant(readings_with_capacity(_fetches(spark, tables_dir)))
    hour = calendar.local_hour(F.col("reported_at"))
    peak = hour.isin(calendar.MORNING_PEAK_HOURS + calendar.EVENING_PEAK_HOURS)
    rate = exact_rate(r)
    return r.groupBy("station_id").agg(
        F.count_if(peak).alias("peak_readings"),
        F.count_if(~peak).alias("offpeak_readings"),
        F.avg(F.when(peak, rate)).alias("peak_avg_rate"),
        F.avg(F.when(~peak, rate)).alias("offpeak_avg_rate"))


def reading_systems(fetches: DataFrame) -> DataFrame:
    """system_id of each load batch from its main-source system_information document."""
    docs = feeds.parsed(fetches, [feeds.MAIN_SOURCE], ["system_information"])
    sys = docs.select("load_batch_id", "fetched_at", "fetch_id", vtext(F.col("doc"), "$.data.system_id").alias("system_id"))
    return latest_per_key(sys, ["load_batch_id"], ["fetched_at", "fetch_id"]).select("load_batch_id", "system_id")


def readings_with_system(fetches: DataFrame) -> DataFrame:
    return readings(fetches).join(reading_systems(fetches), "load_batch_id", "left")


def system_daily_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily availability summary per bike-share system."""
    r = reading_instant(readings_with_system(_fetches(spark, tables_dir)))
    b, d = F.col("num_bikes_available"), F.col("num_docks_available")
    return (r.withColumn("day", calendar.local_date(F.col("reported_at")))
            .groupBy("system_id", "day")
            .agg(F.count_distinct("station_id").alias("stations"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_if(b == 0).alias("empty_readings"),
                 F.count_if((b > 0) & (d == 0)).alias("full_readings"),
                 F.avg(b.cast("double")).alias("avg_bikes")))


def ebike_share_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of available bikes that are electric, per system and day."""
    r = reading_instant(readings_with_system(_fetches(spark, tables_dir)))
    ebikes = F.coalesce(F.col("type_ebikecount"), F.col("type_ebike"), F.lit(0)).cast("long")
    agg = (r.withColumn("day", calendar.local_date(F.col("reported_at")))
           .groupBy("system_id", "day")
           .agg(F.sum(F.coalesce(F.col("num_bikes_available"), F.lit(0)).cast("long")).alias("bikes"),
                F.sum(ebikes).alias("ebikes")))
    return agg.withColumn("ebike_share", F.when(F.col("bikes") != 0, F.col("ebikes") / F.col("bikes")))


def stale_station_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose reports lag far behind the fetch time (every record, no dedup)."""
    from .readings import status_record_texts
    from ..functions import casts
    recs = status_record_texts(_fetches(spark, tables_dir))
    lr = casts.strict_int(F.col("last_reported_text"), "last_reported", "long")
    lag = calendar.epoch_seconds(F.col("fetched_at")) - lr
    return (recs.select("station_id", lag.alias("lag"))
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag") > 3600).alias("stale_records"),
                 F.max("lag").alias("max_lag_seconds")))


def new_readings_after_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings strictly newer than the newest reading already stored.

    The stored state stands for an earlier load: readings reported before
    2026-03-20 00:00 UTC.
    """
    r = readings(_fetches(spark, tables_dir)).select("station_id", "last_reported")
    cutoff = int(dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc).timestamp())
    stored = r.where(F.col("last_reported") < cutoff)
    mark = stored.agg(F.max("last_reported")).first()[0]
    low_water = int(dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    return after_high_water(r, "last_reported", mark, default=low_water)


def neighborhood_availability_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability by region and neighborhood, with region subtotals and a grand total."""
    from .gold import geography_rows
    fetches = _fetches(spark, tables_dir)
    geo = geography_rows(station_information_kept(fetches))
    r = readings_with_capacity(fetches).join(geo, "station_id", "left")
    rate = exact_rate(r)
    agg = r.rollup("region", "neighborhood").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("num_bikes_available") == 0).alias("empty_readings"), F.avg(rate).alias("avg_rate"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "region", "neighborhood", "readings", "empty_readings", "avg_rate")
