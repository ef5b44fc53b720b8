"""Bike transfer proposals from the latest status of every station.

Stations short of bikes need ``target - bikes`` bikes and stations with a
surplus can give ``bikes - target``, with the target at half the capacity.
Within each system, needs and surpluses are laid end to end along a
Z-order curve of the stations' positions, and every stretch where a need
interval overlaps a surplus interval becomes a transfer.  This pairs nearby
stations first, moves ``min(total need, total surplus)`` bikes, and needs
only windows over one row per station, never pairs of all stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts, measures
from ..functions.geo import haversine_m, morton_key
from ..operators.latest import latest_per_key
from ..sources import tables
from . import feeds
from .availability import reading_systems
from .readings import status_record_texts
from .silver import station_information_kept


def latest_status(fetches: DataFrame) -> DataFrame:
    """Newest main-source status record per station with its system."""
    recs = status_record_texts(fetches)
    kept = latest_per_key(recs.drop("source_name"), ["station_id"], feeds.NEWEST)
    kept = kept.select("station_id", "load_batch_id",
                       casts.strict_int(F.col("num_bikes_available_text"), "num_bikes_available").alias("bikes"),
                       casts.strict_int(F.col("num_docks_available_text"), "num_docks_available").alias("docks"))
    return kept.join(reading_systems(fetches), "load_batch_id", "left").drop("load_batch_id")


def _intervals(df: DataFrame, amount: str) -> DataFrame:
    w = Window.partitionBy("system_id").orderBy("zkey", "station_id").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_end", F.sum(amount).over(w)).withColumn("_start", F.col("_end") - F.col(amount))


def rebalancing_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed transfers (from a surplus station to a short station) within each system."""
    fetches = tables.feed_fetches(spark, tables_dir)
    info = station_information_kept(fetches).select("station_id", "capacity", "lat", "lon")
    s = latest_status(fetches).join(info, "station_id", "inner").where(F.col("bikes").isNotNull())
    action = measures.rebalance_action(F.col("bikes"), F.col("docks"), F.col("capacity"))
    target = F.floor(F.col("capacity") / 2).cast("long")
    s = s.select("*", action.alias("action"), target.alias("target"),
                 F.coalesce(morton_key(F.col("lat"), F.col("lon")), F.lit(0)).alias("zkey"))
    short = s.where(F.col("action").isin("CRITICAL_EMPTY", "ADD_BIKES")).withColumn("need", F.col("target") - F.col("bikes"))
    short = _intervals(short.where(F.col("need") > 0), "need")
    extra = s.where(F.col("action").isin("CRITICAL_FULL", "REMOVE_BIKES")).withColumn("give", F.col("bikes") - F.col("target"))
    extra = _intervals(extra.where(F.col("give") > 0), "give")
    totals = (short.groupBy("system_id").agg(F.sum("need").alias("tn"))
              .join(extra.groupBy("system_id").agg(F.sum("give").alias("tg")), "system_id")
              .select("system_id", F.least("tn", "tg").alias("limit")))
    events = (short.select("system_id", F.col("_start").alias("pos"), F.col("station_id").alias("to_id"),
                           F.lit(None).cast("string").alias("from_id"))
              .unionByName(extra.select("system_id", F.col("_start").alias("pos"), F.lit(None).cast("string").alias("to_id"),
                                        F.col("station_id").alias("from_id"))))
    events = events.join(totals, "system_id")
    w = Window.partitionBy("system_id").orderBy("pos", "to_id", "from_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    seg = events.select(
        "system_id", "pos", F.last("to_id", ignorenulls=True).over(upto).alias("to_station_id"),
        F.last("from_id", ignorenulls=True).over(upto).alias("from_station_id"),
        F.least(F.coalesce(F.lead("pos").over(w), F.col("limit")), F.col("limit")).alias("_next"))
    seg = seg.withColumn("bikes", F.col("_next") - F.col("pos")).where(
        (F.col("bikes") > 0) & F.col("to_station_id").isNotNull() & F.col("from_station_id").isNotNull())
    plan = seg.groupBy("system_id", "from_station_id", "to_station_id").agg(F.sum("bikes").cast("long").alias("bikes"))
    a = info.select(F.col("station_id").alias("from_station_id"), F.col("lat").alias("flat"), F.col("lon").alias("flon"))
    b = info.select(F.col("station_id").alias("to_station_id"), F.col("lat").alias("tlat"), F.col("lon").alias("tlon"))
    return (plan.join(a, "from_station_id").join(b, "to_station_id")
            .select("system_id", "from_station_id", "to_station_id", "bikes",
                    haversine_m(F.col("flat"), F.col("flon"), F.col("tlat"), F.col("tlon")).alias("distance_m")))
