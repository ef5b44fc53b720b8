"""Episodes in a station's reading sequence: outages, empty streaks and bike flows.

Readings of a station are ordered by report time.  Neighbouring readings are
paired with :mod:`dockline.operators.sequence`, which splits every station's
sequence by day, so a station with a large share of all readings is spread
over many tasks.  Runs ("islands") are then identified by the report time of
their first reading and aggregated with grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators.latest import latest_per_key
from ..operators.sequence import carry_forward, neighbour_values
from ..sources import tables
from .readings import readings

DAY = "_day"
ORDER = ["last_reported"]


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.floor(F.col("last_reported") / 86400))


def runs(df: DataFrame, member) -> DataFrame:
    """Member readings with ``run_start``: the report time of their run's first reading.

    Adds ``next_last_reported`` (the following reading's time, NULL for the last).
    """
    base = _dated(df).withColumn("_m", F.coalesce(member, F.lit(False)))
    prev = neighbour_values(base, ["station_id"], ORDER, ["_m"], DAY, "previous", "_p")
    nxt = neighbour_values(prev, ["station_id"], ORDER, ["last_reported"], DAY, "next", "next_")
    starts = nxt.withColumn("_start", F.when(F.col("_m") & ~F.coalesce(F.col("_p_m"), F.lit(False)),
                                             F.col("last_reported")))
    marked = carry_forward(starts, ["station_id"], ORDER, "_start", DAY, "run_start")
    return marked.where(F.col("_m"))


def station_outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a station was not renting, as intervals of readings."""
    r = readings(tables.feed_fetches(spark, tables_dir))
    members = runs(r, F.col("is_renting") == 0)
    agg = members.groupBy("station_id", "run_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by(F.col("next_last_reported"), F.col("last_reported")).alias("_end"))
    return agg.select("station_id", F.timestamp_seconds(F.col("run_start")).alias("outage_start"),
                      F.timestamp_seconds(F.col("_end")).alias("outage_end"), "readings")


def longest_empty_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive empty readings of each station."""
    r = readings(tables.feed_fetches(spark, tables_dir))
    members = runs(r, F.col("num_bikes_available") == 0)
    streaks = members.groupBy("station_id", "run_start").agg(
        F.count(F.lit(1)).alias("streak_readings"),
        (F.max("last_reported") - F.min("last_reported")).alias("streak_seconds"))
    best = latest_per_key(streaks.withColumn("_neg_start", -F.col("run_start")), ["station_id"],
                          ["streak_readings", "_neg_start"])
    return best.select("station_id", "streak_readings", F.timestamp_seconds(F.col("run_start")).alias("streak_start"),
                       F.col("streak_seconds").cast("long"))


def bike_flow_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily arrivals and departures per station from consecutive readings."""
    r = readings(tables.feed_fetches(spark, tables_dir)).where(F.col("num_bikes_available").isNotNull())
    prev = neighbour_values(_dated(r), ["station_id"], ORDER, ["num_bikes_available"], DAY, "previous", "prev_")
    deltas = prev.where("prev_exists").select(
        "station_id", calendar.local_date(F.timestamp_seconds(F.col("last_reported"))).alias("day"),
        (F.col("num_bikes_available") - F.col("prev_num_bikes_available")).cast("long").alias("delta"))
    return deltas.groupBy("station_id", "day").agg(
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(0)).alias("arrivals"),
        F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(0)).alias("departures"),
        F.count(F.lit(1)).alias("changes"))
