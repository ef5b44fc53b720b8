"""Replaying the load once per extraction run, in landing order, as one Spark job.

Loading run after run carries two pieces of state: silver (every station's
latest status so far) and the fact's high-water mark (the newest stored
report).  Both follow from per-run figures: a station enters silver at its
first run, and a run's readings pass the incremental filter exactly when
they are newer than the largest report of all earlier runs.  So instead of a
driver loop of loads, the job computes per-run figures with grouped
aggregations and derives the carried state with running windows over the
(small) table of runs.

Facts of a run are its stations' latest status records (newest fetch wins)
for stations whose information was already seen by that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts
from ..operators.latest import latest_per_key
from ..session import new_work_dir
from ..sources import tables
from . import feeds
from .readings import status_record_texts
from .silver import station_information_texts


def run_order(fetches: DataFrame) -> DataFrame:
    """Every load batch with its position in landing order (first fetch id)."""
    first = fetches.groupBy("load_batch_id").agg(F.min("fetch_id").alias("first_fetch_id"),
                                                  F.min("fetched_at").alias("started_at"))
    return first.withColumn("run", F.row_number().over(Window.orderBy("first_fetch_id")))


def stations_by_run(fetches: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``run, station_id, last_reported`` of every reading that a run can store, ``run, new_stations``).

    Tasks get the table of runs, one row each.  Records never travel that way:
    they are few documents to the planner before they are unnested, so it
    would send them all through the driver.  They are read once and written
    without the fields that no figure needs.
    """
    number = F.broadcast(runs.select("load_batch_id", "run"))
    status = status_record_texts(fetches).select("load_batch_id", "station_id", *feeds.NEWEST, "last_reported_text")
    kept = latest_per_key(status.join(number, "load_batch_id").drop("load_batch_id"), ["run", "station_id"], feeds.NEWEST).select(
        "run", "station_id", casts.strict_int(F.col("last_reported_text"), "last_reported", "long").alias("last_reported"))
    info = station_information_texts(fetches).select("load_batch_id", "station_id").join(number, "load_batch_id")
    known_from = info.groupBy("station_id").agg(F.min("run").alias("known_run"))
    folder = new_work_dir(fetches.sparkSession, "stations-by-run")
    kept.join(known_from.hint("merge"), "station_id", "left").write.parquet(folder)
    written = fetches.sparkSession.read.parquet(folder)
    first_seen = written.groupBy("station_id").agg(F.min("run").alias("first_run"))
    entered = first_seen.groupBy(F.col("first_run").alias("run")).agg(F.count(F.lit(1)).alias("new_stations"))
    return written.where(F.col("known_run") <= F.col("run")).drop("known_run"), entered


def incremental_runs_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run in landing order: silver size, facts added, readings held back and the high-water mark."""
    fetches = tables.feed_fetches(spark, tables_dir)
    runs = run_order(fetches)
    eligible, entered = stations_by_run(fetches, runs)
    per_run = eligible.groupBy("run").agg(F.max("last_reported").alias("run_max"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = runs.join(per_run, "run", "left").withColumn("mark_before", F.max("run_max").over(earlier))
    judged = eligible.join(F.broadcast(marks.select("run", "mark_before")), "run").withColumn(
        "added", F.col("last_reported") > F.coalesce(F.col("mark_before"), F.lit(-(2 ** 62))))
    outcome = judged.groupBy("run").agg(F.count_if("added").alias("facts_added"),
                                        F.count_if(~F.col("added")).alias("held_back"))
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    out = (marks.join(outcome, "run", "left").join(entered, "run", "left")
           .withColumn("silver_stations", F.sum(F.coalesce(F.col("new_stations"), F.lit(0))).over(upto))
           .withColumn("high_water_after", F.max("run_max").over(upto)))
    return out.select(
        F.col("run").cast("int"), "load_batch_id", "started_at", F.col("silver_stations").cast("long"),
        F.coalesce(F.col("facts_added"), F.lit(0)).alias("facts_added"),
        F.coalesce(F.col("held_back"), F.lit(0)).alias("held_back"),
        F.timestamp_seconds(F.col("high_water_after")).alias("high_water_after"))
