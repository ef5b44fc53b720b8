"""Forecasts trained on the recorded status history.

Both models are trained with Spark ML on features built by Spark from the
readings, with a time-ordered split: the latest part of the history is held
out for evaluation, and the evaluation figures are returned with the
forecasts so that a caller can compare them with naive baselines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..operators.sequence import neighbour_values
from ..session import new_work_dir
from ..sources import tables
from .availability import readings_with_capacity

DAY = "_day"
HOLDOUT_SHARE = 0.2


def reading_features(fetches: DataFrame) -> DataFrame:
    """Readings with model features and the next reading's emptiness as label."""
    r = readings_with_capacity(fetches).where(F.col("num_bikes_available").isNotNull() & (F.col("capacity") > 0))
    r = r.withColumn(DAY, F.floor(F.col("last_reported") / 86400))
    both = neighbour_values(r, ["station_id"], ["last_reported"], ["num_bikes_available", "last_reported"], DAY,
                            "previous", "prev_")
    both = neighbour_values(both, ["station_id"], ["last_reported"], ["num_bikes_available", "last_reported"], DAY,
                            "next", "next_")
    ts = F.timestamp_seconds(F.col("last_reported"))
    hour = calendar.local_hour(ts)
    c = F.col("capacity").cast("double")
    return both.select(
        "station_id", "last_reported", "num_bikes_available", "capacity",
        (F.col("num_bikes_available") / c).alias("rate"),
        (F.col("num_bikes_available") == 0).cast("double").alias("empty_now"),
        F.coalesce((F.col("num_bikes_available") - F.col("prev_num_bikes_available")) / c, F.lit(0.0)).alias("change"),
        F.sin(hour * (2 * 3.141592653589793 / 24)).alias("hour_sin"),
        F.cos(hour * (2 * 3.141592653589793 / 24)).alias("hour_cos"),
        calendar.iso_day_of_week(ts).isin(6, 7).cast("double").alias("weekend"),
        F.log1p(F.coalesce(F.col("next_last_reported") - F.col("last_reported"), F.lit(0)).cast("double") / 3600).alias("gap_h"),
        F.col("next_exists"),
        (F.col("next_num_bikes_available") == 0).cast("double").alias("label"))


FEATURES = ["rate", "empty_now", "change", "hour_sin", "hour_cos", "weekend"]


def time_split(df: DataFrame, share: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame, int]:
    """Training rows before and held-out rows from the ``1 - share`` quantile of report time."""
    cut = df.approxQuantile("last_reported", [1 - share], 0.001)[0]
    return df.where(F.col("last_reported") < cut), df.where(F.col("last_reported") >= cut), int(cut)


def forecast_station_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, the probability that its next reading shows no bikes.

    A logistic regression on the current share of bikes, emptiness, recent
    change and time of day is trained on readings whose next reading is
    known, before the hold-out cut; held-out accuracy and the accuracy of
    the persistence baseline ("the next reading is empty when this one is")
    are returned on every row.  The features are written once, so that the
    model runs on plain columns and no document is read again for it.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    folder = new_work_dir(spark, "reading-features")
    reading_features(tables.feed_fetches(spark, tables_dir)).write.parquet(folder)
    feats = spark.read.parquet(folder)
    labelled = feats.where(F.col("next_exists"))
    train, held, _ = time_split(labelled)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(held)
    quality = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("holdout_accuracy"),
                         F.avg((F.col("empty_now") == F.col("label")).cast("double")).alias("baseline_accuracy"),
                         F.count(F.lit(1)).alias("holdout_rows")).first()
    latest = feats.where(~F.col("next_exists"))
    out = model.transform(latest).select(
        "station_id", "last_reported", "num_bikes_available",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("p_empty"),
        (F.col("prediction") == 1.0).alias("predicted_empty"))
    return out.select("*", F.lit(quality["holdout_accuracy"]).alias("holdout_accuracy"),
                      F.lit(quality["baseline_accuracy"]).alias("baseline_accuracy"))


#: Readings of one hour of day that weigh as much as the station's overall level.
SHRINK = 5.0


def hourly_changes(fetches: DataFrame) -> DataFrame:
    """Per reading with one before it: bikes, hour of day, bikes before, hours between, and the change per hour."""
    r = readings_with_capacity(fetches).where(F.col("num_bikes_available").isNotNull())
    r = r.withColumn(DAY, F.floor(F.col("last_reported") / 86400))
    prev = neighbour_values(r, ["station_id"], ["last_reported"], ["num_bikes_available", "last_reported"], DAY,
                            "previous", "prev_")
    hours = F.greatest((F.col("last_reported") - F.col("prev_last_reported")) / 3600.0, F.lit(1.0))
    return prev.where("prev_exists").select(
        "station_id", "last_reported", F.col("num_bikes_available").alias("bikes"),
        calendar.local_hour(F.timestamp_seconds(F.col("last_reported"))).alias("hod"),
        F.col("prev_num_bikes_available").alias("before"), hours.alias("hours"),
        ((F.col("num_bikes_available") - F.col("prev_num_bikes_available")) / hours).alias("change"))


def usual_levels(changes: DataFrame) -> DataFrame:
    """Per station and hour of day the usual number of bikes, shrunk toward the station's overall mean; every hour has a row."""
    per_hour = changes.groupBy("station_id", "hod").agg(F.count(F.lit(1)).alias("n"), F.sum("bikes").alias("s"))
    station = per_hour.groupBy("station_id").agg((F.sum("s") / F.sum("n")).alias("mean"))
    hours = station.withColumn("hod", F.explode(F.sequence(F.lit(0), F.lit(23))))
    n, s = F.coalesce("n", F.lit(0)), F.coalesce("s", F.lit(0))
    return hours.join(per_hour, ["station_id", "hod"], "left").select(
        "station_id", "hod", ((s + SHRINK * F.col("mean")) / (n + SHRINK)).alias("level"))


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 24) -> DataFrame:
    """Each station's expected change in available bikes for each of the next ``horizon`` hours.

    Stations return to their usual level for the hour of day: a station with
    more bikes than usual loses some, one with fewer gains.  The forecast
    moves evenly from the last reading to that level within the horizon.  The
    levels are first fitted before the hold-out cut; the mean absolute error
    of the hourly change there, and that of expecting no change, are returned
    on every row.
    """
    changes = hourly_changes(tables.feed_fetches(spark, tables_dir))
    train, held, _ = time_split(changes)
    expected = (F.coalesce("level", "before") - F.col("before")) / F.col("hours")
    pred = held.join(usual_levels(train), ["station_id", "hod"], "left").select("change", expected.alias("p"))
    q = pred.agg(F.avg(F.abs(F.col("change") - F.col("p"))).alias("mae"), F.avg(F.abs("change")).alias("base")).first()
    last = changes.groupBy("station_id").agg(F.max(F.struct("last_reported", "bikes")).alias("last"))
    steps = last.select("station_id", F.col("last.last_reported").alias("t"), F.col("last.bikes").alias("now"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    hour_index = F.floor(F.col("t") / 3600) + F.col("horizon")
    steps = steps.select("station_id", "now", "horizon", F.timestamp_seconds(hour_index * 3600).alias("forecast_hour"),
                         F.pmod(hour_index, F.lit(24)).cast("int").alias("hod"))
    share = F.col("horizon") / horizon
    bikes = steps.join(usual_levels(changes), ["station_id", "hod"]).withColumn(
        "bikes", F.col("now") * (1 - share) + F.col("level") * share)
    before = F.coalesce(F.lag("bikes").over(Window.partitionBy("station_id").orderBy("horizon")), "now")
    return bikes.select("station_id", "forecast_hour", F.col("horizon").cast("int"),
                        (F.col("bikes") - before).alias("predicted_change"),
                        F.lit(q["mae"]).cast("double").alias("holdout_mae"),
                        F.lit(q["base"]).cast("double").alias("baseline_mae"))
