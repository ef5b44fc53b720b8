"""Live station messages: parsing and approximate summaries.

A message is one station status update from the live poller.  Redelivered
messages are exact copies sharing a ``msg_id``.  The approximate jobs use
Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which aggregate
partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar, casts
from ..functions.json import integer_text, vtext, with_document
from ..sources import tables

MESSAGE_COLUMNS = ["msg_id", "system_id", "station_id", "received_at", "payload"]
STATUS_INTS = ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
               "is_installed", "is_renting", "is_returning"]


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages with their payload fields.

    ``is_object`` tells whether the payload is one JSON object; ``payload_station_id``
    and ``bikes_text`` are the raw texts of those fields; ``last_reported`` is
    NULL unless it is an integer; counts and flags are integers or NULL (blank,
    null, absent or not an integer); ``num_bikes_available_types`` is JSON text.
    Payloads are small, so one variant parse per message (behind a generator,
    so filters on the fields do not repeat it) is cheaper than a schema read.
    """
    parsed = with_document(messages, "payload", "_doc", root="_root")
    p = F.col("_doc")
    obj = F.coalesce(F.col("_root") == "object", F.lit(False))
    return parsed.select(
        *messages.columns, obj.alias("is_object"),
        F.when(obj, vtext(p, "$.station_id")).alias("payload_station_id"),
        F.when(obj, integer_text(p, "$.num_bikes_available")).alias("bikes_text"),
        F.when(obj, casts.lenient_int(integer_text(p, "$.last_reported"), "long")).alias("last_reported"),
        *[F.when(obj, casts.lenient_int(integer_text(p, f"$.{f}"))).alias(f) for f in STATUS_INTS],
        F.when(obj, vtext(p, "$.status")).alias("status"),
        F.when(obj, F.to_json(F.try_variant_get(p, "$.num_bikes_available_types", "variant")))
        .alias("num_bikes_available_types"))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object with an integer last_reported."""
    return parsed_messages(messages).where(F.col("is_object") & F.col("last_reported").isNotNull())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id.

    Copies of a message are identical, so callers first project the columns
    they need and parse payloads, and only the narrow rows cross the shuffle.
    """
    return messages.dropDuplicates(["msg_id"])


def approx_distinct_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per system and UTC day (1% relative error)."""
    m = tables.station_messages(spark, tables_dir)
    return (m.select("system_id", "station_id", calendar.local_date(F.col("received_at")).alias("day"))
            .groupBy("system_id", "day")
            .agg(F.approx_count_distinct("station_id", 0.01).cast("double").alias("distinct_stations")))


def approx_bike_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of available bikes per station."""
    m = valid_messages(tables.station_messages(spark, tables_dir))
    m = distinct_messages(m.where(F.col("num_bikes_available").isNotNull()).select("msg_id", "station_id",
                                                                                  "num_bikes_available"))
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], 10000)
    return (m.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("station_id", "readings", F.col("_q")[0].cast("int").alias("p50_bikes"),
                    F.col("_q")[1].cast("int").alias("p90_bikes")))


def heavy_hitter_stations(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The stations sending the most distinct messages.

    Counting per station is a grouped aggregation with map-side partial
    counts, so the exact top list costs no more than a sketch would.
    """
    m = tables.station_messages(spark, tables_dir).select("msg_id", "station_id")
    counts = distinct_messages(m).groupBy("station_id").agg(F.count(F.lit(1)).cast("double").alias("messages"))
    return counts.orderBy(F.col("messages").desc(), F.col("station_id")).limit(top)


def bernoulli_pick(key: Column, fraction: float, seed: int) -> Column:
    """Deterministic independent draw with probability ``fraction`` per key."""
    u = (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sample_messages_by_system(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of distinct messages in every system.

    Each msg_id is kept independently with probability ``fraction`` from a
    seeded hash, so every system gets its own 1% stratum, all copies of a
    message decide alike, and only the sample is deduplicated.
    """
    m = tables.station_messages(spark, tables_dir)
    return distinct_messages(m.where(bernoulli_pick(F.col("msg_id"), fraction, seed))).select(*MESSAGE_COLUMNS)
