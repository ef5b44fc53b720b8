"""Streaming jobs.

Sources are the landing tables read with ``readStream``; every job runs with ``trigger(availableNow=True)`` against a
checkpoint under the session's checkpoint folder and returns the table its
sink wrote.  Redelivered copies are dropped by ``msg_id`` without a watermark,
since files may arrive late and in any order.  Event-time results that must count arbitrarily late messages are kept
as mergeable partial aggregates per micro-batch and rolled up on read, so
no streaming state grows with the number of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar, measures
from ..operators.sequence import neighbour_values
from ..plans import messages as msgs
from ..plans.silver import station_information_kept
from ..session import new_work_dir
from ..sources import tables
from ..sources.bronze import BRONZE, BRONZE_COLUMNS, append_bronze
from ..sources.store import TableStore
from .sinks import batch_append, newest_upsert, read_batches, run_available

MESSAGE_SCHEMA = "msg_id bigint, system_id string, station_id string, received_at timestamp, payload string"
FETCH_SCHEMA = ("fetch_id bigint, load_batch_id string, source_name string, feed_name string, api_url string, "
                "fetched_at timestamp, body string")
FILES_PER_BATCH = 200


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """A landing table, one file or a folder of them, read as a stream; as a pattern the path may be either."""
    path = tables.table_path(tables_dir, name).removesuffix(".parquet") + "[.]parquet"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, tables.STATION_MESSAGES, MESSAGE_SCHEMA)


def deduplicated(stream: DataFrame) -> DataFrame:
    """One row per msg_id, in whatever order files are read; every id seen stays in the stream's state."""
    return stream.dropDuplicates(["msg_id"])


class Run:
    """Folders of one streaming run: a checkpoint and an output table."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or new_work_dir(spark, f"stream-{name}")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.output = f"{self.root}/output"


def _append_stream(df: DataFrame, run: Run) -> None:
    run_available(df.writeStream.foreachBatch(batch_append(run.output)).option("checkpointLocation", run.checkpoint))


# ------------------------------------------------------------------ jobs
def stream_dedup_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Live messages with redelivered copies dropped, written once per message."""
    run = Run(spark, "dedup", root)
    _append_stream(deduplicated(message_stream(spark, tables_dir)), run)
    return read_batches(spark, run.output, MESSAGE_SCHEMA)


LATEST_COLUMNS = ["station_id", "msg_id", "system_id", "last_reported", "num_bikes_available",
                  "num_docks_available", "status"]


def stream_latest_station_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest status of every station by report time, kept in streaming state across restarts."""
    run = Run(spark, "latest", root)
    m = msgs.parsed_messages(message_stream(spark, tables_dir)).where(
        F.col("is_object") & F.col("last_reported").isNotNull())
    row = F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "station_id"])
    state = (m.groupBy("station_id")
             .agg(F.max_by(row, F.struct("last_reported", "msg_id")).alias("_s"))
             .select("station_id", "_s.*"))
    store = TableStore(spark, run.output)
    run_available(state.writeStream.outputMode("update")
                  .foreachBatch(newest_upsert(store, "latest", ["station_id"], ["last_reported", "msg_id"]))
                  .option("checkpointLocation", run.checkpoint))
    return store.read("latest").select(*LATEST_COLUMNS)


SILVER_STREAM_COLUMNS = ["station_id", "num_bikes_available", "num_bikes_disabled", "num_docks_available",
                         "num_docks_disabled", "last_reported", "status", "is_installed", "is_renting",
                         "is_returning", "num_bikes_available_types", "updated_at"]


def stream_silver_status_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver station status maintained from the stream: the newest arrival per station wins."""
    run = Run(spark, "silver-status", root)
    m = msgs.parsed_messages(message_stream(spark, tables_dir)).where(F.col("is_object"))
    m = m.withColumn("updated_at", F.col("received_at"))
    row = F.struct(*[F.col(c) for c in SILVER_STREAM_COLUMNS if c != "station_id"], F.col("msg_id"))
    state = (m.groupBy("station_id")
             .agg(F.max_by(row, F.struct("received_at", "msg_id")).alias("_s"))
             .select("station_id", "_s.*"))
    store = TableStore(spark, run.output)
    run_available(state.writeStream.outputMode("update")
                  .foreachBatch(newest_upsert(store, "station_status", ["station_id"], ["updated_at", "msg_id"]))
                  .option("checkpointLocation", run.checkpoint))
    return store.read("station_status").select(*SILVER_STREAM_COLUMNS)


WINDOW_SECONDS = 15 * 60
WINDOW_PARTIAL_SCHEMA = "station_id string, window_start timestamp, n bigint, s bigint, lo int, hi int"


def stream_availability_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Availability per station in 15-minute event-time windows, late messages included."""
    run = Run(spark, "windows", root)
    m = msgs.parsed_messages(deduplicated(message_stream(spark, tables_dir)))
    m = m.where(F.col("is_object") & F.col("last_reported").isNotNull() & F.col("num_bikes_available").isNotNull())
    start = F.timestamp_seconds(F.floor(F.col("last_reported") / WINDOW_SECONDS) * WINDOW_SECONDS)

    def partials(batch: DataFrame, batch_id: int) -> None:
        agg = (batch.withColumn("window_start", start).groupBy("station_id", "window_start")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("num_bikes_available").cast("long").alias("s"),
                    F.min("num_bikes_available").alias("lo"), F.max("num_bikes_available").alias("hi")))
        batch_append(run.output)(agg, batch_id)

    run_available(m.writeStream.foreachBatch(partials).option("checkpointLocation", run.checkpoint))
    p = read_batches(spark, run.output, WINDOW_PARTIAL_SCHEMA)
    return (p.groupBy("station_id", "window_start")
            .agg(F.sum("n").alias("readings"), (F.sum("s") / F.sum("n")).alias("avg_bikes"),
                 F.min("lo").alias("min_bikes"), F.max("hi").alias("max_bikes"))
            .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))
            .select("station_id", "window_start", "window_end", "readings", "avg_bikes", "min_bikes", "max_bikes"))


ALERT_LOG_SCHEMA = "station_id string, msg_id bigint, last_reported bigint, state string"


def stream_rebalancing_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Alerts when a station becomes empty or full, in event-time order whatever the arrival order.

    The stream lands each message's availability state; alerts compare every
    message with the previous one of its station by report time, so a late
    message takes its place in the sequence instead of the arrival order.
    """
    run = Run(spark, "alerts", root)
    m = msgs.parsed_messages(deduplicated(message_stream(spark, tables_dir)))
    m = m.where(F.col("is_object") & F.col("last_reported").isNotNull() & F.col("num_bikes_available").isNotNull())
    states = m.select("station_id", "msg_id", "last_reported",
                      measures.availability_state(F.col("num_bikes_available"), F.col("num_docks_available")).alias("state"))
    _append_stream(states, run)
    log = read_batches(spark, run.output, ALERT_LOG_SCHEMA).withColumn("_day", F.floor(F.col("last_reported") / 86400))
    prev = neighbour_values(log, ["station_id"], ["last_reported", "msg_id"], ["state"], "_day", "previous", "prev_")
    alerts = prev.where(F.col("state").isin("EMPTY", "FULL") & ~F.col("state").eqNullSafe(F.col("prev_state")))
    return alerts.select("station_id", "msg_id", F.timestamp_seconds(F.col("last_reported")).alias("alert_time"),
                         F.col("state").alias("alert"))


LATE_SECONDS = 7200
LATE_SCHEMA = "msg_id bigint, station_id string, received_at timestamp, lateness_seconds bigint"


def stream_late_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine of messages that arrive more than two hours after their report time."""
    run = Run(spark, "late", root)
    m = msgs.parsed_messages(deduplicated(message_stream(spark, tables_dir)))
    late_us = F.unix_micros(F.col("received_at")) - F.col("last_reported") * 1_000_000
    lateness = (F.when(late_us >= 0, F.floor(late_us / 1_000_000)).otherwise(F.ceil(late_us / 1_000_000))).cast("long")
    out = (m.where(F.col("is_object") & F.col("last_reported").isNotNull())
           .select("msg_id", "station_id", "received_at", lateness.alias("lateness_seconds"))
           .where(F.col("lateness_seconds") > LATE_SECONDS))
    _append_stream(out, run)
    return read_batches(spark, run.output, LATE_SCHEMA)


INVALID_SCHEMA = "msg_id bigint, station_id string, reason string"


def invalid_reason(m: DataFrame) -> F.Column:
    bikes_text = F.col("bikes_text")
    return (F.when(~F.col("is_object"), "invalid_json")
            .when(~F.col("payload_station_id").eqNullSafe(F.col("station_id")), "station_mismatch")
            .when(F.col("last_reported").isNull(), "no_report_time")
            .when(bikes_text.isNull() | ~bikes_text.rlike(r"^\s*[+-]?[0-9]+\s*$"), "bad_bike_count"))


def stream_invalid_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine of live messages whose payload cannot be used, with the first reason."""
    run = Run(spark, "invalid", root)
    m = msgs.parsed_messages(deduplicated(message_stream(spark, tables_dir)))
    out = m.select("msg_id", "station_id", invalid_reason(m).alias("reason")).where(F.col("reason").isNotNull())
    _append_stream(out, run)
    return read_batches(spark, run.output, INVALID_SCHEMA)


MINUTE_PARTIAL_SCHEMA = "system_id string, minute timestamp, station_id string, n bigint"


def stream_system_minute_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Arrivals per system and minute: messages and distinct stations."""
    run = Run(spark, "minutes", root)
    m = deduplicated(message_stream(spark, tables_dir))

    def partials(batch: DataFrame, batch_id: int) -> None:
        agg = (batch.withColumn("minute", calendar.floor_to(F.col("received_at"), 60))
               .groupBy("system_id", "minute", "station_id").agg(F.count(F.lit(1)).alias("n")))
        batch_append(run.output)(agg, batch_id)

    run_available(m.writeStream.foreachBatch(partials).option("checkpointLocation", run.checkpoint))
    p = read_batches(spark, run.output, MINUTE_PARTIAL_SCHEMA)
    per_station = p.groupBy("system_id", "minute", "station_id").agg(F.sum("n").alias("n"))
    return per_station.groupBy("system_id", "minute").agg(F.sum("n").alias("messages"),
                                                          F.count(F.lit(1)).alias("stations"))


ENRICHED_SCHEMA = "msg_id bigint, station_id string, last_reported bigint, capacity int, availability_rate decimal(5,4), rebalance_action string"


def stream_enriched_readings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Live messages joined to station capacity, with availability rate and rebalancing action.

    Capacities are stored before the stream starts, so that micro-batches do
    not parse the station documents again.
    """
    run = Run(spark, "enriched", root)
    store = TableStore(spark, new_work_dir(spark, "capacities"))
    store.publish({"capacities": station_information_kept(tables.feed_fetches(spark, tables_dir)).select("station_id", "capacity")})
    capacity = store.read("capacities")
    m = msgs.parsed_messages(deduplicated(message_stream(spark, tables_dir)))
    m = m.where(F.col("is_object") & F.col("last_reported").isNotNull())
    b, d, c = F.col("num_bikes_available"), F.col("num_docks_available"), F.col("capacity")
    out = m.join(capacity, "station_id", "inner").select(
        "msg_id", "station_id", "last_reported", "capacity",
        measures.availability_rate(b, c).alias("availability_rate"),
        measures.rebalance_action(b, d, c).alias("rebalance_action"))
    _append_stream(out, run)
    return read_batches(spark, run.output, ENRICHED_SCHEMA)


def stream_bronze_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fetched documents landed into bronze continuously; replays add nothing."""
    run = Run(spark, "bronze", root)
    store = TableStore(spark, run.output)
    fetches = table_stream(spark, tables_dir, tables.FEED_FETCHES, FETCH_SCHEMA)

    def land(batch: DataFrame, batch_id: int) -> None:
        append_bronze(store, batch)

    run_available(fetches.writeStream.foreachBatch(land).option("checkpointLocation", run.checkpoint))
    return store.read_appended(BRONZE).select(*BRONZE_COLUMNS)
