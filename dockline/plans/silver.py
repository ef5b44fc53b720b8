"""Silver: typed current state per business key, loaded from the landing log.

Each loader keeps, per key, the record of the newest fetch of the main
source (ties: larger fetch id, later array position), casts only the kept
records, and upserts them into the existing silver table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import casts
from ..functions.json import vget, vtext
from ..operators.keys import assign_keys, max_key
from ..operators.latest import latest_per_key
from ..operators.upsert import upsert
from ..session import new_work_dir
from ..sources import tables
from ..sources.store import TableStore
from . import feeds
from .readings import COUNT_FIELDS

RUN_TS = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)

STATION_INFORMATION_COLUMNS = ["station_id", "name", "physical_configuration", "lat", "lon", "address", "capacity",
                               "is_charging_station", "rental_methods", "groups", "obcn", "short_name",
                               "nearby_distance", "ride_code_support", "rental_uris"]
STATION_STATUS_COLUMNS = ["station_id", "num_bikes_available", "num_bikes_disabled", "status", "traffic",
                          "num_bikes_available_types", "num_docks_available", "num_docks_disabled",
                          "last_reported", "is_installed", "is_renting", "is_returning"]
SYSTEM_TEXT = ["system_id", "timezone", "build_version", "build_label", "build_hash", "build_number",
               "mobile_head_version", "mobile_minimum_supported_version"]
SYSTEM_INFORMATION_COLUMNS = SYSTEM_TEXT + ["vehicle_count", "station_count", "language", "name"]
PLAN_COLUMNS = ["plan_id", "name", "currency", "price", "description", "is_taxable"]
REGION_LOG_COLUMNS = ["region_log_id", "last_updated", "ttl", "data"]


# ------------------------------------------------------------------ sources
def station_information_texts(fetches: DataFrame) -> DataFrame:
    """Every main-source station information record with its fields as text."""
    recs = feeds.json_records(fetches, "station_information", "stations", feeds.STATION_INFORMATION_RECORD)
    empty = F.array().cast("array<string>")
    return recs.select(
        "fetch_id", "load_batch_id", "fetched_at", "position", "station_id",
        *[F.col(f) for f in ["name", "physical_configuration", "lat", "lon", "address", "capacity",
                             "is_charging_station", "obcn", "short_name", "nearby_distance", "_ride_code_support"]],
        F.coalesce("rental_methods", empty).alias("rental_methods"), F.coalesce("groups", empty).alias("groups"),
        F.to_json("rental_uris").alias("rental_uris"))


def type_station_information(texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast station information texts to the silver types (strict)."""
    return texts.select(
        *keep, "station_id", "name", "physical_configuration",
        casts.strict_decimal(F.col("lat"), "lat", 10, 8).alias("lat"),
        casts.strict_decimal(F.col("lon"), "lon", 11, 8).alias("lon"),
        "address",
        casts.strict_int(F.col("capacity"), "capacity").alias("capacity"),
        casts.strict_bool(F.col("is_charging_station"), "is_charging_station").alias("is_charging_station"),
        "rental_methods", "groups", "obcn", "short_name",
        casts.strict_decimal(F.col("nearby_distance"), "nearby_distance", 10, 4).alias("nearby_distance"),
        casts.strict_bool(F.col("_ride_code_support"), "_ride_code_support").alias("ride_code_support"),
        "rental_uris")


def station_information_kept(fetches: DataFrame, before=None) -> DataFrame:
    """Newest main-source record per station_id, typed (before the upsert)."""
    texts = station_information_texts(fetches)
    if before is not None:
        texts = texts.where(F.col("fetched_at") < F.lit(before))
    return type_station_information(latest_per_key(texts, ["station_id"], feeds.NEWEST))


def station_status_kept(fetches: DataFrame) -> DataFrame:
    """Newest main-source status record per station_id (by fetch, not report time)."""
    recs = feeds.json_records(fetches, "station_status", "stations", feeds.STATION_STATUS_RECORD)
    texts = recs.select(
        "fetch_id", "fetched_at", "position", "station_id", *COUNT_FIELDS, "last_reported", "status",
        F.to_json("traffic").alias("traffic"), F.to_json("num_bikes_available_types").alias("num_bikes_available_types"))
    return type_station_status(latest_per_key(texts, ["station_id"], feeds.NEWEST))


def type_station_status(kept: DataFrame) -> DataFrame:
    """Cast station status texts to the silver types (strict)."""
    ints = {f: casts.strict_int(F.col(f), f).alias(f) for f in COUNT_FIELDS}
    return kept.select(
        "station_id", ints["num_bikes_available"], ints["num_bikes_disabled"], "status", "traffic",
        "num_bikes_available_types", ints["num_docks_available"], ints["num_docks_disabled"],
        casts.strict_int(F.col("last_reported"), "last_reported", "long").alias("last_reported"),
        ints["is_installed"], ints["is_renting"], ints["is_returning"])


def system_information_kept(fetches: DataFrame) -> DataFrame:
    """Newest main-source system_information document per system_id."""
    names = [*SYSTEM_TEXT, "language", "name", "station_count", "_station_count"]
    fields = ",".join([*(f"{n}:string" for n in names), "vehicle_count:variant", "_vehicle_count:variant"])
    texts = feeds.json_data(fetches, "system_information", f"struct<{fields}>").select(
        "fetch_id", "fetched_at", *SYSTEM_TEXT, F.to_json(F.coalesce("vehicle_count", "_vehicle_count")).alias("vehicle_count"),
        F.coalesce("station_count", "_station_count").alias("station_count"), "language", "name")
    return type_system_information(latest_per_key(texts, ["system_id"], ["fetched_at", "fetch_id"]))


def type_system_information(kept: DataFrame) -> DataFrame:
    """Cast system information texts to the silver types (strict)."""
    return kept.select(*SYSTEM_TEXT, "vehicle_count",
                       casts.strict_int(F.col("station_count"), "station_count").alias("station_count"),
                       "language", "name")


def pricing_plans_kept(fetches: DataFrame) -> DataFrame:
    """Newest main-source plan record per plan_id."""
    recs = feeds.json_records(fetches, "system_pricing_plans", "plans", feeds.PLAN_RECORD)
    texts = recs.select("fetch_id", "fetched_at", "position", *PLAN_COLUMNS)
    return type_pricing_plans(latest_per_key(texts, ["plan_id"], feeds.NEWEST))


def type_pricing_plans(kept: DataFrame) -> DataFrame:
    """Cast pricing plan texts to the silver types (strict)."""
    return kept.select("plan_id", "name", "currency",
                       casts.strict_decimal(F.col("price"), "price", 10, 2).alias("price"),
                       "description", casts.taxable_flag(F.col("is_taxable")).alias("is_taxable"))


def system_regions_newest(fetches: DataFrame) -> DataFrame:
    """(last_updated, ttl, data) of the single newest main-source regions document."""
    docs = feeds.parsed(fetches, [feeds.MAIN_SOURCE], ["system_regions"])
    newest = docs.orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc()).limit(1)
    doc = F.col("doc")
    return newest.select(
        casts.strict_int(vtext(doc, "$.last_updated"), "last_updated", "long").alias("last_updated"),
        casts.strict_int(vtext(doc, "$.ttl"), "ttl").alias("ttl"),
        F.to_json(vget(doc, "$.data")).alias("data"))


def append_region_log(log: DataFrame | None, newest: DataFrame) -> DataFrame:
    """The region log after appending ``newest`` unless an equal row is stored."""
    keys = ["last_updated", "ttl", "data"]
    fresh = newest
    if log is not None:
        fresh = newest.join(log.select(*keys), [newest[k].eqNullSafe(log[k]) for k in keys], "left_anti")
    keyed = assign_keys(fresh, "region_log_id", keys, max_key(log, "region_log_id"))
    keyed = keyed.select(*REGION_LOG_COLUMNS)
    return keyed if log is None else log.select(*REGION_LOG_COLUMNS).unionByName(keyed)


# ------------------------------------------------------------------ loading
SILVER_TABLES = ["station_information", "station_status", "system_information", "pricing_plans", "system_regions"]
SILVER_KEYS = {"station_information": ["station_id"], "station_status": ["station_id"],
               "system_information": ["system_id"], "pricing_plans": ["plan_id"]}


def build_silver(fetches: DataFrame, store: TableStore | None, run_ts=RUN_TS) -> dict[str, DataFrame]:
    """The five silver tables after loading ``fetches`` on top of the store's current state."""
    kept = {
        "station_information": station_information_kept(fetches),
        "station_status": station_status_kept(fetches),
        "system_information": system_information_kept(fetches),
        "pricing_plans": pricing_plans_kept(fetches),
    }
    out = {}
    for name, source in kept.items():
        existing = store.read(name) if store is not None else None
        out[name] = upsert(existing, source, SILVER_KEYS[name], run_ts)
    regions = store.read("system_regions") if store is not None else None
    out["system_regions"] = append_region_log(regions, system_regions_newest(fetches))
    return out


def load_silver_into(store: TableStore, fetches: DataFrame, run_ts=RUN_TS) -> dict[str, int]:
    """Build and publish all five silver tables together; a failed cast publishes nothing."""
    return store.publish(build_silver(fetches, store, run_ts))


# ------------------------------------------------------------------ jobs
def _single_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, f"silver-{name}"))
    fetches = tables.feed_fetches(spark, tables_dir)
    built = build_silver(fetches, None)[name]
    store.publish({name: built})
    return store.read(name).select(*columns)


def silver_station_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed station information per station, upserted into the silver table."""
    return _single_table(spark, tables_dir, "station_information", STATION_INFORMATION_COLUMNS)


def silver_station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per station from the newest fetch, upserted into the silver table."""
    return _single_table(spark, tables_dir, "station_status", STATION_STATUS_COLUMNS)


def silver_system_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current information per system with the feed's count spellings resolved."""
    return _single_table(spark, tables_dir, "system_information", SYSTEM_INFORMATION_COLUMNS)


def silver_pricing_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pricing plans per plan id."""
    return _single_table(spark, tables_dir, "pricing_plans", PLAN_COLUMNS)


def silver_system_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region log after recording the newest regions document."""
    return _single_table(spark, tables_dir, "system_regions", REGION_LOG_COLUMNS)


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and publish all five silver tables in one job; returns row counts per table."""
    store = TableStore(spark, new_work_dir(spark, "silver"))
    counts = load_silver_into(store, tables.feed_fetches(spark, tables_dir))
    return spark.createDataFrame([(t, counts[t]) for t in SILVER_TABLES], "table_name string, row_count bigint")


def upsert_station_information_two_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station information after a first load of early fetches and a second load of all."""
    r1 = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    r2 = RUN_TS
    store = TableStore(spark, new_work_dir(spark, "silver-two-runs"))
    fetches = tables.feed_fetches(spark, tables_dir)
    first = upsert(None, station_information_kept(fetches, before=r1), ["station_id"], r1)
    store.publish({"station_information": first})
    second = upsert(store.read("station_information"), station_information_kept(fetches), ["station_id"], r2)
    store.publish({"station_information": second})
    return store.read("station_information").select(
        "station_id", "name", "capacity", "address", "physical_configuration", "created_at", "updated_at")
