"""Status readings: every station_status record of the main source, one per report.

A reading is a station's status at one ``last_reported`` second.  The same
report is often fetched several times (polling faster than stations report,
stale caches, repeated fetches); the copy from the newest fetch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import casts
from ..operators.latest import latest_per_key
from . import feeds

COUNT_FIELDS = ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
                "is_installed", "is_renting", "is_returning"]
TYPE_KEYS = ["ebikecount", "mechanical_count", "ebike"]


def status_record_texts(fetches: DataFrame, sources=(feeds.MAIN_SOURCE,)) -> DataFrame:
    """Status records with their fields as text (no casts yet)."""
    types = ",".join(f"{k}:string" for k in TYPE_KEYS)
    schema = feeds.STATION_STATUS_RECORD.replace("num_bikes_available_types:variant",
                                                 f"num_bikes_available_types:struct<{types}>")
    recs = feeds.json_records(fetches, "station_status", "stations", schema, sources)
    return recs.select(
        "fetch_id", "load_batch_id", "source_name", "fetched_at", "position", "station_id",
        F.col("last_reported").alias("last_reported_text"),
        *[F.col(f).alias(f"{f}_text") for f in COUNT_FIELDS],
        "status",
        *[F.col("num_bikes_available_types")[k].alias(f"type_{k}_text") for k in TYPE_KEYS],
    )


def typed_counts(df: DataFrame) -> DataFrame:
    """Cast the text fields of status_record_texts to integers (strict)."""
    out = df
    for f in COUNT_FIELDS:
        out = out.withColumn(f, casts.strict_int(F.col(f"{f}_text"), f))
    for k in TYPE_KEYS:
        out = out.withColumn(f"type_{k}", casts.strict_int(F.col(f"type_{k}_text"), k))
    drop = [f"{f}_text" for f in COUNT_FIELDS] + [f"type_{k}_text" for k in TYPE_KEYS]
    return out.drop(*drop)


def readings(fetches: DataFrame) -> DataFrame:
    """One row per (station_id, last_reported) from the newest fetch holding it.

    Columns: station_id, last_reported (epoch seconds), lineage of the kept
    record (fetch_id, load_batch_id, fetched_at, position), the counts and
    flags as integers, status text and the bike-type counts ``type_<key>``.
    """
    texts = status_record_texts(fetches).withColumn(
        "last_reported", casts.strict_int(F.col("last_reported_text"), "last_reported", "long"))
    kept = latest_per_key(texts.drop("last_reported_text", "source_name"),
                          ["station_id", "last_reported"], feeds.NEWEST)
    return typed_counts(kept)
