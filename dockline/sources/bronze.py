"""The bronze landing log: every fetched document with its lineage, never deduplicated.

Bodies that are not one valid JSON value are set aside in a quarantine table
instead.  Appends are idempotent on the document id, so rerunning a load
over the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import vtext, with_document
from ..functions import calendar
from ..operators.stored import without_stored
from .store import TableStore

BRONZE = "bronze_feed_raw"
QUARANTINE = "bronze_quarantine"
BRONZE_COLUMNS = ["id", "feed_type", "source_name", "load_batch_id", "file_name", "api_url", "version",
                  "time_ingested", "raw_payload"]


def to_bronze(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, quarantined rows) of a batch of fetched documents.

    ``id`` is the fetch id, ``feed_type`` the feed name, ``file_name`` the feed
    name plus ``.json``; ``version`` is the root field as text (NULL when
    absent or null); ``time_ingested`` is the fetch time; the payload is kept
    byte for byte.
    """
    parsed = with_document(fetches, "body", "_doc")
    good = parsed.where(F.col("_doc").isNotNull()).select(
        F.col("fetch_id").alias("id"), F.col("feed_name").alias("feed_type"), "source_name", "load_batch_id",
        F.concat(F.col("feed_name"), F.lit(".json")).alias("file_name"), "api_url",
        vtext(F.col("_doc"), "$.version").alias("version"),
        F.col("fetched_at").alias("time_ingested"), F.col("body").alias("raw_payload"))
    bad = parsed.where(F.col("_doc").isNull()).select(
        "fetch_id", "source_name", "feed_name", "load_batch_id", "fetched_at",
        F.lit("invalid_json").alias("reason"), F.col("body").alias("raw_payload"))
    return good, bad


def with_ingest_date(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("ingest_date", calendar.local_date(F.col("time_ingested")))


def of_same_days(stored: DataFrame, day: Column, rows: DataFrame, time: str) -> DataFrame:
    """Stored rows of the days that ``rows`` cover, so that a load reads no others; ``day`` is their date."""
    first, last = rows.agg(*(f(calendar.local_date(F.col(time))) for f in (F.min, F.max))).first()
    return stored.where(day.isNull() | day.between(F.lit(first), F.lit(last)))


def append_bronze(store: TableStore, fetches: DataFrame) -> None:
    """Append unseen valid documents to bronze and unseen invalid ones to quarantine.

    Bronze is partitioned by feed type and ingest date, so loaders that read
    one feed prune every other partition.  Stored documents are recognised by
    their ids alone, and bodies go from the scan to the table without a shuffle.
    """
    stored, held = store.read_appended(BRONZE), store.read_appended(QUARANTINE)
    if stored is not None:
        stored = of_same_days(stored, F.col("ingest_date"), fetches, "fetched_at").select(F.col("id").alias("fetch_id"))
        fetches = without_stored(fetches, stored, ["fetch_id"])
    good, bad = to_bronze(without_stored(fetches, held, ["fetch_id"]))
    store.append(BRONZE, with_ingest_date(good), ["feed_type", "ingest_date"])
    store.append(QUARANTINE, bad)
