"""A landing directory of fetched JSON files, laid out as ``SOURCE/FEED/E.json``.

``SOURCE`` is the source name, ``FEED`` the feed name and ``E`` the fetch time
in whole epoch microseconds.  Files are read whole, one row each, with the
lineage taken from their paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import vtext, with_document
from ..operators.keys import max_key
from ..operators.stored import without_stored
from .bronze import BRONZE, QUARANTINE, of_same_days, with_ingest_date
from .store import TableStore

LANDED_COLUMNS = ["source_name", "feed_type", "file_name", "time_ingested", "version", "raw_payload",
                  "load_batch_id", "api_url"]


#: What opening a landed file counts for, in bytes, when files are dealt to tasks.
FILE_COST = 16 << 10


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: path lineage and the text unchanged."""
    files = (spark.read.option("wholetext", "true").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "true").text(root)
             .select(F.col("value").alias("raw_payload"), F.col("_metadata.file_path").alias("path")))
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    stem = F.regexp_extract(F.element_at(parts, -1), r"^([0-9]+)\.json$", 1)
    return files.select(
        F.element_at(parts, n - 2).alias("source_name"),
        F.element_at(parts, n - 1).alias("feed_type"),
        F.timestamp_micros(stem.cast("long")).alias("time_ingested"),
        "raw_payload", "path")


@contextmanager
def packed_files(spark: SparkSession) -> Iterator[None]:
    """Let a task read as many small files as fit into its share of bytes.

    Spark counts every file as at least 4 MB, which makes tasks of a few dozen
    documents; each then writes nearly as many files as it read.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(FILE_COST))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def landed_to_bronze(files: DataFrame, batch_id: str) -> DataFrame:
    """Bronze rows, without ids, of the landed files that hold one JSON value."""
    parsed = with_document(files, "raw_payload", "_doc")
    return parsed.where(F.col("_doc").isNotNull()).select(
        "source_name", "feed_type", F.concat(F.col("feed_type"), F.lit(".json")).alias("file_name"),
        "time_ingested", vtext(F.col("_doc"), "$.version").alias("version"), "raw_payload",
        F.lit(batch_id).alias("load_batch_id"), F.col("path").alias("api_url"))


def land_files(store: TableStore, spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """Append the landed files to bronze with new unique ids; returns the appended rows.

    A file is known by the last three parts of its path, so a rerun adds
    nothing, neither to bronze nor to the quarantined files.  Ids follow the
    greatest stored one but leave gaps: a task numbers its files where it
    reads them, and texts go from there to the table without a shuffle.  Files
    that didn't get there are the invalid ones, so that none is parsed twice.
    """
    def place(path: str) -> Column:
        return F.substring_index(path, "/", -3).alias("place")

    files = read_landing(spark, root).withColumn("place", place("path"))
    stored, held = store.read_appended(BRONZE), store.read_appended(QUARANTINE + "_files")
    start = max_key(stored, "id") + 1
    if stored is not None:
        stored = of_same_days(stored, F.col("ingest_date"), files, "time_ingested").select(place("api_url"))
        files = without_stored(files, stored, ["place"])
    if held is not None:
        files = without_stored(files, held.select(place("path")), ["place"])
    keyed = landed_to_bronze(files, batch_id).withColumn("id", F.monotonically_increasing_id() + start)
    with packed_files(spark):
        store.append(BRONZE, with_ingest_date(keyed), ["feed_type", "ingest_date"])
        landed = store.read_appended(BRONZE).where(F.col("load_batch_id") == batch_id)
        bad = files.select("path", "source_name", "feed_type", "time_ingested", F.lit("invalid_json").alias("reason"))
        store.append(QUARANTINE + "_files", bad.join(landed.select(F.col("api_url").alias("path")), "path", "left_anti"))
    return landed
