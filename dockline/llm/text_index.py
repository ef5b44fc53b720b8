"""Exact duplicates found with an extendible-hash index on shared files.

Every distinct text has one entry in the index, found by the 64-bit hash of
the text.  Entries lie in buckets of limited size: a bucket is a range of
hash keys, named by leading bits, and an overfull one is split by doubling
the directory, that is by one more bit, for its keys alone.  Each bucket
belongs to one task, which chains entries of equal keys.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ordering import written

BUCKET_ENTRIES = 16_384
KEY_BITS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucketed(entries: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Add ``depth`` and ``bucket`` (the first ``depth`` bits of ``key``), with at most ``capacity`` entries to a bucket.

    The directory starts with as many buckets as the entries need on average
    and doubles until none is overfull; only overfull buckets are counted again.
    """
    depth, placed = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity))), None
    while True:
        slot = F.shiftrightunsigned("key", KEY_BITS - depth) if depth else F.lit(0).cast("long")
        here = entries.withColumn("bucket", slot)
        sizes = here.groupBy("bucket").count()
        full = (F.col("count") > capacity) & F.lit(depth < KEY_BITS)
        fitting = here.join(sizes.where(~full).select("bucket"), "bucket").withColumn("depth", F.lit(depth))
        placed = fitting if placed is None else placed.unionByName(fitting)
        overfull = sizes.where(full).select("bucket")
        if overfull.isEmpty():
            return placed
        entries = written(here.join(overfull, "bucket", "left_semi").drop("bucket"), "overfull")
        depth += 1


def build_index(documents: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of all distinct normalised texts, written to the shared folder.

    An entry has ``key``, ``text_sha256``, ``keep_id`` (the smallest id with
    the text), ``group_size`` and its place ``chain`` among entries of the same
    key.  Texts are grouped by all their bytes, first where they are read, so
    any number of copies leaves a task as one row.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("_text"))
    distinct = texts.groupBy(F.xxhash64("_text").alias("key"), "_text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = written(distinct.select("key", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"), "entries")
    owned = bucketed(entries, capacity).repartition("depth", "bucket")
    same_key = Window.partitionBy("depth", "bucket", "key").orderBy("text_sha256")
    clash = F.lag("text_sha256").over(same_key) == F.col("text_sha256")
    return written(owned.select("*", F.when(clash, F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("int"))
                                .otherwise(F.row_number().over(same_key)).alias("chain")), "text-index")


def look_up(documents: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document, by its text's index entry."""
    texts = documents.select("doc_id", normalised(F.col("text")).alias("_text"))
    keyed = texts.select("doc_id", F.xxhash64("_text").alias("key"), F.sha2("_text", 256).alias("text_sha256"))
    found = keyed.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which document stays for each text, one row per document.

    Texts are equal when they agree after runs of white space become one
    space.  Null and empty texts are equal.  The smallest ``doc_id`` stays; a
    null id stays only in a group without any other.  Rows that repeat both id
    and text are all marked as kept.  An empty table gives an empty result.
    """
    return look_up(documents, build_index(documents))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH n AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM n WINDOW w AS (PARTITION BY t)
"""
