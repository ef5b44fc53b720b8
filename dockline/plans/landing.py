"""Jobs over the landing log itself: bronze appends, quarantine and fetch statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar
from ..functions.json import is_json_null, vget, with_document, with_validity
from ..operators.latest import latest_per_key
from ..operators.stored import meet_keys
from ..session import new_work_dir
from ..sources import tables
from ..sources.bronze import BRONZE, BRONZE_COLUMNS, QUARANTINE, append_bronze
from ..sources.store import TableStore
from . import feeds


def append_fetches_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every valid fetched document to bronze; twice, to show the rerun adds nothing."""
    store = TableStore(spark, new_work_dir(spark, "bronze"))
    fetches = tables.feed_fetches(spark, tables_dir)
    append_bronze(store, fetches)
    append_bronze(store, fetches)
    return store.read_appended(BRONZE).select(*BRONZE_COLUMNS)


def document_problems(fetches: DataFrame) -> DataFrame:
    """The first broken rule of every fetched document, NULL when it breaks none."""
    d = F.col("_doc")
    checked_feeds = feeds.DATA_FEEDS + [feeds.INDEX_FEED]
    data = vget(d, "$.data")
    lu = vget(d, "$.last_updated")
    lu_type = F.schema_of_variant(lu)
    integral = lu.isNotNull() & lu_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    reason = (F.when(d.isNull(), "invalid_json")
              .when(F.col("_root") != "object", "not_object")
              .when(F.col("feed_name").isin(checked_feeds) & (data.isNull() | is_json_null(data)), "missing_data")
              .when(F.col("feed_name").isin(checked_feeds) & ~integral, "missing_last_updated"))
    docs = with_document(fetches.select("fetch_id", "feed_name", "source_name", "body"), "body", "_doc", root="_root")
    return docs.select("fetch_id", "feed_name", "source_name", reason.alias("reason"))


def quarantine_invalid_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched documents that cannot be loaded, with the first rule they break."""
    bad = document_problems(tables.feed_fetches(spark, tables_dir)).where(F.col("reason").isNotNull())
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.append(QUARANTINE, bad)
    return store.read_appended(QUARANTINE)


def latest_fetch_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid document of every source and feed URL.

    The newest fetches are chosen and written down without their bodies; the
    documents are then picked where they are read.
    """
    f = tables.feed_fetches(spark, tables_dir).select("source_name", "api_url", "fetch_id", "feed_name", "fetched_at", "body")
    valid = with_validity(f).where(F.col("valid")).select("source_name", "api_url", "fetched_at", "fetch_id")
    store = TableStore(spark, new_work_dir(spark, "newest"))
    store.append("newest", latest_per_key(valid, ["source_name", "api_url"], ["fetched_at", "fetch_id"]).select("fetch_id"))
    return meet_keys(f, store.read_appended("newest"), ["fetch_id"], "left_semi")


def fetch_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each feed URL was fetched: count, span and gaps between fetches.

    Gaps need each fetch's predecessor; the sequence of a URL is split by
    day so a URL fetched far more often than others does not land in one task.
    """
    from ..operators.sequence import neighbour_values
    f = tables.feed_fetches(spark, tables_dir).select(
        "source_name", "api_url", "fetch_id", F.unix_micros(F.col("fetched_at")).alias("us"))
    f = f.withColumn("_day", F.floor(F.col("us") / 86_400_000_000))
    prev = neighbour_values(f, ["source_name", "api_url"], ["us", "fetch_id"], ["us"], "_day", "previous", "prev_")
    agg = prev.groupBy("source_name", "api_url").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("us").alias("_first"), F.max("us").alias("_last"),
        F.max((F.col("us") - F.col("prev_us")) / 1e6).alias("max_gap_seconds"))
    span = (F.col("_last") - F.col("_first")) / 1e6
    return agg.select("source_name", "api_url", "fetches", F.timestamp_micros("_first").alias("first_fetch"),
                      F.timestamp_micros("_last").alias("last_fetch"), "max_gap_seconds",
                      F.when(F.col("fetches") > 1, span / (F.col("fetches") - 1)).alias("avg_gap_seconds"))


def payload_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume of fetched documents per source and feed."""
    f = tables.feed_fetches(spark, tables_dir)
    size = F.octet_length(F.col("body")).cast("long")
    return (f.select("source_name", "feed_name", calendar.local_date(F.col("fetched_at")).alias("day"),
                     size.alias("_bytes"))
            .groupBy("source_name", "feed_name", "day")
            .agg(F.count(F.lit(1)).alias("fetches"), F.sum("_bytes").alias("total_bytes"),
                 F.max("_bytes").alias("max_bytes")))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents fetched more than once with byte-identical content from the same URL.

    Bodies are grouped by URL and a 128-bit digest pair of the body, so the
    shuffle carries two hashes instead of the documents; groups are then
    confirmed by comparing lengths as well.
    """
    f = tables.feed_fetches(spark, tables_dir)
    digest = F.concat_ws(":", F.sha2(F.col("body"), 256), F.octet_length(F.col("body")).cast("string"))
    keyed = f.select("api_url", "fetch_id", "feed_name", "fetched_at", digest.alias("_digest"))
    groups = keyed.groupBy("api_url", "_digest").agg(
        F.min("fetch_id").alias("first_fetch_id"),
        F.min_by(F.col("feed_name"), F.col("fetch_id")).alias("feed_name"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("fetch_id")).alias("fetch_ids"),
        F.min("fetched_at").alias("first_fetched_at"))
    return groups.where(F.col("copies") > 1).drop("_digest")


# DuckDB SQL over the input tables stating what the jobs above return; the tests compare against it.
FETCH_CADENCE_SQL = """
SELECT source_name, api_url, count(*) AS fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       max(gap) AS max_gap_seconds,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 / (count(*) - 1) END
         AS avg_gap_seconds
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY source_name, api_url
                  ORDER BY fetched_at, fetch_id))) / 1e6 AS gap FROM feed_fetches)
GROUP BY source_name, api_url
"""

PAYLOAD_SIZE_TREND_SQL = """
SELECT source_name, feed_name, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS fetches,
       CAST(sum(octet_length(encode(body))) AS BIGINT) AS total_bytes,
       CAST(max(octet_length(encode(body))) AS BIGINT) AS max_bytes
FROM feed_fetches GROUP BY ALL
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT api_url, min(fetch_id) AS first_fetch_id, arg_min(feed_name, fetch_id) AS feed_name, count(*) AS copies,
       list_sort(list(fetch_id)) AS fetch_ids, min(fetched_at) AS first_fetched_at
FROM feed_fetches GROUP BY api_url, body HAVING count(*) > 1
"""
