"""Shape profiles of fetched documents and a data-quality check of station records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts
from ..functions.json import is_json_null, json_type, vget, vtext, with_document
from ..sources import tables
from . import feeds

TEXT_LIMIT = 50


def _record_count(doc) -> F.Column:
    present, arr = feeds.record_list(doc)
    return F.when(present.isNotNull(), F.size(arr)).cast("int")


def profile_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root type, key count, last_updated, size and record count of every valid document."""
    f = tables.feed_fetches(spark, tables_dir)
    docs = with_document(f.select("fetch_id", "feed_name", "body"), root="root_type").where("doc is not null")
    d = F.col("doc")
    root = F.col("root_type")
    docs = docs.withColumn("_lu", vget(d, "$.last_updated"))
    lu = F.col("_lu")
    docs = docs.withColumn("_lu_type", json_type(lu)).withColumn("_lu_dec", F.try_variant_get(lu, "$", "decimal(38,6)"))
    lu_dec = F.col("_lu_dec")
    integral = (F.col("_lu_type") == "number") & (lu_dec == F.floor(lu_dec))
    return docs.select(
        "fetch_id", "feed_name", root,
        F.when(root == "object", F.size(F.json_object_keys(F.col("body")))).cast("int").alias("key_count"),
        F.when(integral, lu_dec.cast("long")).alias("last_updated"),
        (F.octet_length(F.col("body")) / 1024.0).alias("size_kb"),
        _record_count(d).alias("record_count"))


def _item_count(v) -> F.Column:
    t = json_type(v)
    return (F.when(t == "array", F.size(F.try_variant_get(v, "$", "array<variant>")))
            .when(t == "object", F.size(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))))


def profile_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and top-level key: type, entry count, long-text length or the short value."""
    docs = feeds.parsed(tables.feed_fetches(spark, tables_dir))
    top = docs.select("fetch_id", F.explode(F.try_variant_get(F.col("doc"), "$", "map<string,variant>")).alias("key", "v"))
    v = F.col("v")
    t = json_type(v)
    s = F.when(t == "string", vtext(v, "$"))
    long_text = (t == "string") & (F.char_length(s) > TEXT_LIMIT)
    return top.select(
        "fetch_id", "key", t.alias("value_type"), _item_count(v).cast("int").alias("item_count"),
        F.when(long_text, F.char_length(s)).cast("int").alias("text_length"),
        F.when(~t.isin("array", "object") & ~long_text, F.to_json(v)).alias("value"))


def profile_station_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field inventory of station records per feed: occurrences, JSON types and a sample value."""
    fetches = tables.feed_fetches(spark, tables_dir)
    parts = [feeds.entity_records(fetches, feed, "stations", None) for feed in ["station_information", "station_status"]]
    recs = parts[0].unionByName(parts[1])
    fields = recs.select("feed_name", "fetch_id", "position",
                         F.explode(F.try_variant_get(F.col("record"), "$", "map<string,variant>")).alias("field", "v"))
    return fields.groupBy("feed_name", "field").agg(
        F.count(F.lit(1)).alias("records_with_field"),
        F.sort_array(F.collect_set(json_type(F.col("v")))).alias("types"),
        F.to_json(F.min_by(F.col("v"), F.struct("fetch_id", "position"))).alias("sample_value"))


def validate_station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (station information record, broken rule) of both sources."""
    recs = feeds.json_records(
        tables.feed_fetches(spark, tables_dir), "station_information", "stations",
        "struct<station_id:string,name:string,lat:string,lon:string,capacity:string,groups:variant>", None)
    base = recs.select("fetch_id", "position", "station_id", F.col("capacity").alias("_cap"), F.col("lat").alias("_lat"),
                       F.col("lon").alias("_lon"), F.col("name").alias("_name"), is_json_null(F.col("groups")).alias("_groups_null"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("fetch_id", "station_id")) > 1
    base = base.withColumn("_dup", dup)
    blank = casts.is_blank
    checks = [
        ("capacity_not_integer", F.col("_cap").isNotNull() & ~blank(F.col("_cap")) & ~F.col("_cap").rlike(casts.INTEGER_TEXT)),
        ("capacity_blank", blank(F.col("_cap"))),
        ("coordinate_blank", blank(F.col("_lat")) | blank(F.col("_lon"))),
        ("name_missing", F.col("_name").isNull()),
        ("name_too_long", F.char_length(F.col("_name")) > 255),
        ("station_id_too_long", F.char_length(F.col("station_id")) > 10),
        ("groups_null", F.col("_groups_null")),
        ("duplicate_in_payload", F.col("_dup")),
    ]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in checks])
    return (base.select("fetch_id", "position", "station_id", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("rule")))
