"""Reconciliation of the two feed sources.

The extractor reads the same feeds from a main source (``bike-share-json``,
the left side) and a second source (``bike-share-gbfs``, the right side) in
every run and writes a summary per source.  These jobs pair the two sides
on the run's load batch id and compare summaries and documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import casts
from ..functions.json import vget, vtext, with_validity
from ..operators.jsondiff import json_diff
from ..operators.latest import latest_per_key
from ..sources import tables
from . import feeds
from .records import newest_documents

LEFT, RIGHT = feeds.MAIN_SOURCE, feeds.SECOND_SOURCE


def iso_instant(text: Column) -> Column:
    """An ISO date-time text as an instant; text without a zone is UTC."""
    zoned = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def summaries(manifests: DataFrame) -> DataFrame:
    """One parsed summary per (load_batch_id, source_name); repeated copies count once."""
    m = manifests.where(F.col("source_name").isin(LEFT, RIGHT))
    kept = latest_per_key(m.select("load_batch_id", "source_name", "written_at", "manifest_id", "doc"),
                          ["load_batch_id", "source_name"], ["written_at", "manifest_id"])
    doc = F.try_parse_json(F.col("doc"))
    return kept.select("load_batch_id", "source_name", doc.alias("s"))


def sides(manifests: DataFrame, need_right: bool) -> DataFrame:
    s = summaries(manifests)
    left = s.where(F.col("source_name") == LEFT).select("load_batch_id", F.col("s").alias("ls"))
    right = s.where(F.col("source_name") == RIGHT).select("load_batch_id", F.col("s").alias("rs"))
    return left.join(right, "load_batch_id", "inner" if need_right else "left")


def feed_map(summary: Column) -> Column:
    return vget(summary, "$.feeds", "map<string,variant>")


def compare_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-by-side summary metadata of both sources per run, with the extraction skew."""
    p = sides(tables.feed_manifests(spark, tables_dir), need_right=True)
    lt, rt = iso_instant(vtext(F.col("ls"), "$.timestamp")), iso_instant(vtext(F.col("rs"), "$.timestamp"))
    skew = (F.unix_micros(rt) - F.unix_micros(lt)) / F.lit(1e6)
    return p.select(
        "load_batch_id", lt.alias("left_timestamp"), rt.alias("right_timestamp"),
        skew.alias("skew_seconds"), (skew / 60).alias("skew_minutes"),
        casts.lenient_int(vtext(F.col("ls"), "$.feeds_count")).alias("left_feeds_count"),
        casts.lenient_int(vtext(F.col("rs"), "$.feeds_count")).alias("right_feeds_count"),
        F.sort_array(F.map_keys(feed_map(F.col("ls")))).alias("left_feeds"),
        F.sort_array(F.map_keys(feed_map(F.col("rs")))).alias("right_feeds"))


def left_feed_rows(manifests: DataFrame) -> DataFrame:
    """One row per feed of the left summary, with both sides' entries for it."""
    p = sides(manifests, need_right=False)
    rows = p.select("load_batch_id", "rs", F.explode(feed_map(F.col("ls"))).alias("feed_name", "lf"))
    rf = F.try_element_at(feed_map(F.col("rs")), F.col("feed_name"))
    return rows.select("load_batch_id", "feed_name", "lf", rf.alias("rf"))


def _url(entry: Column) -> Column:
    return F.coalesce(vtext(entry, "$.url"), F.lit("N/A"))


def _has_data(entry: Column) -> Column:
    return F.coalesce(F.try_variant_get(entry, "$.has_data", "boolean"), F.lit(False))


def _error(entry: Column) -> Column:
    e = vtext(entry, "$.error")
    return F.when(F.trim(e) != "", e)


def compare_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and left feed, whether both sources point to the same URL."""
    r = left_feed_rows(tables.feed_manifests(spark, tables_dir))
    lu, ru = _url(F.col("lf")), _url(F.col("rf"))
    return r.select("load_batch_id", "feed_name", lu.alias("left_url"), ru.alias("right_url"),
                    F.when(lu == ru, "SAME").otherwise("DIFFERENT").alias("match"))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and left feed, whether each source got data and the error it reported."""
    r = left_feed_rows(tables.feed_manifests(spark, tables_dir)).select(
        "load_batch_id", "feed_name", _has_data(F.col("lf")).alias("left_has_data"),
        _has_data(F.col("rf")).alias("right_has_data"), _error(F.col("lf")).alias("left_error"),
        _error(F.col("rf")).alias("right_error"))
    per_run = r.groupBy("load_batch_id").agg(F.count_if("left_has_data").cast("int").alias("left_feeds_with_data"),
                                             F.count(F.lit(1)).cast("int").alias("feeds_total"))
    return r.join(per_run, "load_batch_id")


def source_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with both summaries: skew, feed counts, URL agreement and data status."""
    m = tables.feed_manifests(spark, tables_dir)
    head = sides(m, need_right=True)
    lt, rt = iso_instant(vtext(F.col("ls"), "$.timestamp")), iso_instant(vtext(F.col("rs"), "$.timestamp"))
    base = head.select(
        "load_batch_id", ((F.unix_micros(rt) - F.unix_micros(lt)) / F.lit(1e6)).alias("skew_seconds"),
        casts.lenient_int(vtext(F.col("ls"), "$.feeds_count")).alias("left_feeds_count"),
        casts.lenient_int(vtext(F.col("rs"), "$.feeds_count")).alias("right_feeds_count"))
    r = left_feed_rows(m)
    same = _url(F.col("lf")) == _url(F.col("rf"))
    per_run = r.groupBy("load_batch_id").agg(
        F.count_if(same).cast("int").alias("same_url_feeds"),
        F.count_if(~same).cast("int").alias("different_url_feeds"),
        F.count_if(_has_data(F.col("lf"))).cast("int").alias("left_feeds_with_data"),
        F.count_if(_has_data(F.col("rf"))).cast("int").alias("right_feeds_with_data"))
    out = base.join(per_run, "load_batch_id", "left")
    zero = ["same_url_feeds", "different_url_feeds", "left_feeds_with_data", "right_feeds_with_data"]
    return out.select("load_batch_id", "skew_seconds", "left_feeds_count", "right_feeds_count",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in zero])


def landing_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, source and feed, what the run's summary claims against the documents that landed.

    MISSING feeds are claimed without a valid document, UNREPORTED ones have
    documents that no summary claims.  The catalog and feed indexes are left out.
    """
    keys = ["load_batch_id", "source_name", "feed_name"]
    from_feeds = ~F.col("source_name").eqNullSafe(feeds.CATALOG_SOURCE)
    no_index = ~F.col("feed_name").eqNullSafe(feeds.INDEX_FEED)
    objects = with_validity(tables.feed_manifests(spark, tables_dir).where(from_feeds), "doc", "_valid", root="_root")
    newest = latest_per_key(
        objects.where("_root = 'object'").select("load_batch_id", "source_name", "written_at", "manifest_id", "doc"),
        ["load_batch_id", "source_name"], ["written_at", "manifest_id"])
    claims = newest.select("load_batch_id", "source_name", F.explode(feed_map(F.try_parse_json("doc"))).alias("feed_name", "_f"))
    claims = claims.where(no_index).select(*keys, _has_data(F.col("_f")).alias("claimed"))
    landed = with_validity(tables.feed_fetches(spark, tables_dir).where(from_feeds & no_index).select(*keys, "body"))
    landed = landed.groupBy(*keys).agg(F.count(F.lit(1)).alias("documents"), F.count_if("valid").alias("valid_documents"))
    both = claims.unionByName(landed, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("claimed").alias("claimed"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["documents", "valid_documents"]))
    claimed, valid = F.coalesce("claimed", F.lit(False)), F.col("valid_documents") > 0
    return both.withColumn("status", F.when(claimed & ~valid, "MISSING").when(valid & ~claimed, "UNREPORTED").otherwise("OK"))


def diff_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path-by-path differences of the two sources' run summaries."""
    p = sides(tables.feed_manifests(spark, tables_dir), need_right=True)
    return json_diff(p, ["load_batch_id"], "ls", "rs")


def paired_documents(fetches: DataFrame, feed_names, skip_identical: bool = False) -> DataFrame:
    """Newest valid document of each side per (run, feed), paired; unpaired runs are skipped.

    The newest ids are chosen on narrow columns (with a SHA-256 digest of the
    body); with ``skip_identical`` pairs of byte-identical documents, which
    cannot differ, are dropped before any document is parsed.  Each chosen
    document then crosses one shuffle, grouped with its counterpart; there is
    exactly one document per (run, feed, side), so taking the first non-null
    one per side is deterministic.
    """
    keys = ["load_batch_id", "feed_name", "source_name"]
    f = fetches.where(F.col("source_name").isin(LEFT, RIGHT) & F.col("feed_name").isin(list(feed_names)))
    valid = with_validity(f.select(*keys, "fetched_at", "fetch_id", "body")).where(F.col("valid"))
    valid = valid.select(*keys, "fetched_at", "fetch_id", F.sha2(F.col("body"), 256).alias("digest"))
    newest = latest_per_key(valid, keys, ["fetched_at", "fetch_id"])
    side = F.col("source_name")

    def per_side(col, src):
        return F.first(F.when(side == src, F.col(col)), ignorenulls=True)
    ids = newest.groupBy("load_batch_id", "feed_name").agg(
        per_side("fetch_id", LEFT).alias("lid"), per_side("fetch_id", RIGHT).alias("rid"),
        per_side("digest", LEFT).alias("ld"), per_side("digest", RIGHT).alias("rd"))
    ids = ids.where(F.col("lid").isNotNull() & F.col("rid").isNotNull())
    if skip_identical:
        ids = ids.where(F.col("ld") != F.col("rd"))
    chosen = ids.select(F.explode(F.array("lid", "rid")).alias("fetch_id"))
    docs = feeds.parsed(f.join(chosen, "fetch_id", "left_semi"), [LEFT, RIGHT], list(feed_names))
    pairs = docs.groupBy("load_batch_id", "feed_name").agg(
        per_side("doc", LEFT).alias("left"), per_side("doc", RIGHT).alias("right"))
    return pairs.where(F.col("left").isNotNull() & F.col("right").isNotNull())


def diff_source_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path-by-path differences of the two sources' documents of the same run and feed."""
    p = paired_documents(tables.feed_fetches(spark, tables_dir), feeds.DATA_FEEDS, skip_identical=True)
    return json_diff(p, ["load_batch_id", "feed_name"])


def source_status_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how many stations the two sources report identically."""
    p = paired_documents(tables.feed_fetches(spark, tables_dir), ["station_status"])

    def stations(side: str) -> DataFrame:
        recs = p.select("load_batch_id", F.posexplode(vget(F.col(side), "$.data.stations", "array<variant>"))
                        .alias("pos", "rec"))
        recs = recs.select("load_batch_id", "pos", vtext(F.col("rec"), "$.station_id").alias("station_id"),
                           *[F.to_json(vget(F.col("rec"), f"$.{f}")).alias(f)
                             for f in ["num_bikes_available", "num_docks_available", "last_reported"]])
        return latest_per_key(recs, ["load_batch_id", "station_id"], ["pos"]).drop("pos")

    lft, rgt = stations("left"), stations("right")
    fields = ["num_bikes_available", "num_docks_available", "last_reported"]
    both = lft.alias("a").join(rgt.alias("b"), ["load_batch_id", "station_id"], "inner")
    equal = F.lit(True)
    for f in fields:
        equal = equal & F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}"))
    both_counts = both.groupBy("load_batch_id").agg(F.count(F.lit(1)).alias("stations_both"),
                                                   F.count_if(equal).alias("equal_stations"))
    lc = lft.groupBy("load_batch_id").agg(F.count(F.lit(1)).alias("stations_left"))
    rc = rgt.groupBy("load_batch_id").agg(F.count(F.lit(1)).alias("stations_right"))
    runs = p.select("load_batch_id").distinct()
    out = runs.join(lc, "load_batch_id", "left").join(rc, "load_batch_id", "left").join(both_counts, "load_batch_id", "left")
    return out.select("load_batch_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                                         ["stations_left", "stations_right", "stations_both", "equal_stations"]])


def fleet_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the system's reported fleet size against the bikes counted at its stations."""
    fetches = tables.feed_fetches(spark, tables_dir)
    docs = newest_documents(fetches, [LEFT], ["system_information", "station_status"], ["load_batch_id", "feed_name"])
    system = docs.where(F.col("feed_name") == "system_information").select(
        "load_batch_id", vtext(F.col("doc"), "$.data.system_id").alias("system_id"),
        F.when(vget(F.col("doc"), "$.data.vehicle_count").isNotNull(), vget(F.col("doc"), "$.data.vehicle_count"))
        .otherwise(vget(F.col("doc"), "$.data._vehicle_count")).alias("_vc"))
    mech = casts.strict_int(vtext(F.col("_vc"), "$._mechanical_count"), "_mechanical_count", "long")
    ebike = casts.strict_int(vtext(F.col("_vc"), "$._ebike_count"), "_ebike_count", "long")
    system = system.select("load_batch_id", "system_id", (mech + ebike).alias("reported_vehicles"))
    status = docs.where(F.col("feed_name") == "station_status").select(
        "load_batch_id", F.explode(vget(F.col("doc"), "$.data.stations", "array<variant>")).alias("rec"))
    bikes = sum((F.coalesce(casts.strict_int(vtext(F.col("rec"), f"$.{f}"), f, "long"), F.lit(0))
                 for f in ["num_bikes_available", "num_bikes_disabled"]), F.lit(0).cast("long"))
    docked = status.groupBy("load_batch_id").agg(F.sum(bikes).alias("docked_bikes"))
    has_status = docs.where(F.col("feed_name") == "station_status").select("load_batch_id").distinct()
    out = system.join(has_status, "load_batch_id", "left_semi").join(docked, "load_batch_id", "left")
    out = out.withColumn("docked_bikes", F.coalesce(F.col("docked_bikes"), F.lit(0)).cast("long"))
    return out.withColumn("difference", F.col("reported_vehicles") - F.col("docked_bikes"))
