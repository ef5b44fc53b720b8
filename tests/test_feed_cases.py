"""Hand-built feed documents with the dirt the loaders must handle.

All documents here are made up for the tests.
"""

import datetime as dt
import json

import pyarrow as pa
import pytest
from dockline.plans import  silver

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
MAIN = "bike-share-json"


def write_fetches(spark, folder, docs):
    """docs: (feed_name, body or dict, minutes after T0[, source])."""
    rows = []
    for i, d in enumerate(docs, 1):
        feed, body, minutes = d[:3]
        source = d[3] if len(d) > 3 else MAIN
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((i, "batch-1", source, feed, f"https://feeds.test/{feed}", T0 + dt.timedelta(minutes=minutes), text))
    df = spark.createDataFrame(rows, "fetch_id bigint, load_batch_id string, source_name string, feed_name string, "
                                     "api_url string, fetched_at timestamp, body string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/feed_fetches.parquet")
    return str(folder)


def station_doc(*stations):
    return {"last_updated": 1, "ttl": 60, "data": {"stations": list(stations)}}


def test_station_information_blank_absent_and_null(spark, tmp_path):
    folder = write_fetches(spark, tmp_path, [("station_information", station_doc(
        {"station_id": "1", "name": "A", "capacity": "", "address": ""},
        {"station_id": "2", "name": "B", "capacity": 12, "groups": None, "lat": "", "is_charging_station": "true"},
    ), 0)])
    rows = {r.station_id: r for r in silver.silver_station_information(spark, folder).collect()}
    assert (rows["1"].capacity, rows["1"].address, rows["1"].groups) == (None, "", [])
    assert (rows["2"].capacity, rows["2"].groups, rows["2"].lat, rows["2"].is_charging_station) == (12, [], None, True)
    assert rows["1"].rental_uris is None


def test_text_capacity_fails_only_when_kept(spark, tmp_path):
    superseded = write_fetches(spark, tmp_path / "a", [
        ("station_information", station_doc({"station_id": "1", "capacity": "47.0"}), 0),
        ("station_information", station_doc({"station_id": "1", "capacity": 47}), 5)])
    assert silver.silver_station_information(spark, superseded).first().capacity == 47
    kept = write_fetches(spark, tmp_path / "b", [
        ("station_information", station_doc({"station_id": "1", "capacity": 47}), 0),
        ("station_information", station_doc({"station_id": "1", "capacity": "47.0"}), 5)])
    with pytest.raises(Exception):
        silver.silver_station_information(spark, kept).collect()


def test_load_silver_publishes_nothing_on_failure(spark, tmp_path):
    from dockline.sources.store import TableStore
    good = write_fetches(spark, tmp_path / "good", [("station_information", station_doc({"station_id": "1", "capacity": 5}), 0)])
    bad = write_fetches(spark, tmp_path / "bad", [("station_information", station_doc({"station_id": "1", "capacity": "x"}), 0)])
    store = TableStore(spark, str(tmp_path / "wh"))
    from dockline.sources import tables
    silver.load_silver_into(store, tables.feed_fetches(spark, good))
    before = store.current_version("station_information")
    with pytest.raises(Exception):
        silver.load_silver_into(store, tables.feed_fetches(spark, bad))
    assert store.current_version("station_information") == before
    assert store.read("station_information").first().capacity == 5


def test_newest_fetch_wins_over_newest_report(spark, tmp_path):
    folder = write_fetches(spark, tmp_path, [
        ("station_status", station_doc({"station_id": "1", "last_reported": 200, "num_bikes_available": 1}), 0),
        ("station_status", station_doc({"station_id": "1", "last_reported": 100, "num_bikes_available": 2}), 5)])
    row = silver.silver_station_status(spark, folder).first()
    assert (row.last_reported, row.num_bikes_available) == (100, 2)


def test_system_information_count_fallbacks(spark, tmp_path):
    def sysdoc(sid, **extra):
        return {"last_updated": 1, "ttl": 60, "data": dict(system_id=sid, _station_count=5, **extra)}
    folder = write_fetches(spark, tmp_path, [
        ("system_information", sysdoc("a", station_count=None), 0),
        ("system_information", sysdoc("b", station_count=""), 0),
        ("system_information", sysdoc("c", station_count=7), 0),
        ("system_information", sysdoc("d", vehicle_count=None, _vehicle_count={"_ebike_count": 1}), 0),
        ("system_information", sysdoc("e", _vehicle_count={"_ebike_count": 1}), 0)])
    rows = {r.system_id: r for r in silver.silver_system_information(spark, folder).collect()}
    assert [rows[k].station_count for k in "abc"] == [5, None, 7]
    assert rows["d"].vehicle_count == "null"
    assert json.loads(rows["e"].vehicle_count) == {"_ebike_count": 1}


def test_is_taxable_spellings(spark, tmp_path):
    plans = [{"plan_id": str(i), "price": 1, "is_taxable": v} for i, v in enumerate([1, True, "off", "", "1", " Yes "])]
    folder = write_fetches(spark, tmp_path, [("system_pricing_plans", {"last_updated": 1, "data": {"plans": plans}}, 0)])
    got = {r.plan_id: r.is_taxable for r in silver.silver_pricing_plans(spark, folder).collect()}
    assert [got[str(i)] for i in range(6)] == [1, 1, 0, None, 1, 1]


def test_messages_with_other_numbers_than_integers(spark):
    from dockline.plans.messages import parsed_messages
    payloads = [('{"num_bikes_available":12.0,"last_reported":5}',), ('{"num_bikes_available":12,"last_reported":5.0}',)]
    rows = parsed_messages(spark.createDataFrame(payloads, "payload string")).collect()
    assert [(r.bikes_text, r.num_bikes_available, r.last_reported) for r in rows] == [("12.0", None, 5), ("12", 12, None)]
