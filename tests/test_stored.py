"""Rows are left out by stored keys alone, whichever way the keys travel."""

import pytest

from dockline.operators.stored import without_stored
from dockline.sources.bronze import BRONZE, QUARANTINE
from dockline.sources.landing import land_files
from dockline.sources.store import TableStore


@pytest.mark.parametrize("sent_bytes", [0, 1 << 20])
def test_stored_keys_are_left_out(spark, sent_bytes):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (5, "e")], "k int, v string")
    stored = spark.createDataFrame([(2,), (2,), (None,), (9,)], "k int")
    assert sorted(r.v for r in without_stored(rows, stored, ["k"], sent_bytes).collect()) == ["a", "e"]
    assert without_stored(rows, stored.where("k = 9"), ["k"], sent_bytes).count() == 5
    assert without_stored(rows.where("false"), stored, ["k"], sent_bytes).count() == 0
    assert without_stored(rows, None, ["k"], sent_bytes).count() == 5


def test_landing_twice_adds_only_new_files(spark, tmp_path):
    folder = tmp_path / "incoming" / "city" / "station_status"
    folder.mkdir(parents=True)
    (folder / "1772409600000000.json").write_text('{"version": "2.3"}')
    (folder / "1772409700000000.json").write_text('{"version": ')
    store = TableStore(spark, str(tmp_path / "warehouse"))
    first = land_files(store, spark, str(tmp_path / "incoming"), "one").collect()
    assert [(r.source_name, r.feed_type, r.version) for r in first] == [("city", "station_status", "2.3")]
    (folder / "1772409800000000.json").write_text("{}")
    assert [r.raw_payload for r in land_files(store, spark, str(tmp_path / "incoming"), "two").collect()] == ["{}"]
    assert land_files(store, spark, str(tmp_path / "incoming"), "three").count() == 0
    assert store.read_appended(QUARANTINE + "_files").count() == 1
    ids = [r.id for r in store.read_appended(BRONZE).collect()]
    assert len(set(ids)) == 2


def test_many_small_files_land_in_few_bronze_files(spark, tmp_path):
    folder = tmp_path / "incoming" / "s" / "f"
    folder.mkdir(parents=True)
    for i in range(300):  # every hundredth text is broken on purpose, made up for this test
        (folder / f"{i}.json").write_text("{" if i % 100 == 0 else "{}")
    store = TableStore(spark, str(tmp_path / "warehouse"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    assert land_files(store, spark, str(tmp_path / "incoming"), "one").count() == 297
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    assert len(list((tmp_path / "warehouse" / "bronze_feed_raw").rglob("*.parquet"))) <= spark.sparkContext.defaultParallelism + 1
    held = store.read_appended("bronze_quarantine_files").collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in held) == ["0.json", "100.json", "200.json"]
    assert {r.reason for r in held} == {"invalid_json"}
