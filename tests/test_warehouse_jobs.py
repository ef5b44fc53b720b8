"""Silver and gold jobs against the plain-Python model at sf0.01."""

import json

import pytest

from dockline.plans import silver

from .compare import assert_rows_match
from .model import MISSING, Model


@pytest.fixture(scope="module")
def model(sf_query):
    return Model(sf_query)


def test_silver_station_information(spark, sf_query, model):
    rows = silver.silver_station_information(spark, sf_query).collect()
    expected = model.station_information()
    cols = [c for c in next(iter(expected.values())) if c != "rental_uris"]
    assert_rows_match(rows, expected, lambda d: d["station_id"], columns=cols)
    got = {r.station_id: r.rental_uris for r in rows}
    for sid, e in expected.items():
        assert (None if got[sid] is None else json.loads(got[sid])) == e["rental_uris"], sid


def test_silver_station_status(spark, sf_query, model):
    rows = silver.silver_station_status(spark, sf_query).collect()
    expected = model.silver_station_status()
    plain = [c for c in next(iter(expected.values())) if c not in ("traffic", "num_bikes_available_types")]
    assert_rows_match(rows, expected, lambda d: d["station_id"], columns=plain)
    for r in rows:
        for c in ("traffic", "num_bikes_available_types"):
            e = expected[r.station_id][c]
            g = getattr(r, c)
            assert (g is None) == (e is MISSING), (r.station_id, c)
            if g is not None:
                assert json.loads(g) == e


def test_silver_system_information(spark, sf_query, model):
    rows = silver.silver_system_information(spark, sf_query).collect()
    expected = model.silver_system_information()
    cols = [c for c in next(iter(expected.values())) if c != "vehicle_count"]
    assert_rows_match(rows, expected, lambda d: d["system_id"], columns=cols)
    for r in rows:
        e = expected[r.system_id]["vehicle_count"]
        assert (None if r.vehicle_count is None else json.loads(r.vehicle_count)) == (None if e is MISSING else e)


def test_silver_pricing_plans(spark, sf_query, model):
    assert_rows_match(silver.silver_pricing_plans(spark, sf_query).collect(), model.silver_pricing_plans(),
                      lambda d: d["plan_id"])


def test_silver_system_regions(spark, sf_query, model):
    rows = silver.silver_system_regions(spark, sf_query).collect()
    e = model.silver_system_regions()
    assert len(rows) == 1
    r = rows[0]
    assert (r.last_updated, r.ttl, json.loads(r.data)) == (e["last_updated"], e["ttl"], e["data"])


def test_load_silver_counts(spark, sf_query, model):
    counts = {r.table_name: r.row_count for r in silver.load_silver(spark, sf_query).collect()}
    assert counts == {"station_information": len(model.station_information()),
                      "station_status": len(model.silver_station_status()),
                      "system_information": len(model.silver_system_information()),
                      "pricing_plans": len(model.silver_pricing_plans()), "system_regions": 1}


def test_upsert_two_runs(spark, sf_query, model):
    assert_rows_match(silver.upsert_station_information_two_runs(spark, sf_query).collect(), model.upsert_two_runs(),
                      lambda d: d["station_id"],
                      columns=["name", "capacity", "address", "physical_configuration", "created_at", "updated_at"])
