"""Reconciliation and spatial jobs against the plain-Python model at sf0.01."""

import json

import pytest

from dockline.plans import reconcile, spatial

from .compare import assert_rows_match
from .model import MISSING, Model


@pytest.fixture(scope="module")
def model(sf_query):
    return Model(sf_query)


def test_compare_manifests(spark, sf_query, model):
    assert_rows_match(reconcile.compare_manifests(spark, sf_query).collect(), model.compare_manifests(),
                      lambda d: d["load_batch_id"])


def test_compare_endpoints(spark, sf_query, model):
    assert_rows_match(reconcile.compare_endpoints(spark, sf_query).collect(), model.compare_endpoints(),
                      lambda d: (d["load_batch_id"], d["feed_name"]))


def test_feed_health(spark, sf_query, model):
    assert_rows_match(reconcile.feed_health(spark, sf_query).collect(), model.feed_health(),
                      lambda d: (d["load_batch_id"], d["feed_name"]))


def _json_or_missing(text):
    return MISSING if text is None else json.loads(text)


def _check_diff(rows, expected, key):
    assert_rows_match(rows, expected, key, columns=[])
    for r in rows:
        e = expected[key(r.asDict())]
        assert _json_or_missing(r.left_value) == e["left_value"], r
        assert _json_or_missing(r.right_value) == e["right_value"], r


def test_diff_manifests(spark, sf_query, model):
    _check_diff(reconcile.diff_manifests(spark, sf_query).collect(), model.diff_manifests(),
                lambda d: (d["load_batch_id"], d["path"]))


def test_diff_source_payloads(spark, sf_query, model):
    _check_diff(reconcile.diff_source_payloads(spark, sf_query).collect(), model.diff_source_payloads(),
                lambda d: (d["load_batch_id"], d["feed_name"], d["path"]))


def test_source_status_agreement(spark, sf_query, model):
    assert_rows_match(reconcile.source_status_agreement(spark, sf_query).collect(), model.source_status_agreement(),
                      lambda d: d["load_batch_id"])


def test_fleet_count_reconciliation(spark, sf_query, model):
    assert_rows_match(reconcile.fleet_count_reconciliation(spark, sf_query).collect(),
                      model.fleet_count_reconciliation(), lambda d: d["load_batch_id"])


def test_nearest_stations(spark, sf_query, model):
    assert_rows_match(spatial.nearest_stations(spark, sf_query).collect(), model.nearest_stations(),
                      lambda d: (d["station_id"], d["rank"]))


def test_connected_station_groups(spark, sf_query, model):
    assert_rows_match(spatial.connected_station_groups(spark, sf_query).collect(), model.connected_station_groups(),
                      lambda d: d["station_id"])


def test_station_density_grid(spark, sf_query, model):
    assert_rows_match(spatial.station_density_grid(spark, sf_query).collect(), model.station_density_grid(),
                      lambda d: (d["cell_lat"], d["cell_lon"]))
