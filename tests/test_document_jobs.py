"""Jobs over fetched documents against the plain-Python model at sf0.01."""

import json

import pytest

from dockline.plans import landing, profiling

from .compare import assert_rows_match
from .model import Model


@pytest.fixture(scope="module")
def model(sf_both):
    return Model(sf_both)


def test_profile_payloads(spark, sf_both, model):
    assert_rows_match(profiling.profile_payloads(spark, sf_both).collect(), model.profile_payloads(),
                      lambda d: d["fetch_id"])


def test_profile_payload_keys(spark, sf_both, model):
    rows = profiling.profile_payload_keys(spark, sf_both).collect()
    expected = model.profile_payload_keys()
    assert_rows_match(rows, expected, lambda d: (d["fetch_id"], d["key"]),
                      columns=["value_type", "item_count", "text_length"])
    for r in rows:
        e = expected[(r.fetch_id, r.key)]["value"]
        assert (r.value is None and e is None) or json.loads(r.value) == e


def test_profile_station_fields(spark, sf_both, model):
    assert_rows_match(profiling.profile_station_fields(spark, sf_both).collect(), model.profile_station_fields(),
                      lambda d: (d["feed_name"], d["field"]), columns=["records_with_field", "types"])


def test_validate_station_records(spark, sf_both, model):
    assert_rows_match(profiling.validate_station_records(spark, sf_both).collect(), model.validate_station_records(),
                      lambda d: (d["fetch_id"], d["position"], d["rule"]))


def test_quarantine_invalid_documents(spark, sf_both, model):
    assert_rows_match(landing.quarantine_invalid_documents(spark, sf_both).collect(), model.quarantine(),
                      lambda d: d["fetch_id"])


def test_latest_fetch_per_feed(spark, sf_both, model):
    assert_rows_match(landing.latest_fetch_per_feed(spark, sf_both).collect(), model.latest_fetch_per_feed(),
                      lambda d: (d["source_name"], d["api_url"]))


def test_append_fetches_to_bronze(spark, sf_both, model):
    assert_rows_match(landing.append_fetches_to_bronze(spark, sf_both).collect(), model.bronze(), lambda d: d["id"])
