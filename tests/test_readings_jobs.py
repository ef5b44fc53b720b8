"""Reading-based jobs against the plain-Python model at sf0.01."""


import pytest

from dockline.plans import availability, episodes, history

from .compare import assert_rows_match
from .model import Model


@pytest.fixture(scope="module")
def model(sf_both):
    return Model(sf_both)


def run(job, spark, folder):
    return job(spark, folder).collect()


def test_station_empty_full_counts(spark, sf_both, model):
    assert_rows_match(run(availability.station_empty_full_counts, spark, sf_both),
                      model.station_empty_full_counts(), lambda d: d["station_id"])


def test_availability_measures(spark, sf_both, model):
    assert_rows_match(run(availability.availability_measures, spark, sf_both), model.availability_measures(),
                      lambda d: (d["station_id"], d["last_reported"]))


def test_rebalancing_classification(spark, sf_both, model):
    assert_rows_match(run(availability.rebalancing_classification, spark, sf_both),
                      model.rebalancing_classification(), lambda d: (d["station_id"], d["last_reported"]))


def test_inconsistent_readings(spark, sf_both, model):
    assert_rows_match(run(availability.inconsistent_readings, spark, sf_both), model.inconsistent_readings(),
                      lambda d: (d["station_id"], d["last_reported"]))


def test_station_hourly_profile(spark, sf_both, model):
    assert_rows_match(run(availability.station_hourly_profile, spark, sf_both), model.station_hourly_profile(),
                      lambda d: (d["station_id"], d["hour"]))


def test_peak_offpeak_availability(spark, sf_both, model):
    assert_rows_match(run(availability.peak_offpeak_availability, spark, sf_both),
                      model.peak_offpeak_availability(), lambda d: d["station_id"])


def test_system_daily_availability(spark, sf_both, model):
    assert_rows_match(run(availability.system_daily_availability, spark, sf_both),
                      model.system_daily_availability(), lambda d: (d["system_id"], d["day"]))


def test_ebike_share_by_system(spark, sf_both, model):
    assert_rows_match(run(availability.ebike_share_by_system, spark, sf_both), model.ebike_share_by_system(),
                      lambda d: (d["system_id"], d["day"]))


def test_stale_station_reports(spark, sf_both, model):
    assert_rows_match(run(availability.stale_station_reports, spark, sf_both), model.stale_station_reports(),
                      lambda d: d["station_id"])


def test_new_readings_after_high_water(spark, sf_both, model):
    assert_rows_match(run(availability.new_readings_after_high_water, spark, sf_both),
                      model.new_readings_after_high_water(), lambda d: (d["station_id"], d["last_reported"]))


def test_station_outage_intervals(spark, sf_both, model):
    rows = run(episodes.station_outage_intervals, spark, sf_both)
    assert_rows_match(rows, model.station_outage_intervals(),
                      lambda d: (d["station_id"], int(d["outage_start"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp())))


def test_longest_empty_streak(spark, sf_both, model):
    assert_rows_match(run(episodes.longest_empty_streak, spark, sf_both), model.longest_empty_streak(),
                      lambda d: d["station_id"], columns=["streak_readings", "streak_seconds"])


def test_bike_flow_by_day(spark, sf_both, model):
    assert_rows_match(run(episodes.bike_flow_by_day, spark, sf_both), model.bike_flow_by_day(),
                      lambda d: (d["station_id"], d["day"]))


def test_station_history_scd2(spark, sf_both, model):
    assert_rows_match(run(history.station_history_scd2, spark, sf_both), model.station_history(),
                      lambda d: (d["station_id"], d["valid_from"]))


def test_plan_price_history(spark, sf_both, model):
    assert_rows_match(run(history.plan_price_history, spark, sf_both), model.plan_price_history(),
                      lambda d: (d["plan_id"], d["valid_from"]))
