"""Live message jobs (streaming and approximate) against the plain-Python model at sf0.01."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from dockline.plans import messages
from dockline.streaming import jobs

from .compare import assert_rows_match
from .model import Model

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def model(sf_both):
    return Model(sf_both)


def epoch(ts):
    return int(ts.replace(tzinfo=UTC).timestamp())


def test_stream_dedup_messages(spark, sf_both, model):
    rows = jobs.stream_dedup_messages(spark, sf_both).collect()
    expected = {m["msg_id"]: m for m in model.messages()}
    assert_rows_match(rows, expected, lambda d: d["msg_id"])


def test_stream_latest_station_state(spark, sf_both, model):
    assert_rows_match(jobs.stream_latest_station_state(spark, sf_both).collect(),
                      model.stream_latest_station_state(), lambda d: d["station_id"])


def test_stream_latest_station_state_restart_keeps_state(spark, sf_both, tmp_path):
    root = str(tmp_path / "latest")
    first = {r.station_id: r for r in jobs.stream_latest_station_state(spark, sf_both, root=root).collect()}
    again = {r.station_id: r for r in jobs.stream_latest_station_state(spark, sf_both, root=root).collect()}
    assert first == again


def test_stream_silver_status_upsert(spark, sf_both, model):
    assert_rows_match(jobs.stream_silver_status_upsert(spark, sf_both).collect(),
                      model.stream_silver_status_upsert(), lambda d: d["station_id"])


def test_stream_availability_windows(spark, sf_both, model):
    assert_rows_match(jobs.stream_availability_windows(spark, sf_both).collect(),
                      model.stream_availability_windows(), lambda d: (d["station_id"], epoch(d["window_start"])))


def test_stream_rebalancing_alerts(spark, sf_both, model):
    assert_rows_match(jobs.stream_rebalancing_alerts(spark, sf_both).collect(), model.stream_rebalancing_alerts(),
                      lambda d: d["msg_id"])


def test_stream_late_messages(spark, sf_both, model):
    assert_rows_match(jobs.stream_late_messages(spark, sf_both).collect(), model.stream_late_messages(),
                      lambda d: d["msg_id"])


def test_stream_invalid_messages(spark, sf_both, model):
    assert_rows_match(jobs.stream_invalid_messages(spark, sf_both).collect(), model.stream_invalid_messages(),
                      lambda d: d["msg_id"])


def test_stream_system_minute_counts(spark, sf_both, model):
    assert_rows_match(jobs.stream_system_minute_counts(spark, sf_both).collect(),
                      model.stream_system_minute_counts(), lambda d: (d["system_id"], epoch(d["minute"])))


def test_stream_enriched_readings(spark, sf_both, model):
    assert_rows_match(jobs.stream_enriched_readings(spark, sf_both).collect(), model.stream_enriched_readings(),
                      lambda d: d["msg_id"])


def test_approx_distinct_stations_within_five_percent(spark, sf_both, model):
    rows = messages.approx_distinct_stations_per_day(spark, sf_both).collect()
    exact = defaultdict(set)
    for m in __import__("tests.model", fromlist=["load"]).load(sf_both, "station_messages"):
        exact[(m["system_id"], m["received_at"].date())].add(m["station_id"])
    assert {(r.system_id, r.day) for r in rows} == set(exact)
    for r in rows:
        n = len(exact[(r.system_id, r.day)])
        assert abs(r.distinct_stations - n) <= 0.05 * n


def test_approx_bike_quantiles_rank_error(spark, sf_both, model):
    values = defaultdict(list)
    for m in model.valid_messages():
        if m["num_bikes_available"] is not None:
            values[m["station_id"]].append(m["num_bikes_available"])
    rows = messages.approx_bike_quantiles(spark, sf_both).collect()
    assert {r.station_id for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.station_id])
        n = len(v)
        assert r.readings == n
        for q, got in ((0.5, r.p50_bikes), (0.9, r.p90_bikes)):
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitter_stations(spark, sf_both, model):
    counts = Counter(m["station_id"] for m in model.messages())
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    rows = messages.heavy_hitter_stations(spark, sf_both).collect()
    assert len(rows) == 10
    for r in rows:
        assert abs(r.messages - counts[r.station_id]) <= 0.001 * total
        assert counts[r.station_id] >= tenth - 0.002 * total
    big = {s for s, c in counts.items() if c > total / 10}
    assert big <= {r.station_id for r in rows}


def test_sample_messages_by_system(spark, sf_both, model):
    rows = messages.sample_messages_by_system(spark, sf_both).collect()
    ids = [r.msg_id for r in rows]
    assert len(ids) == len(set(ids))
    population = Counter(m["system_id"] for m in model.messages())
    drawn = Counter(r.system_id for r in rows)
    for sys_id, n in population.items():
        assert abs(drawn[sys_id] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    again = {r.msg_id for r in messages.sample_messages_by_system(spark, sf_both).collect()}
    assert again == set(ids)


def test_stream_dedup_restart_writes_nothing_twice(spark, sf_small, tmp_path):
    root = str(tmp_path / "dedup")
    first = sorted(r.msg_id for r in jobs.stream_dedup_messages(spark, sf_small, root=root).collect())
    again = sorted(r.msg_id for r in jobs.stream_dedup_messages(spark, sf_small, root=root).collect())
    assert first == again and len(first) == len(set(first))
