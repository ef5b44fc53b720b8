"""Jobs whose output is not fixed: forecasts, transfer plans and clusters, checked by their laws."""

import math
from collections import defaultdict

import pytest

from dockline.plans import forecasting, rebalancing, spatial

from .model import Model


@pytest.fixture(scope="module")
def model(sf_query):
    return Model(sf_query)


def test_forecast_station_empty_beats_or_matches_persistence(spark, sf_query, model):
    forecast = forecasting.forecast_station_empty(spark, sf_query)
    assert not any("feed_fetches" in file for file in forecast.inputFiles())  # the model reads stored features
    rows = forecast.collect()
    stations = {r["station_id"] for r in model.readings_with_capacity()
                if r["num_bikes_available"] is not None and r["capacity"]}
    assert {r.station_id for r in rows} == stations
    assert all(0.0 <= r.p_empty <= 1.0 for r in rows)
    held, base = rows[0].holdout_accuracy, rows[0].baseline_accuracy
    assert held >= base, (held, base)


def test_hourly_demand_forecast_shape_and_error(spark, sf_query):
    rows = forecasting.hourly_demand_forecast(spark, sf_query).collect()
    per_station = defaultdict(list)
    for r in rows:
        per_station[r.station_id].append(r)
    for rs in per_station.values():
        assert sorted(r.horizon for r in rs) == list(range(1, 25))
        hours = sorted(r.forecast_hour for r in rs)
        assert all((b - a).total_seconds() == 3600 for a, b in zip(hours, hours[1:]))
        assert all(math.isfinite(r.predicted_change) for r in rs)
    assert rows[0].holdout_mae < rows[0].baseline_mae


def test_transfer_plan_moves_what_is_needed_and_available(spark, sf_query):
    from dockline.sources import tables
    fetches = tables.feed_fetches(spark, sf_query)
    plan = rebalancing.rebalancing_transfer_plan(spark, sf_query).collect()
    status = {r.station_id: r for r in rebalancing.latest_status(fetches).collect()}
    from dockline.plans.silver import station_information_kept
    cap = {r.station_id: r.capacity for r in station_information_kept(fetches).collect()}
    need, give = defaultdict(int), defaultdict(int)
    for sid, s in status.items():
        c = cap.get(sid)
        if c is None or s.bikes is None:
            continue
        target = c // 2
        low_b = c > 0 and s.bikes * 5 < c
        low_d = c > 0 and s.docks is not None and s.docks * 5 < c
        if s.bikes == 0 or (s.docks != 0 and low_b):
            need[(s.system_id, sid)] = max(target - s.bikes, 0)
        elif s.docks == 0 or low_d:
            give[(s.system_id, sid)] = max(s.bikes - target, 0)
    moved_in, moved_out = defaultdict(int), defaultdict(int)
    per_system = defaultdict(int)
    for r in plan:
        assert r.bikes > 0 and r.distance_m >= 0
        moved_in[(r.system_id, r.to_station_id)] += r.bikes
        moved_out[(r.system_id, r.from_station_id)] += r.bikes
        per_system[r.system_id] += r.bikes
    for k, v in moved_in.items():
        assert v <= need[k]
    for k, v in moved_out.items():
        assert v <= give[k]
    systems = {k[0] for k in list(need) + list(give)}
    for sys_id in systems:
        total_need = sum(v for k, v in need.items() if k[0] == sys_id)
        total_give = sum(v for k, v in give.items() if k[0] == sys_id)
        assert per_system[sys_id] == min(total_need, total_give)


def test_station_location_clusters(spark, sf_query, model):
    rows = spatial.station_location_clusters(spark, sf_query).collect()
    located = model.located()
    assert sorted(r.station_id for r in rows) == sorted(located)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.cluster_id] += 1
        assert r.distance_to_centre_m >= 0
    assert all(r.cluster_size == sizes[r.cluster_id] for r in rows)
