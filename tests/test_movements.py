"""Movements, estimated trips and the records behind facts, against plain loops."""

import datetime as dt
import random
from collections import defaultdict, deque
from zoneinfo import ZoneInfo, available_timezones

import pytest

from dockline.operators import fifo
from dockline.plans import movements

from .compare import assert_rows_match
from .model import MAIN, Model, load, parse, text


def changes(messages):
    """(system, time, message, station, change) in order, from messages as the model reads them."""
    last, found = {}, []
    for m in sorted(messages, key=lambda m: (m["last_reported"], m["msg_id"])):
        if m["num_bikes_available"] is None:
            continue
        key = m["system_id"], m["station_id"]
        if key in last:
            found.append((m["system_id"], m["last_reported"], m["msg_id"], m["station_id"], m["num_bikes_available"] - last[key]))
        last[key] = m["num_bikes_available"]
    return found


def trips(found):
    """{(system, from, to): [durations]} by moving one bike at a time."""
    under_way, made = defaultdict(deque), defaultdict(list)
    for system, at, _, station, change in found:
        for _ in range(-change):
            under_way[system].append((at, station))
        for _ in range(change):
            if under_way[system]:
                left, start = under_way[system].popleft()
                made[system, start, station].append(at - left)
    return {k: {"trips": len(v), "avg_duration_seconds": sum(v) / len(v)} for k, v in made.items()}


def pair(d):
    return d["system_id"], d["from_station_id"], d["to_station_id"]


def test_estimated_trip_flows(spark, sf_both):
    expected = trips(changes(Model(sf_both).valid_messages()))
    assert expected
    assert_rows_match(movements.estimated_trip_flows(spark, sf_both).collect(), expected, pair)


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_trips_of_random_changes(spark, monkeypatch, block):
    monkeypatch.setattr(fifo, "BLOCK", block)
    draw = random.Random(block)
    rows = [(draw.choice("aab"), i // 3, i, draw.choice("xyz"), draw.choice([-30, -2, -1, 0, 1, 2, 3, 25])) for i in range(400)]
    table = spark.createDataFrame(rows, "system_id string, last_reported bigint, msg_id bigint, station_id string, change bigint")
    assert_rows_match(movements.trip_flows(table).collect(), trips(rows), pair)
    assert movements.trip_flows(table.limit(0)).collect() == []


def test_usage_by_hour_day_month(spark, sf_both):
    newest = {}
    for f in load(sf_both, "feed_fetches"):
        ok, doc = parse(f["body"])
        if ok and f["source_name"] == MAIN and f["feed_name"] == "system_information":
            order = f["fetched_at"], f["fetch_id"]
            system = doc["data"].get("system_id")
            newest[system] = max(newest.get(system, (order, None)), (order, text(doc["data"].get("timezone"))), key=lambda x: x[0])
    names, sums, dates = available_timezones(), defaultdict(int), defaultdict(set)
    for system, at, _, _, change in changes(Model(sf_both).valid_messages()):
        name = newest.get(system, (None, None))[1]
        local = dt.datetime.fromtimestamp(at, ZoneInfo(name if name in names else "UTC"))
        key = system, local.date().replace(day=1), local.isoweekday(), local.hour
        sums[key] += abs(change)
        dates[key].add(local.date())
    assert_rows_match(movements.usage_by_hour_day_month(spark, sf_both).collect(),
                      {k: {"movements": n, "days_observed": len(dates[k])} for k, n in sums.items()},
                      lambda d: (d["system_id"], d["month"], d["day_of_week"], d["hour_of_day"]))


def test_local_hours_over_a_clock_change(spark):
    # 2026-03-29 01:00 UTC: clocks in Rome go from 2 to 3.  2026-10-25 01:00 UTC: they go back from 3 to 2.
    spring, autumn = 1774746000, 1792890000
    rows = [("rome", spring - 1, 1), ("rome", spring, -2), ("rome", autumn - 1, 3), ("rome", autumn, 4), ("none", spring, 5),
            ("blank", spring, 6), ("wrong", spring, 7)]
    zones = spark.createDataFrame([("rome", "Europe/Rome"), ("blank", " "), ("wrong", "Mars/Base")], "system_id string, timezone string")
    table = spark.createDataFrame(rows, "system_id string, last_reported bigint, change bigint")
    got = {(r.system_id, r.month.month, r.hour_of_day): (r.movements, r.days_observed)
           for r in movements.usage_by_local_hour(table, zones).collect()}
    assert got == {("rome", 3, 1): (1, 1), ("rome", 3, 3): (2, 1), ("rome", 10, 2): (7, 1), ("none", 3, 1): (5, 1),
                   ("blank", 3, 1): (6, 1), ("wrong", 3, 1): (7, 1)}
