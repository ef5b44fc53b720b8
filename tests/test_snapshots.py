"""Snapshots, versions as of a reading, weekly use, landed documents and fact keys, against plain loops."""

import datetime as dt
import json
from collections import defaultdict

from dockline.plans import reconcile, snapshots
from dockline.plans.availability import station_capacity
from dockline.plans.history import station_versions
from dockline.plans.messages import valid_messages
from dockline.plans.readings import readings
from dockline.sources import tables

from .compare import assert_rows_match

UTC = dt.timezone.utc
HALF_DAY = 12 * 3600


def by_station(rows):
    grouped = defaultdict(list)
    for r in rows:
        grouped[r.station_id].append(r)
    return grouped


def reported(spark, folder):
    rows = readings(tables.feed_fetches(spark, folder)).where("last_reported is not null")
    return by_station(rows.select("station_id", "last_reported", "num_bikes_available", "status").collect())


def test_station_snapshots(spark, sf_both):
    expected = {}
    for station, rows in reported(spark, sf_both).items():
        rows.sort(key=lambda r: r.last_reported)
        at = -(-rows[0].last_reported // HALF_DAY) * HALF_DAY
        while True:
            r = [x for x in rows if x.last_reported <= at][-1]
            when = dt.datetime.fromtimestamp(at, UTC)
            expected[station, when] = {"last_reported": r.last_reported, "num_bikes_available": r.num_bikes_available,
                                       "status": r.status, "age_seconds": at - r.last_reported}
            if at >= rows[-1].last_reported:
                break
            at += HALF_DAY
    assert_rows_match(snapshots.station_snapshots_12h(spark, sf_both).collect(), expected,
                      lambda d: (d["station_id"], d["snapshot_at"]))


def test_station_versions_as_of(spark, sf_both):
    versions = by_station(station_versions(tables.feed_fetches(spark, sf_both)).selectExpr(
        "*", "unix_micros(valid_from) / 1e6 as a", "unix_micros(valid_to) / 1e6 as b").collect())
    expected = {}
    for station, rows in reported(spark, sf_both).items():
        for r in rows:
            fits = [v for v in versions.get(station, []) if station is not None and v.a <= r.last_reported < v.b]
            assert len(fits) <= 1
            expected[station, r.last_reported] = {
                c: fits[0][c] if fits else None for c in ("valid_from", "capacity", "physical_configuration", "station_name")}
    assert_rows_match(snapshots.station_versions_as_of(spark, sf_both).collect(), expected,
                      lambda d: (d["station_id"], d["last_reported"]))


def test_station_usage_ranking(spark, sf_small):
    messages = {r.msg_id: r for r in valid_messages(tables.station_messages(spark, sf_small)).collect()
                if r.num_bikes_available is not None}
    capacity = {r.station_id: r.capacity for r in station_capacity(tables.feed_fetches(spark, sf_small)).collect()}
    sequences, moved = defaultdict(list), defaultdict(int)
    for r in sorted(messages.values(), key=lambda r: (r.last_reported, r.msg_id)):
        sequences[r.system_id, r.station_id].append(r)
    for (system, station), rows in sequences.items():
        for a, b in zip(rows, rows[1:]):
            day = dt.datetime.fromtimestamp(b.last_reported, UTC).date()
            if capacity.get(station):
                moved[system, station, day - dt.timedelta(day.weekday())] += abs(b.num_bikes_available - a.num_bikes_available)
    expected = {}
    for (system, station, week), n in moved.items():
        others = [m / capacity[k[1]] for k, m in moved.items() if k[0] == system and k[2] == week]
        expected[system, station, week] = {"movements": n, "movements_per_dock": n / capacity[station], "stations_ranked": len(others),
                                           "usage_rank": 1 + sum(o > n / capacity[station] for o in others)}
    assert expected
    assert_rows_match(snapshots.station_usage_ranking(spark, sf_small).collect(), expected,
                      lambda d: (d["system_id"], d["station_id"], d["week_start"]))


def parsed(text):
    try:
        return json.loads(text), True
    except (TypeError, ValueError):
        return None, False


def test_landing_completeness(spark, sf_both):
    newest, expected = {}, {}
    for m in tables.feed_manifests(spark, sf_both).collect():
        key, (doc, _) = (m.load_batch_id, m.source_name), parsed(m.doc)
        if m.source_name != "open-data-catalog" and isinstance(doc, dict):
            newest[key] = max(newest.get(key, ((m.written_at, m.manifest_id), doc)), ((m.written_at, m.manifest_id), doc), key=lambda x: x[0])
    blank = {"claimed": None, "documents": 0, "valid_documents": 0}
    for key, (_, doc) in newest.items():
        for feed, entry in (doc.get("feeds") or {}).items():
            if feed != "gbfs":
                expected[*key, feed] = {**blank, "claimed": bool((entry or {}).get("has_data"))}
    for f in tables.feed_fetches(spark, sf_both).collect():
        if f.source_name != "open-data-catalog" and f.feed_name != "gbfs":
            row = expected.setdefault((f.load_batch_id, f.source_name, f.feed_name), dict(blank))
            row["documents"] += 1
            row["valid_documents"] += parsed(f.body)[1]
    for row in expected.values():
        row["status"] = ("MISSING" if row["claimed"] and not row["valid_documents"] else
                         "UNREPORTED" if row["valid_documents"] and not row["claimed"] else "OK")
    assert_rows_match(reconcile.landing_completeness(spark, sf_both).collect(), expected,
                      lambda d: (d["load_batch_id"], d["source_name"], d["feed_name"]))
