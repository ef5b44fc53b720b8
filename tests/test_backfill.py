"""The backfill against loads that really run one after another."""

import json

import pyarrow.parquet as pq

from dockline.plans import backfill
from dockline.plans.readings import readings
from dockline.sources import tables
from dockline.sources.store import TableStore


def number(value):
    return None if value is None or str(value).strip() == "" else int(value)


def loaded_and_recorded(folder):
    """({stored (station, time)}, {recorded (station, time): (fetch, bikes, docks)}), run by run."""
    runs, recorded = {}, {}
    for r in sorted(pq.read_table(f"{folder}/feed_fetches.parquet").to_pylist(), key=lambda r: r["fetch_id"]):
        records = runs.setdefault(r["load_batch_id"], [])
        if (r["feed_name"], r["source_name"]) != ("station_status", "bike-share-json"):
            continue
        try:
            stations = json.loads(r["body"])["data"]["stations"]
        except ValueError:
            continue
        for position, s in enumerate(stations):
            order, time = (r["fetched_at"], r["fetch_id"], position), number(s.get("last_reported"))
            records.append((order, s["station_id"], time))
            if time is not None and order > recorded.get((s["station_id"], time), ((order[0].min.replace(tzinfo=order[0].tzinfo),),))[0]:
                recorded[s["station_id"], time] = (order, r["fetch_id"], number(s.get("num_bikes_available")), number(s.get("num_docks_available")))
    silver, fact = {}, {}
    for records in runs.values():
        for order, station, time in records:
            if station not in silver or order > silver[station][0]:
                silver[station] = (order, time)
        mark = max((t for _, t in fact), default=-1)
        fact.update({(station, t): 1 for station, (_, t) in silver.items() if t is not None and t > mark})
    return set(fact), {k: v[1:] for k, v in recorded.items()}


def test_backfill_adds_what_runs_left_out(spark, sf_both):
    stored, recorded = loaded_and_recorded(sf_both)
    rows = backfill.backfill_missed_facts(spark, sf_both).collect()
    got = {(r.station_id, r.last_reported): (r.fetch_id, r.num_bikes_available, r.num_docks_available) for r in rows}
    assert len(got) == len(rows) > 0 and got == {k: v for k, v in recorded.items() if k not in stored}


def test_a_second_backfill_adds_nothing(spark, sf_small, tmp_path):
    store, recorded = TableStore(spark, str(tmp_path)), readings(tables.feed_fetches(spark, sf_small))
    first = backfill.add_missing_readings(store, recorded).count()
    assert first > 0 and backfill.add_missing_readings(store, recorded).count() == 0
    assert store.read_appended(backfill.STORED).count() == first
