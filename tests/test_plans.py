"""Physical plan checks: pushdown, pruning, no Python evaluation, no single-partition windows."""

import re

import pytest

from dockline.plans import availability, episodes, history, landing, reconcile, runs, silver
from dockline.sources.bronze import BRONZE, QUARANTINE, append_bronze
from dockline.sources.store import TableStore
from dockline.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [
    availability.station_empty_full_counts, availability.availability_measures, availability.system_daily_availability,
    episodes.station_outage_intervals, episodes.bike_flow_by_day, history.station_history_scd2,
    reconcile.diff_source_payloads, reconcile.compare_endpoints,
])
def test_jobs_stay_in_the_jvm_and_avoid_single_partitions(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text


def test_feed_filters_reach_the_scan(spark, sf_small):
    df = silver.station_information_kept(tables.feed_fetches(spark, sf_small))
    text = plan_text(df)
    assert "EqualTo(feed_name,station_information)" in text and "EqualTo(source_name,bike-share-json)" in text


def test_bronze_partitions_are_pruned(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    append_bronze(store, tables.feed_fetches(spark, sf_small))
    df = store.read_appended(BRONZE).where("feed_type = 'station_status'").select("id")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(feed_type" in text and "(feed_type#" in text and "station_status" in text


def shuffled_columns(df):
    """The columns that go through an exchange between tasks, as the plan names them."""
    parts = re.split(r"\n\(\d+\) ", plan_text(df))
    return " ".join(p.split("Arguments:")[0] for p in parts if p.startswith("Exchange"))


def test_bodies_are_not_shuffled_by_landing(spark, sf_small, tmp_path, monkeypatch):
    store, written = TableStore(spark, str(tmp_path / "wh")), []
    monkeypatch.setattr(TableStore, "append", lambda self, name, df, parts=None, append=TableStore.append: (
        written.append(df), append(self, name, df, parts)))
    fetches = tables.feed_fetches(spark, sf_small)
    append_bronze(store, fetches.where("fetch_id % 2 = 0"))
    append_bronze(store, fetches)
    assert len(written) == 4 and "fetch_id" in shuffled_columns(written[2])
    for df in [*written, landing.latest_fetch_per_feed(spark, sf_small)]:
        assert not re.search("body|raw_payload", shuffled_columns(df))
    rows = store.read_appended(BRONZE).unionByName(store.read_appended(QUARANTINE), allowMissingColumns=True)
    assert rows.count() == fetches.count()


def test_records_of_a_run_are_not_sent_to_every_task(spark, sf_small):
    """Only runs and capacities are; the planner sizes records by the documents that hold them."""
    text = plan_text(runs.incremental_runs_by_batch(spark, sf_small))
    assert "BroadcastHashJoin Inner BuildLeft" not in text
    assert "rightHint=(strategy=broadcast)" in availability.readings_with_capacity(
        tables.feed_fetches(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
