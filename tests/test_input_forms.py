"""Inputs in other forms than one well-formed file: folders, trailing text, empty results, late versions."""

import os

import pytest
from pyspark.sql import functions as F

from dockline.functions.json import with_document, with_validity
from dockline.sources.store import TableStore
from dockline.streaming import jobs


def test_stream_reads_a_folder_in_any_order(spark, sf_small, tmp_path):
    messages = spark.read.parquet(os.path.join(sf_small, "station_messages.parquet"))
    table = str(tmp_path / "station_messages.parquet")
    day = F.date_format("received_at", "yyyyMMdd").cast("int") % 3
    for part in (2, 1, 0):
        messages.where(day == part).coalesce(1).write.mode("append").parquet(table)
    found = {r.msg_id for r in jobs.stream_dedup_messages(spark, str(tmp_path)).collect()}
    assert found == {r.msg_id for r in messages.select("msg_id").distinct().collect()}


@pytest.mark.parametrize("body, whole", [
    ('{"a":1}', True), (' [1, {"b": 2}] ', True), ('"x"', True), ("12", True), ("null", True),
    ('{"a":1}{"b":2}', False), ("1 2", False), ("1,2", False), ("[1],[2]", False), ('{"a":1},"y":{"b":2}', False), ('{"a":1', False)])
def test_only_whole_documents_are_valid(spark, body, whole):
    row = with_validity(with_document(spark.createDataFrame([(body,)], "body string"))).selectExpr("doc IS NOT NULL AS doc", "valid").first()
    assert (row.doc, row.valid) == (whole, whole)


def test_an_appended_table_without_rows_keeps_its_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.range(0).withColumn("day", F.lit("x")), ["day"])
    assert store.read_appended("t").columns == ["id", "day"] and store.read_appended("t").count() == 0
    store.append("t", spark.range(2).withColumn("day", F.lit("x")), ["day"])
    assert store.read_appended("t").count() == 2
