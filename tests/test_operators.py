"""Operators on small rows built by the tests, including odd rows (NULL keys, ties, repeats)."""

import datetime as dt
import random

import pyarrow.parquet as pq
from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockline.operators.jsondiff import json_diff
from dockline.operators.keys import assign_keys
from dockline.operators.latest import latest_per_key
from dockline.operators.sequence import carry_forward, neighbour_values
from dockline.operators.upsert import upsert

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def test_latest_per_key_orders_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 5, "x"), ("a", 2, 1, "y"), ("a", 2, 3, "z"), (None, 1, 1, "n1"), (None, 3, 0, "n2"), ("b", 1, 1, None)],
        "k string, o1 int, o2 int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["o1", "o2"]).collect()}
    assert got == {"a": "z", None: "n2", "b": None}


def test_upsert_overwrites_with_nulls_and_keeps_absent(spark):
    run1, run2 = T0, T0 + dt.timedelta(days=1)
    first = upsert(None, spark.createDataFrame([("s1", "Main St"), ("s2", "Side St")], "id string, address string"),
                   ["id"], run1)
    second = upsert(first, spark.createDataFrame([("s1", None), ("s3", "New St")], "id string, address string"),
                    ["id"], run2)
    rows = {r.id: r for r in second.collect()}
    assert rows["s1"].address is None
    assert rows["s1"].created_at.replace(tzinfo=UTC) == run1 and rows["s1"].updated_at.replace(tzinfo=UTC) == run2
    assert rows["s2"].address == "Side St" and rows["s2"].updated_at.replace(tzinfo=UTC) == run1
    assert rows["s3"].created_at.replace(tzinfo=UTC) == run2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "dd", "e"]), st.integers(0, 10 ** 6)), min_size=1,
                max_size=60, unique=True), st.integers(0, 1000))
def test_assign_keys_equals_global_row_number(spark, rows, start):
    df = spark.createDataFrame(rows, "k string, t long")
    got = assign_keys(df, "key", ["k", "t"], start)
    want = df.withColumn("key", F.row_number().over(Window.orderBy("k", "t")) + start)
    assert sorted(map(tuple, got.select("k", "t", "key").collect())) == sorted(map(tuple, want.collect()))


def _brute_neighbours(rows):
    out = {}
    by = {}
    for k, o, v in rows:
        by.setdefault(k, []).append((o, v))
    for k, items in by.items():
        items.sort()
        for i, (o, v) in enumerate(items):
            prev = items[i - 1][1] if i > 0 else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            out[(k, o)] = (prev, i > 0, nxt, i + 1 < len(items))
    return out


def test_neighbour_values_across_day_buckets(spark):
    rng = random.Random(3)
    rows = list({(rng.choice("xyz"), rng.randrange(0, 10 * 86400), rng.randrange(0, 50)) for _ in range(400)})
    rows = list({(k, o): (k, o, v) for k, o, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, o long, v int").withColumn("b", F.floor(F.col("o") / 86400))
    prev = neighbour_values(df, ["k"], ["o"], ["v"], "b", "previous", "p_")
    both = neighbour_values(prev, ["k"], ["o"], ["v"], "b", "next", "n_")
    want = _brute_neighbours(rows)
    for r in both.collect():
        assert (r.p_v, r.p_exists, r.n_v, r.n_exists) == want[(r.k, r.o)]


def test_carry_forward_over_empty_buckets(spark):
    rows = [("k", 0, 1), ("k", 86400 * 1 + 5, None), ("k", 86400 * 3, None), ("k", 86400 * 3 + 1, 7),
            ("k", 86400 * 5, None), ("j", 10, None)]
    df = spark.createDataFrame(rows, "k string, o long, v int").withColumn("b", F.floor(F.col("o") / 86400))
    got = {(r.k, r.o): r.c for r in carry_forward(df, ["k"], ["o"], "v", "b", "c").collect()}
    assert got == {("k", 0): 1, ("k", 86405): 1, ("k", 259200): 1, ("k", 259201): 7, ("k", 432000): 7, ("j", 10): None}


def _diff(spark, left, right):
    df = spark.createDataFrame([(left, right)], "l string, r string").select(
        F.lit(1).alias("id"), F.parse_json("l").alias("left"), F.parse_json("r").alias("right"))
    return sorted((r.path, r.left_value, r.right_value) for r in json_diff(df, ["id"]).collect())


def test_json_diff_cases(spark):
    assert _diff(spark, '{"a":1}', '{"a":1.0}') == [("a", "1", "1.0")]
    assert _diff(spark, '{"a":[1,2]}', '{"a":[1]}') == [("a", "[1,2]", "[1]")]
    assert _diff(spark, '{"a":[1,2]}', '{"a":[1,3]}') == [("a[1]", "2", "3")]
    assert _diff(spark, '{"a":true}', '{"a":1}') == [("a", "true", "1")]
    assert _diff(spark, '{"a":null, "b":2}', '{"b":2, "c":{"d":1}}') == [("a", "null", None), ("c", None, '{"d":1}')]
    assert _diff(spark, '{"x": {"y": [ {"z": 1} ]}}', '{"x":{"y":[{"z":1}]}}') == []
    assert _diff(spark, '[1]', '{"a":1}') == [("", "[1]", '{"a":1}')]


def test_json_diff_keeps_number_types_apart_among_mixed_numbers(spark):
    left = '{"x":[{"c":20},{"c":1},{"c":1.5}]}'
    assert _diff(spark, left, left.replace("20", "20.0")) == [("x[0].c", "20", "20.0")]


def test_json_diff_tells_numbers_apart_within_list_items(spark):
    cases = [('{"x":[{"c":[1,1.0],"d":2}]}', '{"x":[{"c":[1.0,1],"d":2}]}', ["x[0].c[0]", "x[0].c[1]"]),
             ('{"x":[[{"c":1},{"c":1.0}]]}', '{"x":[[{"c":1.0},{"c":1}]]}', ["x[0][0].c", "x[0][1].c"]),
             ('{"x":[{"c":["a",1,1.0]}]}', '{"x":[{"c":["a",1.0,1]}]}', ["x[0].c[1]", "x[0].c[2]"]),
             ('{"x":[{"c":1e0,"d":[]}]}', '{"x":[{"c":1.0,"d":[]}]}', []),
             ('{"a]":null,"b]":1,"x":[null,"1"]}', '{"b]":1,"x":[null,1]}', ["a]", "x[1]"])]
    pairs = spark.createDataFrame([(i, left, right) for i, (left, right, _) in enumerate(cases)], "id int, l string, r string").select(
        "id", F.parse_json("l").alias("left"), F.parse_json("r").alias("right"))
    found = sorted((r.id, r.path) for r in json_diff(pairs, ["id"]).collect())
    assert found == [(i, path) for i, (_, _, paths) in enumerate(cases) for path in paths]


def test_json_diff_opens_no_equal_list_item(spark):
    from dockline.operators import jsondiff
    item = '{"id":"7","types":{"ebike":2,"rate":0.5},"groups":["a","b"]}'
    df = spark.createDataFrame([("x[0]", item, item), ("x[1]", item, item.replace("2", "3"))], "path string, l string, r string")
    nodes = df.select(F.lit(1).alias("id"), "path", F.parse_json("l").alias("_l"), F.parse_json("r").alias("_r"), F.lit(False).alias("_done"))
    assert sorted(r.path for r in jsondiff._open_level(nodes, ["id"]).collect()) == ["x[1].groups", "x[1].id", "x[1].types"]


def test_json_diff_of_deep_values(spark):
    def nested(depth, value):
        return '{"k":' * depth + value + "}" * depth

    assert _diff(spark, nested(14, "[1,2]"), nested(14, "[1, 2]")) == []
    assert _diff(spark, nested(20, "[1]"), nested(20, "[2]")) == [(".".join(["k"] * 20) + "[0]", "1", "2")]


def test_json_diff_takes_the_members_of_an_object_once(spark):
    from dockline.operators import jsondiff
    df = spark.sql("""select 1 as id, '' as path, parse_json('{"a":1}') as _l, parse_json('{"a":2}') as _r, false as _done""")
    plan = jsondiff._open_level(df.repartition(2), ["id"])._jdf.queryExecution().analyzed().toString()
    assert "element_at(" in plan and "element_at(try_variant_get" not in plan


def test_sequences_without_a_key(spark):
    rows = [(None, day, 10 * day if day != 1 else None) for day in range(4)]
    df = spark.createDataFrame(rows, "k string, day int, v int")
    got = neighbour_values(df, ["k"], ["day"], ["v"], "day").orderBy("day").collect()
    assert [(r.prev_v, r.prev_exists) for r in got] == [(None, False), (0, True), (None, True), (20, True)]
    assert [r.c for r in carry_forward(df, ["k"], ["day"], "v", "day", "c").orderBy("day").collect()] == [0, 0, 20, 30]


def test_keys_split_whatever_values_share(spark):
    df = spark.range(20_000).selectExpr("if(id % 3 = 0, null, concat('same-long-prefix-', id)) AS k", "id AS t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = assign_keys(df, "key", ["k", "t"], 7)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert keyed.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first() == (8, 20_007, 20_000)
    assert keyed.where("k IS NULL").agg(F.max("key")).first()[0] == 7 + 6667
    ranges = [pq.read_metadata(path.removeprefix("file:")).num_rows for path in keyed.inputFiles()]
    assert sum(ranges) == 20_000 and max(ranges) < 20_000 / 4
