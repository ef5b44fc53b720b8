"""Loads that set bad records aside, against a plain check of every record."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockline.functions import casts
from dockline.plans import silver

TRUTH = {"true", "t", "yes", "y", "on", "1", "false", "f", "no", "n", "off", "0"}


def is_int(bits):
    return lambda t: re.fullmatch(r"[+-]?\d+", t.strip()) is not None and -2 ** (bits - 1) <= int(t) < 2 ** (bits - 1)


def is_decimal(precision, scale):
    def check(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
            return False
        return abs(Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)) < 10 ** (precision - scale)
    return check


STATION = {"lat": is_decimal(10, 8), "lon": is_decimal(11, 8), "capacity": is_int(32), "nearby_distance": is_decimal(10, 4),
           "is_charging_station": lambda t: t.strip().lower() in TRUTH, "_ride_code_support": lambda t: t.strip().lower() in TRUTH}
STATUS = {**dict.fromkeys(silver.COUNT_FIELDS, is_int(32)), "last_reported": is_int(64)}
PLAN = {"price": is_decimal(10, 2), "is_taxable": lambda t: t.strip().lower() in TRUTH - {"y", "n"}}
RULES = {"station_information": ("stations", "station_id", STATION), "station_status": ("stations", "station_id", STATUS),
         "system_pricing_plans": ("plans", "plan_id", PLAN)}


def parsed_documents(folder):
    for r in pq.read_table(f"{folder}/feed_fetches.parquet").to_pylist():
        try:
            yield r, json.loads(r["body"], parse_float=lambda t: ("number", t), parse_int=lambda t: ("number", t))
        except ValueError:
            continue


def plain(value):
    if isinstance(value, tuple):
        return value[1]
    return value if value is None or isinstance(value, str) else json.dumps(value)


@pytest.mark.parametrize("type_, strict", [
    ("int", lambda t: casts.strict_int(t, "c")), ("boolean", lambda t: casts.strict_bool(t, "c")), ("taxable", casts.taxable_flag),
    ("decimal(5,2)", lambda t: casts.strict_decimal(t, "c", 5, 2))])
def test_usable_is_what_the_strict_cast_accepts(spark, type_, strict):
    for text in [None, "", " ", "1", " 1 ", "1.0", "999.994", "999.995", "1e2", "yes", "Y", "x", "99999999999"]:
        row = spark.createDataFrame([(text,)], "t string")
        try:
            row.select(strict(F.col("t"))).collect()
            accepted = True
        except Exception:
            accepted = False
        assert row.select(casts.usable(F.col("t"), type_)).first()[0] == accepted, text
