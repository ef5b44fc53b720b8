"""Column expressions: strict casts, measures, rebalancing and calendar attributes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dockline.functions import calendar, casts


def test_strict_int_blank_null_and_values(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("",), ("  ",), (None,), ("-3",)], "t string")
    got = [r[0] for r in df.select(casts.strict_int(F.col("t"), "x")).collect()]
    assert got == [12, 7, None, None, None, -3]


@pytest.mark.parametrize("bad", ["31.0", "abc", "1e3", "99999999999"])
def test_strict_int_fails_on_non_integers(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(Exception):
        df.select(casts.strict_int(F.col("t"), "capacity")).collect()


def test_strict_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("-2.296565125",), ("1.000000005",), ("",)], "t string")
    got = [r[0] for r in df.select(casts.strict_decimal(F.col("t"), "lat", 10, 8)).collect()]
    assert got == [Decimal("-2.29656513"), Decimal("1.00000001"), None]


def test_taxable_words(spark):
    words = ["1", "true", "off", "", None, " Yes ", "0", "F"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = [r[0] for r in df.select(casts.taxable_flag(F.col("t"))).collect()]
    assert got == [1, 1, 0, None, None, 1, 0, 0]
    with pytest.raises(Exception):
        spark.createDataFrame([("maybe",)], "t string").select(casts.taxable_flag(F.col("t"))).collect()


# capacity, bikes, docks, availability_rate, utilization_pct, needed, action
MEASURE_CASES = [
    (47, 32, 14, "0.6809", "0.7021", False, "OK"),
    (20, 0, 20, "0.0000", "0.0000", True, "CRITICAL_EMPTY"),
    (20, 20, 0, "1.0000", "1.0000", True, "CRITICAL_FULL"),
    (20, 0, 0, "0.0000", "1.0000", True, "CRITICAL_EMPTY"),
    (20, 3, 17, "0.1500", "0.1500", True, "ADD_BIKES"),
    (20, 17, 3, "0.8500", "0.8500", True, "REMOVE_BIKES"),
    (20, 4, 16, "0.2000", "0.2000", False, "OK"),
    (20, 3, 3, "0.1500", "0.8500", True, "ADD_BIKES"),
    (0, 0, 0, None, None, False, "CRITICAL_EMPTY"),
    (0, 2, 2, None, None, False, "OK"),
    (32, 1, 33, "0.0313", "-0.0313", True, "ADD_BIKES"),
    (800, 57, 743, "0.0713", "0.0713", True, "ADD_BIKES"),
]


def test_calendar_attributes_utc_and_zone(spark):
    df = spark.createDataFrame([(1771403901,), (1762061400,), (1762065000,)], "s long")
    ts = F.timestamp_seconds(F.col("s"))
    utc = df.select(*[c.alias(n) for n, c in calendar.calendar_columns(ts).items()]).collect()
    assert utc[0].day_of_week == 3 and utc[0].day_name == "Wednesday"
    assert utc[0].hour_of_day == 8 and utc[0].is_morning_peak and utc[0].is_peak_hour
    local = df.select(*[c.alias(n) for n, c in calendar.calendar_columns(ts, "America/Toronto").items()]).collect()
    assert local[0].hour_of_day == 3 and not local[0].is_peak_hour
    assert local[1].hour_of_day == 1 and local[2].hour_of_day == 1
    assert local[0].snapshot_date == dt.date(2026, 2, 18)


def test_calendar_ignores_session_zone(spark):
    df = spark.createDataFrame([(1771403901,)], "s long")
    ts = F.timestamp_seconds(F.col("s"))
    before = df.select(calendar.local_hour(ts), calendar.local_date(ts)).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(calendar.local_hour(ts), calendar.local_date(ts)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_document_validity_edges(spark):
    from dockline.functions.json import with_document
    long_pad = " " * 5000
    texts = ['  \n{"a": 1}\n ', '{"a":1} trailing', '{"a":', '[1, 2]', '"s"', "12", long_pad + '{"b": 2}' + long_pad, ""]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    rows = with_document(df).select(F.col("doc").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False, True, True, True, True, False]


def test_validity_check_agrees_with_parsing(spark):
    from dockline.functions.json import with_document, with_validity
    long_pad = " " * 5000
    # made-up documents, valid and broken
    texts = ['{"a": [1, {"b": null}]}', '{"a": [1, {"b": nul}]}', '{"a":1} x', '[1, 2', '[]', '"x"', '"x', 'true',
             'tru', '12.5', long_pad + '{"b": 2}' + long_pad, '', '  ', '{"a": "\\u00e9"}']
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    both = with_validity(with_document(df), name="v")
    rows = both.select("v", F.col("doc").isNotNull().alias("p")).collect()
    assert [r.v for r in rows] == [r.p for r in rows]
