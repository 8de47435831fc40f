"""Malformed text fails a job under either ANSI setting; order and single-row rules on small tables."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions import date_or_fail, integer_or_fail
from tablewright.operators.mutations import fill_from_group
from tablewright.plans import bookings


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_integers_and_dates_convert(spark, ansi):
    df = spark.createDataFrame([("12", "2021-03-05"), (" -3 ", None), (None, "2020-02-29")], "n string, d string")
    rows = df.select(integer_or_fail("n"), date_or_fail("d").cast("string")).collect()
    assert [tuple(r) for r in rows] == [(12, "2021-03-05"), (-3, None), (None, "2020-02-29")]


@pytest.mark.parametrize("convert, text", [
    (integer_or_fail, "n/a"), (integer_or_fail, "1.5"), (date_or_fail, "2021-03-05 junk"), (date_or_fail, "2021"),
    (date_or_fail, "2021-02-30"),
])
def test_malformed_text_fails(spark, ansi, convert, text):
    with pytest.raises(Exception, match="not a|no such day"):
        spark.createDataFrame([(text,)], "t string").select(convert("t")).collect()


def test_only_rows_without_a_value_are_filled(spark):
    rows = [(i, "p", None if i % 50 == 0 else f"a{i % 7}") for i in range(1, 1001)] + [(0, None, None)]
    df = spark.createDataFrame(rows, "id int, parcel string, address string")
    got = {r.id: r.address for r in fill_from_group(df, "address", ["parcel"]).collect()}
    assert got == {i: a or ("a0" if p else None) for i, p, a in rows}


def test_repeat_guest_share(spark):
    rows = [("City Hotel", "Direct", 1, 1), ("CITY HOTEL ", "Direct", 1, 0), ("City Hotel", "Direct", 0, 1), ("Resort Hotel", "Groups", 0, 0)]
    df = spark.createDataFrame(rows, "hotel string, market_segment string, is_repeated_guest int, is_canceled int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in bookings.repeat_guest_share(df).collect()}
    assert got[("CITY HOTEL", "Direct", 3, 2)] == (pytest.approx(200 / 3), 50.0)
    assert got[("RESORT HOTEL", "Groups", 1, 0)] == (0.0, None)


def test_ranked_lists_come_in_order(spark):
    rows = [(a, "City Hotel", i % 2, float(10 * a + i)) for a in (3, 1, 2) for i in range(a)]
    df = spark.createDataFrame(rows, "agent bigint, country string, is_canceled int, adr double").repartition(3)
    rates = [r.cancellation_rate for r in bookings.cancel_by_agent(df).collect()]
    assert rates == sorted(rates, reverse=True) and len(set(rates)) > 1
    assert [r.agent for r in bookings.sales_by_agent(df).collect()] == [3, 2, 1]
    peaks = df.withColumn("country", F.col("agent").cast("string"))
    assert [r.country for r in bookings.peak_rate_by_country(peaks).collect()] == ["3", "2", "1"]
