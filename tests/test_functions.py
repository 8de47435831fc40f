"""Edge cases of the shared value rules. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright import functions as fx
from tablewright.__main__ import  main
from tablewright.operators import delete_where, update_all
from tablewright.plans import housing


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_int_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -1), (2, -2), (3, None)], "g int, x int")
    got = {r.g: r.m for r in df.groupBy("g").agg(fx.int_mean("x").alias("m")).collect()}
    assert got == {1: 1, 2: -1, 3: None}


def test_percent_is_null_on_zero_base(spark):
    got = _one(spark, fx.percent("a", "b"), [(1, 8), (1, 0), (None, 3)], "a int, b int")
    assert got == [12.5, None, None]


def test_week_of_year_starts_on_sunday(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3), dt.date(2020, 12, 31), dt.date(2000, 12, 31)]
    got = _one(spark, fx.week_of_year("d"), [(d,) for d in days], "d date")
    assert got == [1, 1, 2, 53, 54]


def test_week_of_year_matches_day_by_day_count(spark):
    start = dt.date(1999, 12, 25)
    days = [start + dt.timedelta(days=i) for i in range(3000)]
    got = _one(spark, fx.week_of_year("d"), [(d,) for d in days], "d date")
    for d, w in zip(days, got):
        jan1 = dt.date(d.year, 1, 1)
        # Count Sundays after 1 January up to d: each starts a new week.
        sundays = sum(1 for i in range(1, (d - jan1).days + 1) if (jan1 + dt.timedelta(days=i)).weekday() == 6)
        assert w == 1 + sundays, d


def test_count_text(spark):
    rows = [(" 2 ",), ("",), ("2.0",), ("NA",), (" ",), (None,)]
    got = _one(spark, fx.count_text("s"), rows, "s string")
    ok = _one(spark, fx.count_text_readable("s"), rows, "s string")
    assert got == [2, 0, None, None, 0, None]
    assert ok == [True, True, False, False, True, False]


def test_is_numeric(spark):
    rows = [("12",), ("-1.5",), ("1e3",), ("",), ("$",), ("NaN",), (None,)]
    assert _one(spark, fx.is_numeric("s"), rows, "s string") == [1, 1, 1, 0, 0, 0, 0]


def test_signed_integer(spark):
    rows = [(" 12 ",), ("-3",), ("+4",), ("12e3",), ("1.5",), ("n/a",), ("",), (None,)]
    assert _one(spark, fx.signed_integer("s"), rows, "s string") == [12, -3, 4, None, None, None, None, None]


def test_concat_rules(spark):
    rows = [("a", " ", None)]
    assert _one(spark, fx.concat_skip_null("a", "b", "c"), rows, "a string, b string, c string") == ["a "]
    assert _one(spark, fx.concat_keep_null("a", "b", "c"), rows, "a string, b string, c string") == [None]


def test_split_at_first_comma(spark):
    df = spark.createDataFrame([("1 A ST, X, Y",), ("1 A ST",), (None,)], "property_address string")
    got = [tuple(r) for r in housing.split_property_address(df).select("property_split_address", "property_split_city").collect()]
    assert got == [("1 A ST", " X, Y"), ("1 A ST", None), (None, None)]


def test_owner_address_parts(spark):
    rows = [("a, b, c",), ("b, c",), ("1 N. OAK, b, c",), ("a,b,c,d,e",), (None,)]
    df = housing.split_owner_address(spark.createDataFrame(rows, "owner_address string"))
    got = [tuple(r) for r in df.select("owner_split_address", "owner_split_city", "owner_split_state").collect()]
    assert got == [("a", " b", " c"), (None, "b", " c"), (" OAK", " b", " c"), (None, None, None), (None, None, None)]


def test_recode_vacant(spark):
    df = spark.createDataFrame([("y ",), ("No",), ("maybe",), (None,), ("N",), ("no",)], "sold_as_vacant string")
    got = [r[0] for r in housing.recode_vacant(df).collect()]
    assert got == ["Yes", "No", "maybe", None, "No", "no"]
    again = [r[0] for r in housing.recode_vacant(housing.recode_vacant(df)).collect()]
    assert again == got


def test_date_from_parts(spark):
    rows = [("2021", "february", 30), ("2021", " MARCH ", 3), ("2020", "February", 29), ("x", "May", 1), ("2021", "Foo", 1), ("2021", "April", 31)]
    got = _one(spark, fx.date_from_parts("y", "m", "d"), rows, "y string, m string, d int")
    assert got == [None, dt.date(2021, 3, 3), dt.date(2020, 2, 29), None, None, None]


def test_assignments_read_the_old_row(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert tuple(update_all(df, {"a": F.col("b"), "b": F.col("a")}).first()) == (2, 1)


def test_delete_keeps_rows_whose_test_is_unknown(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert sorted(delete_where(df, F.col("x") == 1).collect(), key=repr) == sorted([(2,), (None,)], key=repr)


def test_total_pay_does_not_overflow(spark):
    from tablewright.plans import staff

    pay = spark.createDataFrame([(1, "a", 2147483647), (2, "b", 1)], "employee_id bigint, job_title string, salary int")
    assert staff.total_pay(pay).first()[0] == 2147483648


def test_command_line_continues_a_stored_table(spark, odd_tables, tmp_path, capsys):
    store = str(tmp_path / "current")
    for _ in range(2):
        main(["bookings.status_upsert", odd_tables, "--store", store, "--output", str(tmp_path / "out")])
    with pytest.raises(SystemExit):
        main(["bookings.clean", odd_tables, "--store", store])
    stored = spark.read.parquet(f"{store}/current").drop("bucket")
    assert stored.count() == stored.select("booking_id").distinct().count() == spark.read.parquet(str(tmp_path / "out")).count()


def test_read_table_strips_column_names(spark, tmp_path):
    from tablewright.sources import read_table

    df = spark.createDataFrame([(1, "p")], "`unique_id ` bigint, ` parcel_id` string")
    df.write.parquet(str(tmp_path / "housing.parquet"))
    got = read_table(spark, str(tmp_path), "housing")
    assert got.columns == ["unique_id", "parcel_id"]
    assert tuple(got.first()) == (1, "p")


def test_null_default_keeps_the_value_type(spark):
    got = _one(spark, fx.null_default("s", 0, "string"), [("",), (None,)], "s string")
    assert got == ["", "0"]
