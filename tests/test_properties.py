"""Properties of the cleaning steps and analyses over generated tables (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import update_where
from tablewright.plans import bookings as bk
from tablewright.plans import housing as hs
from tablewright.sources.schemas import HOUSING

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

sale = st.tuples(
    st.sampled_from(["P1", "P2", "P3"]),
    st.sampled_from([None, "1 A ST, X", "2 B ST, Y", "3 C ST"]),
    st.sampled_from([100, 200]),
    st.sampled_from([dt.date(2014, 1, 1), dt.date(2015, 6, 1)]),
    st.sampled_from(["L1", "L2"]),
    st.sampled_from([None, "Y", "N", "Yes", "no", "y ", "No "]),
)


def _housing(spark, rows):
    full = [
        (i, p, "RES", a, d, price, ref, v, None, None, None, None, None, None, None, None, None, None, None)
        for i, (p, a, price, d, ref, v) in enumerate(rows)
    ]
    return spark.createDataFrame(full, HOUSING)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(sale, min_size=1, max_size=25))
def test_cleaning_steps_are_idempotent(spark, rows):
    df = _housing(spark, rows)
    for step in (hs.fill_address, hs.recode_vacant, hs.deduplicate):
        once = step(df)
        assert _rows(step(once)) == _rows(once)
    assert hs.fill_address(df).count() == df.count()


@SETTINGS
@given(st.lists(sale, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_repartitioning_changes_no_result(spark, rows, parts):
    df = _housing(spark, rows)
    spread = df.repartition(parts, "sale_price")
    assert _rows(hs.clean(spread)) == _rows(hs.clean(df))
    assert _rows(hs.duplicate_report(spread)) == _rows(hs.duplicate_report(df))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=1, max_size=30))
def test_updates_keep_the_row_count(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string")
    out = update_where(df, F.col("k") == 3, {"s": F.lit("z")})
    assert out.count() == df.count()
    assert out.filter("k = 3 AND s <> 'z'").count() == 0


@SETTINGS
@given(st.lists(st.sampled_from(["Direct", "TA/TO", "Corporate", "GDS"]), min_size=1, max_size=40))
def test_channel_shares_add_up_to_100(spark, channels):
    df = spark.createDataFrame([(c,) for c in channels], "distribution_channel string")
    shares = bk.channel_share(df).collect()
    assert abs(sum(r.percentage_of_bookings for r in shares) - 100.0) < 1e-9
    assert sum(r.total_bookings for r in shares) == len(channels)
