"""Jobs whose exact rows are open: checked by the properties their results must have."""

import importlib
import os
from glob import glob
from importlib import resources
from itertools import pairwise

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.jobs import bookings as jobs
from tablewright.plans import bookings as bk
from tablewright.plans import cancellation
from tablewright.sources import read_table
from tablewright.sources.schemas import BOOKINGS
from tests.compare import shuffle_files


def test_date_preview_rows_are_consistent(spark, tables):
    rows = jobs.date_preview(spark, tables).collect()
    assert len(rows) == 10
    for r in rows:
        assert r.arrival_date_month == r.arrival_date_month.upper()
        if r.arrival_date is not None:
            assert r.arrival_date.year == int(r.arrival_date_year.strip())
            assert r.arrival_date.day == r.arrival_date_day_of_month


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_adr_quantiles_ranks(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.reserved_room_type: r for r in jobs.adr_quantiles(spark, tables_dir).collect()}
    df = read_table(spark, tables_dir, "bookings").select("reserved_room_type", "adr").collect()
    groups = {}
    for r in df:
        groups.setdefault(r.reserved_room_type, []).append(r.adr)
    assert set(got) == set(groups)
    for room, values in groups.items():
        n = len(values)
        assert got[room].row_count == n
        for q, v in ((0.5, got[room].median_adr), (0.9, got[room].p90_adr)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            slack = max(0.01 * n, 1)
            # Some rank of the value's copies lies within the allowed band.
            assert below + 1 - slack <= q * n <= at_or_below + slack, (room, q, v)


def test_cancellation_model_scores_held_out(spark):
    # The smallest scale holds too few bookings to measure ranking quality.
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = jobs.cancellation_model(spark, tables_dir)
    current = bk.current_bookings(read_table(spark, tables_dir, "bookings"))
    held = current.filter(F.pmod("booking_id", F.lit(5)) == 0)
    assert scores.count() == held.count() == scores.select("booking_id").distinct().count()
    j = scores.join(held.select("booking_id", F.col("is_canceled").cast("double").alias("label")), "booking_id")
    stats = j.agg(F.min("cancel_probability"), F.max("cancel_probability"), F.avg("cancel_probability"), F.avg("label")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0
    assert abs(stats[2] - stats[3]) <= 0.05
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(j)
    assert auc >= 0.70


def test_cancellation_model_trains_on_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cancellation, "TASK_BOOKINGS", 1000)
    spark.range(20_000).withColumnRenamed("id", "booking_id").coalesce(1).write.parquet(f"{tmp_path}/bookings")
    stored = spark.read.parquet(f"{tmp_path}/bookings")
    parts = cancellation.dealt_out(stored).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 20_000 and max(r["count"] for r in parts) < 1500


def _all_jobs():
    out = []
    for d in ["epidemic", "bookings", "housing", "staff"]:
        mod = importlib.import_module(f"tablewright.jobs.{d}")
        names = [f.name[:-4] for f in resources.files(f"tablewright.jobs.{d}").iterdir() if f.name.endswith(".sql")]
        out += [(d, n, getattr(mod, n)) for n in sorted(names) if not n.startswith("stream_")]
    return out


def test_snapshot_name_is_gone_afterwards(spark, tables):
    from tablewright.jobs import staff

    before = {t.name for t in spark.catalog.listTables()}
    rows = staff.snapshot(spark, tables)
    after = {t.name for t in spark.catalog.listTables()}
    assert not [n for n in after - before if n.startswith("older_people")]
    assert rows.count() == staff.older_than(spark, tables).count()


def test_scans_read_only_what_they_need(spark, tables):
    from tablewright.jobs import bookings, epidemic

    rate = bookings.rate_by_room(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reserved_room_type:string,adr:double>" in rate
    series = epidemic.daily_series(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(continent)" in series
    assert "loaded_at" not in series.split("ReadSchema:")[1].split("\n")[0]


def test_price_index_of_hand_worked_sales(spark):
    from datetime import date

    from tablewright.plans import housing

    sales = [  # made-up parcels: prices double to the second quarter, then double again; the last parcel is on its own
        (1, "a", date(2020, 1, 5), 100), (2, "a", date(2020, 4, 1), 200), (3, "a", date(2020, 9, 30), 400),
        (4, "b", date(2020, 2, 1), 50), (5, "b", date(2020, 8, 1), 200), (6, "c", date(2021, 1, 1), 7), (7, "c", date(2021, 2, 1), 9),
        (8, "d", date(2020, 1, 1), 0), (9, "d", date(2022, 1, 1), 5),
    ]
    df = spark.createDataFrame([(*s, "1 MAIN ST, TOWN", str(s[0])) for s in sales],
                               "unique_id long, parcel_id string, sale_date date, sale_price long, property_address string, legal_reference string")
    rows = [(r.quarter, r.pairs, r.price_index and round(r.price_index, 6)) for r in housing.price_index(df).collect()]
    assert rows == [(date(2020, 1, 1), 2, 100.0), (date(2020, 4, 1), 2, 200.0), (date(2020, 7, 1), 2, 400.0), (date(2021, 1, 1), 1, None)]
    assert housing.price_index(df.limit(0)).count() == 0


def test_version_history_continues(spark, odd_tables, tmp_path):
    feed = read_table(spark, odd_tables, "bookings")
    for name, part in (("late", 1), ("early", 0)):
        feed.where(F.pmod(F.hash("booking_id", "updated_at"), F.lit(2)) == part).write.parquet(f"{tmp_path}/{name}/bookings.parquet")
    for name in ("late", "early", "late"):
        found = jobs.version_history(spark, f"{tmp_path}/{name}", f"{tmp_path}/history")
    whole = jobs.version_history(spark, odd_tables)
    assert found.count() == whole.count() and found.exceptAll(whole).count() == 0


def test_version_history_moves_rows_once(spark, tmp_path):
    """Made-up bookings: copies, versions that differ only in another column, many versions of one booking, and NULL ids, in three buckets of ids."""
    made = spark.range(60_000).selectExpr("if(id % 5 = 0, 7, if(id % 5 = 1, null, id * 100)) booking_id", "sha2(string(id), 256) hotel", "timestamp_seconds(id % 1000) updated_at")
    feed = made.union(made.where("hotel < '5'")).union(made.where("hotel < '2'").withColumn("hotel", F.lit("!")))
    columns = [F.col(c.name) if c.name in made.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(BOOKINGS)]
    feed.select(columns).repartition(4).write.parquet(f"{tmp_path}/bookings.parquet")
    before = shuffle_files(spark)
    found = jobs.version_history(spark, str(tmp_path), f"{tmp_path}/history")
    moved = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert moved < feed.count() * 80
    versions = {}
    for r in made.collect():
        times = versions.setdefault(r.booking_id, {})
        times[r.updated_at] = max(r.hotel, times.get(r.updated_at, ""))
    expected = {(k, t, times[t], later) for k, times in versions.items() for t, later in pairwise([*sorted(times), None])}
    rows = [tuple(r) for r in found.select("booking_id", "updated_at", "hotel", "valid_to").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert found.where("is_current").count() == len(versions)
    assert len(glob(f"{tmp_path}/history/current/bucket=*")) == 4 and not glob(f"{tmp_path}/history/stage/*")


@pytest.mark.parametrize("which", ["odd_tables", "mid_tables"])
def test_active_agents_from_stored_summaries(spark, request, which, tmp_path):
    """Counts are within 5 % or 1 of the true ones, also when the bookings come in two loads, one of them twice."""
    tables_dir = request.getfixturevalue(which)
    feed = read_table(spark, tables_dir, "bookings")
    for part in (0, 1):
        feed.where(F.pmod(F.hash("booking_id"), F.lit(2)) == part).write.parquet(f"{tmp_path}/{part}/bookings.parquet")
    for part in (0, 1, 0):
        found = jobs.active_agents(spark, f"{tmp_path}/{part}", f"{tmp_path}/agents")
    days = feed.select(F.upper(F.rtrim("hotel")), bk.arrival_date(), "agent").dropna().distinct().collect()
    month, year = {}, {}
    for hotel, day, agent in days:
        n = 12 * day.year + day.month - 1
        month.setdefault((hotel, n), set()).add(agent)
        for later in range(n, n + 12):
            year.setdefault((hotel, later), set()).add(agent)
    rows = {(r.hotel, 12 * r.month.year + r.month.month - 1): r for r in found.collect()}
    assert set(rows) == set(month)
    for key, r in rows.items():
        for n, true in ((r.agents_in_month, len(month[key])), (r.agents_in_year, len(year[key]))):
            assert abs(n - true) <= max(1, 0.05 * true)
