"""Streaming jobs give the batch result for any split of the feed, and resume without repeats."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import epidemic
from tablewright.plans import bookings as bk
from tablewright.plans import epidemic as epi
from tablewright.sources import read_table
from tablewright.streaming import bookings as bk_stream
from tablewright.streaming import epidemic as epi_stream
from tests.compare import assert_same, duck
from tablewright.jobs import load_sql


def split_feed(spark, df, folder, parts):
    """Write ``df`` in stored order as ``parts`` files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = indexed.agg(F.min("_i"), F.max("_i")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    stamp = time.time() - 1000
    for p in range(parts):
        piece = indexed.filter((F.col("_i") >= lo + p * step) & (F.col("_i") < lo + (p + 1) * step)).drop("_i")
        tmp = f"{folder}-staging/{p}"
        piece.coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(folder, f"part-{p:04d}.parquet")
        os.rename(os.path.join(tmp, name), target)
        os.utime(target, (stamp + p, stamp + p))
    return folder


def test_current_series_any_split(spark, tables, tmp_path):
    deaths = read_table(spark, tables, "epi_deaths")
    feed = split_feed(spark, deaths, str(tmp_path / "feed"), 4)
    got = epi_stream.current_series(spark, feed, str(tmp_path / "job"), max_files_per_trigger=1)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.epidemic", "deaths_upsert"))


def test_current_series_resumes(spark, tables, tmp_path):
    deaths = read_table(spark, tables, "epi_deaths")
    full = split_feed(spark, deaths, str(tmp_path / "all"), 4)
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    files = sorted(f for f in os.listdir(full) if f.startswith("part-"))
    for f in files[:2]:
        shutil.copy2(os.path.join(full, f), os.path.join(feed, f))
    root = str(tmp_path / "job")
    epi_stream.current_series(spark, feed, root, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy2(os.path.join(full, f), os.path.join(feed, f))
    got = epi_stream.current_series(spark, feed, root, max_files_per_trigger=1)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.epidemic", "deaths_upsert"))


@pytest.mark.parametrize("which, files", [("tables", 3), ("odd_tables", 5)])
def test_weekly_cases_any_split(spark, request, which, files, tmp_path):
    tables = request.getfixturevalue(which)
    deaths = read_table(spark, tables, "epi_deaths")
    feed = split_feed(spark, deaths, str(tmp_path / "feed"), files)
    root = str(tmp_path / "job")
    got = epi_stream.weekly_cases(spark, feed, root, max_files_per_trigger=1)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.epidemic", "stream_weekly_cases"))
    # Every distinct row is in one of the two tables.
    counted, late = epi_stream.report_tables(spark, root)
    assert late.read().count() > 0
    assert counted.read().count() + late.read().count() == deaths.distinct().count()
    # Each closed week is emitted once, and its last entry is final.
    closed = epi_stream.closed_weeks(spark, root).orderBy("batch").collect()
    weeks = [(r["location"], r["week_start"]) for r in closed if r["entry"] == "emitted"]
    last = {(r["location"], r["week_start"]): tuple(r)[:5] for r in closed}
    final = {(r["location"], r["week_start"]): tuple(r) for r in got.collect()}
    assert weeks and len(weeks) == len(set(weeks)) and set(weeks) == set(last)
    assert all(final[week] == row for week, row in last.items())


def test_weeks_are_emitted_once_and_corrected_apart(spark, tmp_path):
    # Made up for the test, three rows a file: the third file has a row that comes out of order and one too late, the fourth only copies.
    first, second = ("2021-01-04", 5.0, "2021-01-05"), ("2021-01-11", 2.0, "2021-01-12")
    rows = [first] * 3 + [("2021-02-15", 1.0, "2021-02-16"), second, second]
    rows += [("2021-01-05", 3.0, "2021-01-06"), ("2021-01-06", 9.0, "2021-02-16"), first, first, second]
    df = spark.createDataFrame(rows, "day string, new_cases double, arrived string").coalesce(1).selectExpr(
        "'X' iso_code", "'C' continent", "'A' location", "date(day) date", "1D population", "new_cases total_cases",
        "new_cases", "string(null) total_deaths", "double(null) new_deaths", "timestamp(arrived) loaded_at",
    )
    feed, root = split_feed(spark, df, str(tmp_path / "feed"), 4), str(tmp_path / "job")
    got = epi_stream.weekly_cases(spark, feed, root, max_files_per_trigger=1)
    assert sorted((str(r["week_start"]), r["weekly_new_cases"], r["counted_rows"]) for r in got.collect()) == [
        ("2021-01-04", 8.0, 2), ("2021-01-11", 2.0, 1), ("2021-02-15", 1.0, 1)
    ]
    closed = epi_stream.closed_weeks(spark, root).collect()
    assert sorted((r["batch"], r["entry"], str(r["week_start"]), r["weekly_new_cases"]) for r in closed) == [
        (1, "emitted", "2021-01-04", 5.0), (1, "emitted", "2021-01-11", 2.0), (2, "corrected", "2021-01-04", 8.0)
    ]


def test_weekly_cases_resumes(spark, tables, tmp_path):
    deaths = read_table(spark, tables, "epi_deaths")
    full = split_feed(spark, deaths, str(tmp_path / "full"), 4)
    feed, root = str(tmp_path / "feed"), str(tmp_path / "job")
    os.makedirs(feed)
    names = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    for part in (names[:2], names[2:]):
        for name in part:
            shutil.copy2(os.path.join(full, name), os.path.join(feed, name))
        got = epi_stream.weekly_cases(spark, feed, root)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.epidemic", "stream_weekly_cases"))


@pytest.fixture(params=["dynamic overwrite", "no success files"])
def unusual_session(spark, request):
    """Session settings under which Spark leaves no success file where a table is complete."""
    if request.param == "dynamic overwrite":
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        yield
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    else:
        conf, key = spark._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
        conf.set(key, "false")
        yield
        conf.unset(key)


def test_stored_tables_do_not_depend_on_session_settings(spark, tables, tmp_path, unusual_session):
    deaths = read_table(spark, tables, "epi_deaths", declared=True)
    table = epidemic.current_series_table(spark, str(tmp_path / "current"))
    half = deaths.filter("date < '2021-06-15'"), deaths.filter("date >= '2021-06-15'")
    for tag, part in enumerate(half):
        table.merge(part, tag)
    table.merge(half[1], 1)
    assert_same(table.read(), duck(tables), load_sql("tablewright.jobs.epidemic", "deaths_upsert"))


def test_rolling_vaccinations_any_split(spark, tables, tmp_path):
    d = split_feed(spark, read_table(spark, tables, "epi_deaths"), str(tmp_path / "d"), 5)
    v = split_feed(spark, read_table(spark, tables, "epi_vaccinations"), str(tmp_path / "v"), 5)
    got = epi_stream.rolling_vaccinations(spark, d, v, str(tmp_path / "job"), max_files_per_trigger=1)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.epidemic", "rolling_vaccinations"))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_daily_cancellations_any_split(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    feed = split_feed(spark, read_table(spark, tables_dir, "bookings"), str(tmp_path / "feed"), 4)
    got = bk_stream.daily_cancellations(spark, feed, str(tmp_path / "job"), max_files_per_trigger=1, bucket_width=1000)
    assert_same(got, duck(tables_dir), load_sql("tablewright.jobs.bookings", "stream_daily_cancellations"))


def test_upsert_batches_merge_like_one(spark, tables, tmp_path):
    from tablewright.jobs.bookings import current_table

    feed = read_table(spark, tables, "bookings")
    a, b, c = feed.randomSplit([0.3, 0.3, 0.4], seed=5)
    table = current_table(spark, str(tmp_path / "current"), width=1000)
    for tag, part in enumerate((a, b, c, c)):
        got = table.merge(part, tag)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.bookings", "status_upsert"))
    assert got.count() == bk.current_bookings(feed).count()
    # Republishing a completed stage changes nothing.
    again = table.merge(c, 3)
    assert_same(again, duck(tables), load_sql("tablewright.jobs.bookings", "status_upsert"))


def test_series_merge_rewrites_only_touched_months(spark, tables, tmp_path):
    from tablewright.jobs.epidemic import current_series_table

    deaths = read_table(spark, tables, "epi_deaths")
    table = current_series_table(spark, str(tmp_path / "series"))
    table.merge(deaths.filter("date < '2022-01-01'"), 0)
    late = deaths.filter("date >= '2022-01-01'")
    staged = spark.read.parquet(table.stage(late, 1))
    assert {r.bucket for r in staged.select("bucket").distinct().collect()} <= {f"2022-{m:02d}" for m in range(1, 13)}
    table.publish(1)
    assert_same(table.read(), duck(tables), load_sql("tablewright.jobs.epidemic", "deaths_upsert"))


def test_rolling_vaccinations_resumes(spark, tables, tmp_path):
    d_all = split_feed(spark, read_table(spark, tables, "epi_deaths"), str(tmp_path / "d_all"), 2)
    v_all = split_feed(spark, read_table(spark, tables, "epi_vaccinations"), str(tmp_path / "v_all"), 2)
    d, v = str(tmp_path / "d"), str(tmp_path / "v")
    os.makedirs(d)
    os.makedirs(v)
    d_files = sorted(f for f in os.listdir(d_all) if f.startswith("part-"))
    v_files = sorted(f for f in os.listdir(v_all) if f.startswith("part-"))
    shutil.copy2(os.path.join(d_all, d_files[0]), d)
    shutil.copy2(os.path.join(v_all, v_files[0]), v)
    root = str(tmp_path / "job")
    epi_stream.rolling_vaccinations(spark, d, v, root, max_files_per_trigger=1)
    shutil.copy2(os.path.join(d_all, d_files[1]), d)
    shutil.copy2(os.path.join(v_all, v_files[1]), v)
    got = epi_stream.rolling_vaccinations(spark, d, v, root, max_files_per_trigger=1)
    assert_same(got, duck(tables), load_sql("tablewright.jobs.epidemic", "rolling_vaccinations"))


def test_daily_cancellations_follow_amendments_after_a_stop(spark, tmp_path):
    """Made-up bookings: an amended date, a cancellation, a late version, a copy and a NULL id, with a stop in between."""
    first = [(1, 1, 1, 0), (2, 3, 1, 0), (3, 1, 2, 1), (3, 1, 2, 1), (4, 1, None, 0)]
    second = [(1, 2, 3, 0), (2, 2, 3, 0), (3, 1, 2, 1), (4, 2, None, 1), (None, 1, 2, 1), (None, 2, 2, 0), (5, 1, 1, None)]
    for part in (first, second, []):
        rows = spark.createDataFrame(part, "booking_id bigint, at int, day int, is_canceled int")
        rows = rows.selectExpr("*", "'2021' arrival_date_year", "'July' arrival_date_month", "day arrival_date_day_of_month", "timestamp_seconds(at) updated_at")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        got = bk_stream.daily_cancellations(spark, str(tmp_path / "feed"), str(tmp_path / "job"))
        found = {(r.arrival_date and r.arrival_date.day): (r.total_bookings, r.total_cancellations) for r in got.collect()}
        assert found == ({1: (2, 0), 2: (1, 1), None: (1, 0)} if part == first else {1: (2, 0), 2: (2, 1), 3: (1, 0), None: (1, 1)})


def test_daily_cancellations_read_what_they_need_and_write_it_once(spark, tmp_path):
    """Made-up bookings, two versions each. The hotel is a number, not a text as declared, and can't be read."""
    made = spark.range(2_000).selectExpr(
        "id div 2 booking_id", "timestamp_seconds(id) updated_at", "id hotel", "int(id % 2) is_canceled",
        "'2021' arrival_date_year", "'July' arrival_date_month", "int(id % 20 + 1) arrival_date_day_of_month",
    )
    made.coalesce(1).write.parquet(str(tmp_path / "feed"))
    got = bk_stream.daily_cancellations(spark, str(tmp_path / "feed"), str(tmp_path / "job"))
    assert {(r.arrival_date.day, r.total_bookings, r.total_cancellations) for r in got.collect()} == {(d, 100, 100) for d in range(2, 21, 2)}
    assert (tmp_path / "job/current/current").exists() and not (tmp_path / "job/current/stage").exists()
