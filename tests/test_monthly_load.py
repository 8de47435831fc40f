"""The monthly load of bookings: continuing a stored table, and finishing an interrupted load."""

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import bookings as jobs
from tablewright.jobs import load_sql
from tablewright.sources import KeyedTable, read_table
from tests.compare import assert_same, duck


def _feed_until(spark, tables, folder, day):
    rows = read_table(spark, tables, "bookings").filter(F.col("updated_at") < F.lit(f"{day} 00:00:00").cast("timestamp"))
    rows.write.parquet(f"{folder}/bookings.parquet")
    return str(folder)


def _check(spark, tables, root, log):
    assert_same(log, duck(tables), load_sql("tablewright.jobs.bookings", "monthly_load"))
    rejected = spark.read.parquet(f"{root}/quarantine").select("booking_id", "updated_at", "reason")
    assert_same(rejected, duck(tables), load_sql("tablewright.jobs.bookings", "feed_validation"))
    rows = [r.table_rows for r in log.collect()]
    stored = jobs.current_table(spark, f"{root}/table").read()
    assert stored.count() == stored.select("booking_id").distinct().count() == max(rows)


def test_a_second_run_adds_the_new_months_only(spark, odd_tables, tmp_path):
    root = str(tmp_path / "store")
    first = jobs.monthly_load(spark, _feed_until(spark, odd_tables, tmp_path / "part", "2022-06-01"), root)
    assert first.agg(F.max("month")).first()[0].isoformat() == "2022-05-01"
    for _ in range(2):
        _check(spark, odd_tables, root, jobs.monthly_load(spark, odd_tables, root))
    assert spark.read.parquet(f"{root}/log").select("load").distinct().count() == 2


def test_an_interrupted_load_is_finished_by_the_next_run(spark, tables, tmp_path, monkeypatch):
    root, merge = str(tmp_path / "store"), KeyedTable.merge

    def merge_and_stop(table, rows, tag):
        merge(table, rows, tag)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "merge", merge_and_stop)
        jobs.monthly_load(spark, tables, root)
    _check(spark, tables, root, jobs.monthly_load(spark, tables, root))
