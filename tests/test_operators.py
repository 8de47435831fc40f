"""Operators against brute-force versions on rows the tests build, odd rows included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import (
    dense_top_values,
    fill_from_group,
    first_per_key,
    latest_per_key,
    rank_desc,
    running_total,
    running_total_global,
)
from tablewright.sources import temp_table


def test_running_total_ties_share_and_nulls_skip(spark):
    df = spark.createDataFrame([("p", 0, None), ("p", 1, 1), ("p", 1, 2), ("p", 2, 3)], "k string, o int, v int")
    got = sorted((r.o, r.t) for r in running_total(df, "v", ["k"], "o", "t").collect())
    assert got == [(0, None), (1, 3), (1, 3), (2, 6)]


def test_running_totals_equal_plain_windows(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 40), rnd.choice([None, rnd.randint(-5, 9)])) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(5)
    plain = F.sum("v").over(Window.partitionBy("k").orderBy("o"))
    want = sorted((tuple(r) for r in df.withColumn("t", plain).collect()), key=repr)
    got = sorted((tuple(r) for r in running_total(df, "v", ["k"], "o", "t").collect()), key=repr)
    assert got == want
    glob = F.sum("v").over(Window.orderBy("o"))
    want_g = sorted((tuple(r) for r in df.withColumn("t", glob).collect()), key=repr)
    bucket = F.floor(F.col("o") / 7)
    got_g = sorted((tuple(r) for r in running_total_global(df, "v", "o", "t", bucket).collect()), key=repr)
    assert got_g == want_g


def test_rank_from_counts_equals_rank_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["x", "y", None]), rnd.choice([None, 100, 200, 200, 300, 300, 300])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, title string, salary int")
    w = Window.partitionBy("title").orderBy(F.col("salary").desc_nulls_last())
    want = sorted((tuple(r) for r in df.withColumn("r", F.rank().over(w)).collect()), key=repr)
    got = sorted((tuple(r) for r in rank_desc(df, "salary", ["title"], "r").collect()), key=repr)
    assert got == want
    wg = Window.orderBy(F.col("salary").desc_nulls_last())
    for k in (1, 2, 5, 400):
        want_k = sorted((tuple(r) for r in df.withColumn("r", F.rank().over(wg)).filter(F.col("r") <= k).collect()), key=repr)
        got_k = sorted((tuple(r) for r in dense_top_values(df, "salary", k, "r").collect()), key=repr)
        assert got_k == want_k, k


def test_fill_from_group(spark):
    df = spark.createDataFrame(
        [(1, "p", None), (2, "p", "B"), (3, "p", "A"), (4, None, None), (5, None, "C")], "id int, g string, a string"
    )
    got = sorted((tuple(r) for r in fill_from_group(df, "a", ["g"]).collect()), key=repr)
    assert got == sorted([(1, "p", "A"), (2, "p", "B"), (3, "p", "A"), (4, None, None), (5, None, "C")], key=repr)


def test_latest_per_key_is_a_merge(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 30), rnd.randint(0, 5), rnd.choice([None, 1.0, 2.0]), rnd.choice(["a", "b"])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, x double, s string")
    whole = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["t", "x"]).collect()), key=repr)
    a, b = df.randomSplit([0.5, 0.5], seed=1)
    merged = latest_per_key(latest_per_key(a, ["k"], ["t", "x"]).unionByName(b), ["k"], ["t", "x"])
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == whole
    best = {}
    for k, t, x, s in rows:
        key = (t, (x is not None, x or 0), s)
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, t, x, s))
    assert whole == sorted((v[1] for v in best.values()), key=repr)


def test_first_per_key_null_keys_group(spark):
    df = spark.createDataFrame([(3, None, 1), (1, None, 1), (2, "a", 1), (5, "a", 1), (4, "a", 2)], "id int, p string, q int")
    got = sorted((tuple(r) for r in first_per_key(df, ["p", "q"], ["id"]).collect()), key=repr)
    assert got == sorted([(1, None, 1), (2, "a", 1), (4, "a", 2)], key=repr)


def test_temp_table_is_a_snapshot(spark, tmp_path):
    src = spark.createDataFrame([(1,), (2,)], "x int")
    path = str(tmp_path / "src")
    src.write.parquet(path)
    df = spark.read.parquet(path)
    copy = temp_table(df, "snapshot_test_copy")
    spark.createDataFrame([(3,)], "x int").write.mode("append").parquet(path)
    assert sorted(r.x for r in spark.table("snapshot_test_copy").collect()) == [1, 2]
    assert sorted(r.x for r in copy.collect()) == [1, 2]
    spark.catalog.dropTempView("snapshot_test_copy")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_work_is_combined_before_the_shuffle(spark):
    # A third of the rows share one key.
    rows = [(0 if i % 3 == 0 else i, i % 7, float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "k int, t int, x double").repartition(6)
    latest = latest_per_key(df, ["k"], ["t"])
    assert "partial_max" in _plan(latest)
    assert latest.filter("k = 0").count() == 1
    total = running_total(df, "x", ["k"], "t", "run")
    assert "partial_sum" in _plan(total)
    assert total.count() == df.count()
    ranked = rank_desc(df, "x", ["k"], "r")
    assert "partial_count" in _plan(ranked)


def test_keyed_table_keeps_rows_of_a_null_bucket(spark, tmp_path):
    from tablewright.sources import KeyedTable

    table = KeyedTable(
        spark, str(tmp_path / "t"), "k int, g string, v int", ["k"], ["v"], lambda: F.col("g")
    )
    table.merge(spark.createDataFrame([(1, None, 1), (2, "a", 1)], "k int, g string, v int"), 0)
    table.merge(spark.createDataFrame([(3, None, 5), (2, "a", 7)], "k int, g string, v int"), 1)
    got = sorted((tuple(r) for r in table.read().collect()), key=repr)
    assert got == sorted([(1, None, 1), (2, "a", 7), (3, None, 5)], key=repr)


def test_keyed_table_keeps_only_the_latest_stage(spark, tmp_path):
    import os

    from tablewright.sources import KeyedTable

    table = KeyedTable(spark, str(tmp_path / "t"), "k int, g string, v int", ["k"], ["v"], lambda: F.col("g"))
    table.merge(spark.createDataFrame([(1, "a", 1)], "k int, g string, v int"), 0)
    for tag in (1, 2, 3):
        table.merge(spark.createDataFrame([(tag, "a", tag)], "k int, g string, v int"), tag)
    assert sorted(os.listdir(tmp_path / "t" / "stage")) == ["batch=3"]
    assert sorted(r.k for r in table.read().collect()) == [1, 2, 3]


def test_additive_merge_survives_a_retried_batch(spark, tmp_path):
    from tablewright.sources import KeyedTable

    def table():
        # A fresh object each time, as after a restart.
        return KeyedTable(
            spark, str(tmp_path / "sums"), "k int, n bigint", ["k"], [], lambda: (F.col("k") % 2).cast("int"),
            combine=lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")),
        )

    def batch(rows):
        return spark.createDataFrame(rows, "k int, n bigint")

    t = table()
    t.stage(batch([(1, 1), (2, 1)]), 0)
    t.publish(0)
    # Batch 1 fails after staging, before publishing; it is run again.
    table().stage(batch([(1, 10), (3, 5)]), 1)
    again = table()
    assert again.is_staged(1)
    again.publish(1)
    # Batch 2 fails after publishing, before the stream records it; it is run again.
    t2 = table()
    t2.stage(batch([(2, 100)]), 2)
    t2.publish(2)
    retry = table()
    if not retry.is_staged(2):
        retry.stage(batch([(2, 100)]), 2)
    retry.publish(2)
    got = sorted(tuple(r) for r in retry.read().collect())
    assert got == [(1, 11), (2, 101), (3, 5)]
