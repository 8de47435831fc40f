"""Column rules against a plain search, and comparable sales cut into many small blocks."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tablewright.jobs import housing as jobs
from tablewright.jobs import load_sql
from tablewright.operators import rules
from tablewright.operators.rules import column_rules
from tablewright.plans import comparables, housing
from tablewright.sources import read_table
from tests.compare import assert_same, duck, shuffle_files


def _plain_rules(df):
    rows, names = df.collect(), sorted(df.columns)
    sets = [(c,) for c in names] + list(combinations(names, 2))
    found = {}
    for x in sets:
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[c] for c in x)].append(r)
        found[x, "*"] = len(rows) - len(groups)
        for a in set(names) - set(x):
            found[x, a] = len(rows) - sum(max(Counter(r[a] for r in g).values()) for g in groups.values())
    holds = {rule: n for rule, n in found.items() if n * 100 <= len(rows)}
    return {
        (",".join(x), a, n)
        for (x, a), n in holds.items()
        if not (len(x) == 2 and any(((c,), a) in holds for c in x))
        and (a == "*" or not any((part, "*") in holds for part in [x, *((c,) for c in x)]))
    }


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_column_rules_match_a_plain_search(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in jobs.column_rules(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_rules(read_table(spark, tables_dir, "housing"))


def test_column_rules_of_small_tables(spark):
    rows = [(1, "a", None, "x"), (1, "b", "p", "x"), (2, "a", "p", "y"), (2, "b", None, "y"), (2, None, "q", "y")]
    df = spark.createDataFrame(rows, "k int, l string, m string, `n.o` string")
    assert {tuple(r) for r in column_rules(df).collect()} == _plain_rules(df)
    assert ("k", "n.o", 0) in _plain_rules(df) and ("k,l", "*", 0) in _plain_rules(df)
    assert {tuple(r) for r in column_rules(df.limit(0)).collect()} == {(c, "*", 0) for c in df.columns}


def test_column_rules_with_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(rules, "TASK_ROWS", 20)
    made = [(i, i // 2 if i % 3 else None, i % 3, "x" if i % 50 else "y", i // 60, i % 3 * (i > 0), None if i % 4 else i) for i in range(300)]
    df = spark.createDataFrame(made, "a int, b int, c int, d string, e int, f int, g int")
    got = [tuple(r) for r in column_rules(df).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_rules(df)


def test_column_rules_move_the_table_once_per_column(spark, mid_tables):
    sales, before = read_table(spark, mid_tables, "housing"), shuffle_files(spark)
    column_rules(sales)
    moved = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert moved < sales.count() * len(sales.columns) * 8 * len(sales.columns)


def test_column_rules_that_fail_at_a_glance_move_no_rows(spark, tmp_path):
    """Made-up columns that have nothing to do with each other, some with NULLs, and one that follows from another but for a few rows."""
    columns = [f"nullif(pmod(xxhash64(id, {i}), {40 + i}), 0) c{i}" for i in range(8)]
    spark.range(40_000).selectExpr("pmod(xxhash64(id), 97) a", "*", *columns).selectExpr("if(id % 1000 = 0, -1, a % 7) b", "* except (id)").write.parquet(f"{tmp_path}/made")
    made, before = spark.read.parquet(f"{tmp_path}/made"), shuffle_files(spark)
    assert [tuple(r) for r in column_rules(made).collect()] == [("a", "b", 40)]
    moved = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert moved < made.count() * len(made.columns) * 8


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_comparable_sales_from_small_blocks(spark, request, which, monkeypatch):
    monkeypatch.setattr(comparables, "BLOCK_SALES", 100)
    tables_dir = request.getfixturevalue(which)
    assert_same(jobs.comparable_sales(spark, tables_dir), duck(tables_dir), load_sql("tablewright.jobs.housing", "comparable_sales"))


def test_equally_near_sales_and_empty_tables(spark):
    kind = "unique_id bigint, land_use string, total_value bigint, year_built int, sale_date date, sale_price bigint"
    days = ["2014-01-01", "2014-01-02", "2014-01-02", "2014-01-03", "2014-01-04", "2014-01-05", "2014-02-01"]
    rows = [(i, "A", 100, 2000, d, 10 * i) for i, d in enumerate(days)] + [(9, "B", None, 2000, "2015-01-01", 5)]
    df = spark.createDataFrame(rows, kind.replace("sale_date date", "sale_date string")).selectExpr("* except (sale_date)", "date(sale_date) sale_date")
    got = {r.unique_id: (r.comparable_ids, r.estimated_price) for r in comparables.comparable_sales(df).collect()}
    assert got == {5: ([4, 3, 1, 2, 0], 20), 6: ([5, 4, 3, 1, 2], 30)}
    assert comparables.comparable_sales(spark.createDataFrame([], kind)).count() == 0


def test_mistyped_parcels_move_few_rows_of_addresses_with_one_id(spark, tmp_path):
    """Made-up parcels, each at an address of its own, but for one id that once lacks its last character."""
    spark.range(20_000).selectExpr("id unique_id", "printf('%012d 0', id) parcel_id", "concat(id, ' MAIN ST') property_address").write.parquet(f"{tmp_path}/sales")
    extra = spark.createDataFrame([(20_001, "000000002500 0", " 77  Oak st"), (20_002, "000000002500 0", "77 OAK ST"), (20_003, "000000002500 ", "77 OAK ST")], "unique_id long, parcel_id string, property_address string")
    sales, before = spark.read.parquet(f"{tmp_path}/sales").union(extra), shuffle_files(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        found = [tuple(r) for r in housing.mistyped_parcels(sales).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == [(20_003, "000000002500 ", "000000002500 0", 2)]
    moved = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert moved < 20_000 * 100
