"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_TABLES = ["epi_deaths", "epi_vaccinations", "bookings", "housing", "employees", "salaries"]

DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "BOOLEAN": "boolean",
    "BIGINT[]": "array<bigint>",
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return (2, int(v) if v == int(v) else float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, float(f"{v:.10g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond)
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def spark_rows(df: DataFrame) -> tuple[list[str], list[str], list[tuple]]:
    """Column names, simple type names and rows (timestamps as UTC microseconds)."""
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    cols = [
        F.unix_micros(F.col(f"`{n}`")).alias(n) if t == "timestamp" else F.col(f"`{n}`")
        for n, t in zip(names, types)
    ]
    rows = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    rows = [tuple((4, v[1]) if t == "timestamp" and v[0] == 2 else v for v, t in zip(r, types)) for r in rows]
    return names, types, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return names, types, rows


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if isinstance(a[1], float) or isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def assert_same(df: DataFrame, con, sql: str) -> None:
    s_names, s_types, s_rows = spark_rows(df)
    d_names, d_types, d_rows = duck_rows(con, sql)
    assert s_names == d_names, (s_names, d_names)
    assert s_types == d_types, list(zip(s_names, s_types, d_types))
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_rows.sort(key=repr)
    d_rows.sort(key=repr)
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)


def shuffle_files(spark):
    """Names and sizes of the files that Spark holds on disk for its shuffles."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in files if f.getName().startswith("shuffle_")}
