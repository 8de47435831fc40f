"""Bulk row and schema changes: each returns a new DataFrame, the input is never changed.

Parquet tables cannot be updated in place, so an ``UPDATE``, ``DELETE`` or
``ALTER`` becomes a projection or a filter over the whole table, written once
as a new snapshot by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import date_or_fail
from tablewright.functions._col import col, lit


def _check_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")


def update_all(df: DataFrame, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on every row; all right-hand sides read the old row, types are kept."""
    _check_columns(df, assignments)
    types = dict(df.dtypes)
    return df.withColumns({c: lit(v).cast(types[c]) for c, v in assignments.items()})


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; other rows and the row count are unchanged."""
    _check_columns(df, assignments)
    types = dict(df.dtypes)
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a row whose test is unknown (NULL) stays."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def add_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add typed columns filled with NULL; adding an existing name is an error."""
    clash = [c for c in types if c in df.columns]
    if clash:
        raise ValueError(f"columns already exist: {clash}")
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def alter_column_type(df: DataFrame, name: str, type_: str) -> DataFrame:
    """Convert a column's values to a new type; values that cannot convert raise."""
    _check_columns(df, [name])
    if type_ == "date" and df.schema[name].dataType.simpleString() == "string":
        return df.withColumn(name, date_or_fail(name))
    return df.withColumn(name, F.col(name).cast(type_))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the table does not have."""
    _check_columns(df, names)
    return df.drop(*names)


def append_rows(df: DataFrame, rows: Sequence[Sequence]) -> DataFrame:
    """Append rows given by position, typed as the table's columns."""
    extra = df.sparkSession.createDataFrame(list(rows), df.schema)
    return df.unionByName(extra)


def append_named(df: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """Append one row given by column name; unnamed columns are NULL, values take the column types."""
    _check_columns(df, row)
    types = dict(df.dtypes)
    one = df.sparkSession.range(1).select(
        *[(F.lit(row[c]) if c in row else F.lit(None)).cast(types[c]).alias(c) for c in df.columns]
    )
    return df.unionByName(one)


def fill_from_group(
    df: DataFrame, target: str, group: Sequence[str], pick: str = "min"
) -> DataFrame:
    """Fill NULLs in ``target`` from other rows of the same group.

    Each group contributes one donor value (the least non-NULL value by default),
    computed with a map-side combined aggregate and joined back on the group
    key, so a large group is never gathered into one task. Only rows without a
    value are joined; the others pass as they are. Rows with a NULL
    group key match nothing and keep their value. The row count is unchanged.
    """
    agg = {"min": F.min, "max": F.max}[pick]
    donors = (
        df.filter(F.col(target).isNotNull())
        .groupBy(*group)
        .agg(agg(target).alias("_donor"))
    )
    keys = [F.col(g).alias(f"_g_{g}") for g in group]
    donors = donors.select(*keys, "_donor")
    empty = df.filter(F.col(target).isNull())
    joined = empty.join(donors, [empty[g] == donors[f"_g_{g}"] for g in group], "left")
    filled = joined.withColumn(target, F.col("_donor")).select(df.columns)
    return df.filter(F.col(target).isNotNull()).unionByName(filled)
