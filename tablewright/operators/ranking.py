"""Salary-style ranks computed from counts, so a large partition never sits in one task.

``rank()`` over a partition sorts all of the partition's rows in one task. The
rank of a value is 1 + the number of rows with a strictly greater value, which
only needs a count per distinct (partition, value): those counts are combined
map-side, ranked with a window over the small count table, and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_counts(df: DataFrame, partition_by: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_n"))


def _ranked_counts(counts: DataFrame, partition_by: Sequence[str], value: str, name: str) -> DataFrame:
    # Highest first, NULL values last; ties share a rank and leave gaps.
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    above = F.coalesce(F.sum("_n").over(w), F.lit(0))
    return counts.select(*partition_by, value, (above + 1).cast("int").alias(name))


def _join(df: DataFrame, ranks: DataFrame, keys: Sequence[str], name: str, how: str) -> DataFrame:
    renamed = ranks.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], name)
    cond = [df[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def rank_desc(df: DataFrame, value: str, partition_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1 + rows of the same partition with a strictly higher ``value``.

    NULL values rank below every value; NULL partition keys form one partition.
    """
    ranks = _ranked_counts(_value_counts(df, partition_by, value), partition_by, value, name)
    return _join(df, ranks, [*partition_by, value], name, "inner")


def dense_top_values(df: DataFrame, value: str, k: int, name: str) -> DataFrame:
    """Rows whose global rank of ``value`` (highest first, ties shared, NULL last) is <= k.

    Only the k greatest distinct values can have a rank <= k, so a top-k over
    the per-value counts bounds the ranked table to k rows; it is broadcast to
    the rows, which are never sorted or gathered.
    """
    counts = _value_counts(df, [], value)
    top = counts.orderBy(F.col(value).desc_nulls_last()).limit(k)
    ranks = _ranked_counts(top, [], value, name).filter(F.col(name) <= k)
    return _join(df, F.broadcast(ranks), [value], name, "inner")
