"""Running totals ordered by a key, with rows that tie on the key sharing one total.

A plain ``sum() over (partition by p order by o)`` sorts every input row of a
partition inside one task. These operators first collapse the input to one
row per (partition, order key) with a map-side combined aggregate, run the
window over that small table, and join the totals back. The window's work is
bounded by the number of distinct order keys per partition, not by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions._col import col


def _join_back(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], name: str, null_safe: bool = True
) -> DataFrame:
    renamed = totals.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)], name)
    if null_safe:
        cond = [df[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)]
    else:
        # Plain equality keeps the join on the raw keys, so a side already
        # partitioned by them (say, by an earlier join) is not shuffled again.
        cond = [df[k] == renamed[f"_rk{i}"] for i, k in enumerate(keys)]
    return df.join(renamed, cond, "left").drop(*[f"_rk{i}" for i in range(len(keys))])


def running_total(
    df: DataFrame,
    value: Column | str,
    partition_by: Sequence[str],
    order_by: str,
    name: str,
    keys_never_null: bool = False,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows of the same partition with order key <= this row's.

    NULL values are skipped; the total is NULL until the first non-NULL value.
    Rows that tie on the order key share one total. The sum is a bigint for
    integral input. NULL keys are matched null-safely unless the caller states
    with ``keys_never_null`` that the partition and order keys hold no NULL.
    """
    keys = [*partition_by, order_by]
    per_key = df.groupBy(*keys).agg(F.sum(col(value)).alias("_step"))
    w = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = per_key.select(*keys, F.sum("_step").over(w).alias(name))
    return _join_back(df, totals, keys, name, null_safe=not keys_never_null)


def running_total_global(
    df: DataFrame, value: Column | str, order_by: str, name: str, bucket: Column | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows with order key <= this row's.

    A window without a partition would send every row to one task. Instead the
    order key is cut into ordered buckets (``bucket``, a monotone function of
    the order key; by default the month of a date): totals run within each
    bucket in parallel, each bucket's offset is the sum of all earlier buckets
    (a window over one row per bucket), and the two are added.
    """
    bucket = bucket if bucket is not None else F.trunc(F.col(order_by), "month")
    per_key = df.groupBy(order_by).agg(F.sum(col(value)).alias("_step")).withColumn("_b", bucket)
    within = Window.partitionBy("_b").orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = per_key.withColumn("_local", F.sum("_step").over(within))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per_key.groupBy("_b")
        .agg(F.sum("_step").alias("_bt"))
        .withColumn("_off", F.sum("_bt").over(before))
        .select(F.col("_b").alias("_ob"), "_off")
    )
    totals = local.join(offsets, local["_b"].eqNullSafe(offsets["_ob"]), "left").select(
        order_by,
        F.when(F.col("_local").isNull() & F.col("_off").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0)))
        .alias(name),
    )
    return _join_back(df, totals, [order_by], name)
