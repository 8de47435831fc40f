"""One row per key: the first by an order, or the latest version.

Both use a single grouped aggregate over a struct of the row, so Spark
combines rows map-side before the shuffle and a key with very many rows costs
no more than a key with few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = agg(F.struct(*order, *rest)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(packed)
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row greatest by ``order`` (NULL lowest), then by the other columns.

    The tie-break over the remaining columns makes the choice a total order, so
    the result does not depend on how the input was split or ordered, and
    applying it again to its own output (with or without more rows) is a
    proper merge: ``latest(latest(a) + b) == latest(a + b)``.
    """
    return _pick(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row least by ``order`` (NULL lowest); NULL keys are one group."""
    return _pick(df, keys, order, F.min)


def repeated_groups(df: DataFrame, keys: Sequence[str], first: str) -> DataFrame:
    """Groups of ``keys`` with more than one row: the key values, ``copies`` and the least ``first``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(first).alias(f"kept_{first}"))
        .filter(F.col("copies") > 1)
    )
