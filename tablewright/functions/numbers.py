"""Numeric rules: percentages that are NULL on a zero base, whole-number means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._col import col


def percent(numerator, denominator) -> Column:
    """``numerator / denominator * 100`` as a double; NULL when either is NULL or the base is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")) * 100


def int_div(a, b) -> Column:
    """Integral division truncated toward zero (Spark's ``div``); NULL when ``b`` is 0."""
    a, b = col(a).cast("bigint"), col(b).cast("bigint")
    return F.when(b != 0, F.call_function("div", a, b))


def int_mean(c, out_type: str = "int") -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated toward zero.

    The mean of an integer column the way integer arithmetic computes it.
    NULL when the group has no value.
    """
    x = col(c).cast("bigint")
    return int_div(F.sum(x), F.count(x)).cast(out_type)


def count_if(cond) -> Column:
    """Aggregate: number of rows where ``cond`` is true."""
    return F.count_if(col(cond))
