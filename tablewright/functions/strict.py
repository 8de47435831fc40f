"""Conversions of text that fail the job on malformed values, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._col import col


def _or_fail(c, pattern: str, kind: str, what: str) -> Column:
    text = col(c)
    failed = F.raise_error(F.concat(F.lit(f"not {what}: "), text)).cast(kind)
    return F.when(text.isNull() | text.rlike(pattern), F.try_to_date(text) if kind == "date" else text.cast(kind)).otherwise(failed)


def integer_or_fail(c) -> Column:
    """Integer text as a bigint."""
    return _or_fail(c, r"^\s*[+-]?\d+\s*$", "bigint", "a whole number")


def date_or_fail(c) -> Column:
    """ISO text (year-month-day) as a date; a day that does not exist fails too."""
    day = _or_fail(c, r"^\d{4}-\d{2}-\d{2}$", "date", "an ISO date")
    text = col(c)
    return F.when(text.isNull() | day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit("no such day: "), text)).cast("date")
    )
