"""Date rules: dates from year, month name and day; calendar weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._col import col

# Full English month names, January first, upper case.
MONTH_NAMES = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]


def month_number(name) -> Column:
    """1-12 for a full English month name, case and surrounding blanks ignored; else NULL."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.nullif(F.array_position(names, F.upper(F.trim(col(name)))).cast("int"), F.lit(0))


def date_from_parts(year_text, month_name, day) -> Column:
    """The date named by integer year text, a full month name and a day of month.

    NULL when the parts name no real date (30 February, an unknown month, a
    year that is not integer text). Never raises.
    """
    year = F.trim(col(year_text).cast("string"))
    y = F.when(year.rlike(r"^[0-9]{1,4}$"), year.try_cast("int"))
    m = month_number(month_name)
    d = col(day).cast("int")
    valid_ym = y.between(1, 9999) & m.isNotNull()
    first = F.when(valid_ym, F.make_date(y, m, F.lit(1)))
    return F.when(d.between(F.lit(1), F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def week_of_year(d) -> Column:
    """Calendar week where 1 January is in week 1 and weeks start on Sunday (1 to 54)."""
    c = col(d)
    jan1_weekday = F.dayofweek(F.trunc(c, "year"))  # Sunday is 1
    return (F.floor((F.dayofyear(c) + jan1_weekday - 2) / 7) + 1).cast("int")


def monday_on_or_before(d) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(col(d), "Mon"), 7)


def utc_midnight(d) -> Column:
    """The instant a date begins in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col(d)).cast("bigint") * 86400)


def utc_date(t) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(t)) / 86400).cast("int"))
