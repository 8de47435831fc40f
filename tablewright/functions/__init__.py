"""Column expressions shared by the jobs; every one is a built-in Spark expression."""

from tablewright.functions.dates import (
    MONTH_NAMES,
    date_from_parts,
    month_number,
    monday_on_or_before,
    utc_date,
    utc_midnight,
    week_of_year,
)
from tablewright.functions.numbers import count_if, int_mean, percent
from tablewright.functions.strict import date_or_fail, integer_or_fail
from tablewright.functions.text import (
    concat_keep_null,
    concat_skip_null,
    count_text,
    count_text_readable,
    is_numeric,
    is_signed_integer_text,
    length_no_trailing,
    null_default,
    part_from_right,
    signed_integer,
    split_at_first,
)

__all__ = [
    "MONTH_NAMES",
    "concat_keep_null",
    "concat_skip_null",
    "count_if",
    "count_text",
    "count_text_readable",
    "date_from_parts",
    "date_or_fail",
    "int_mean",
    "integer_or_fail",
    "is_numeric",
    "is_signed_integer_text",
    "length_no_trailing",
    "monday_on_or_before",
    "month_number",
    "null_default",
    "part_from_right",
    "percent",
    "signed_integer",
    "split_at_first",
    "utc_date",
    "utc_midnight",
    "week_of_year",
]
