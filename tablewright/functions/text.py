"""Text rules: concatenation, splitting addresses, reading numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._col import col, lit

# An optionally signed run of decimal digits, nothing else.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# Zero or more decimal digits: an empty count reads as 0.
DIGITS_OR_EMPTY = r"^[0-9]*$"
# A plain or exponent decimal number, optionally signed.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def concat_skip_null(*parts) -> Column:
    """Join text parts with a NULL part counting as empty text."""
    return F.concat(*[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def concat_keep_null(*parts) -> Column:
    """Join text parts; any NULL part makes the result NULL."""
    return F.concat(*[col(p) for p in parts])


def length_no_trailing(s) -> Column:
    """Length of the text without its trailing blanks."""
    return F.length(F.rtrim(col(s)))


def split_at_first(s, sep: str = ",") -> tuple[Column, Column]:
    """(text before the first ``sep``, text after it).

    Without a separator the first part is the whole text and the second is NULL.
    Nothing is trimmed, so the second part keeps its leading blank.
    """
    c = col(s)
    pos = F.locate(sep, c)
    before = F.substring_index(c, sep, 1)
    after = F.when(pos > 0, F.substr(c, pos + len(sep)))
    return before, after


def part_from_right(s, n: int, sep: str = ".", max_parts: int = 4) -> Column:
    """The ``n``-th ``sep``-separated part counted from the right (1 is the last).

    NULL when the part is missing or empty, or when the text has more than
    ``max_parts`` parts.
    """
    parts = F.split(col(s), "[" + sep + "]")
    part = F.try_element_at(parts, F.lit(-n))
    return F.when(F.size(parts) <= max_parts, F.nullif(part, F.lit("")))


def is_signed_integer_text(s) -> Column:
    """True when the text, blanks trimmed, is an optionally signed digit string."""
    return F.coalesce(F.trim(col(s)).rlike(SIGNED_DIGITS), F.lit(False))


def signed_integer(s) -> Column:
    """Trimmed text read as a signed whole number (bigint); NULL for anything else."""
    t = F.trim(col(s))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def count_text_readable(s) -> Column:
    """True when a head count held as text can be read: digits or empty, blanks trimmed."""
    return F.coalesce(F.trim(col(s)).rlike(DIGITS_OR_EMPTY), F.lit(False))


def count_text(s) -> Column:
    """A head count held as text: empty text is 0, digits are read, anything else NULL."""
    t = F.trim(col(s))
    return F.when(t == "", F.lit(0).cast("bigint")).when(t.rlike(DIGITS_OR_EMPTY), t.try_cast("bigint"))


def is_numeric(s) -> Column:
    """1 when the trimmed text is a decimal or exponent number, else 0 (NULL gives 0)."""
    return F.when(F.trim(col(s)).rlike(DECIMAL_NUMBER), 1).otherwise(0)


def null_default(value, default, type_: str) -> Column:
    """``value`` with NULL replaced by ``default``, the default taking the value's type ``type_``.

    A text column defaulted with 0 gives the text '0', not a number.
    """
    return F.coalesce(col(value).cast(type_), lit(default).cast(type_))
