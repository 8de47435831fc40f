from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """A column name or a Column, as a Column."""
    return c if isinstance(c, Column) else F.col(c)


def lit(v) -> Column:
    """A Python value or a Column, as a Column."""
    return v if isinstance(v, Column) else F.lit(v)
