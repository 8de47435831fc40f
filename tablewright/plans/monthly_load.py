"""What loading months of the booking feed does to a stored table of current bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import utc_date
from tablewright.operators.quality import first_failing
from tablewright.plans.bookings import feed_checks

LOG_SCHEMA = (
    "month date, rows_read bigint, rejected_rows bigint, repeated_rows bigint, "
    "inserted_bookings bigint, updated_bookings bigint, table_rows bigint"
)


def monthly_batches(feed: DataFrame) -> DataFrame:
    """The feed with the first day of each row's ``month`` (UTC) and the ``reason`` it fails a check, else NULL.

    Rows without ``updated_at`` lie in no month and are left out.
    """
    batches = feed.withColumns({"month": F.trunc(utc_date("updated_at"), "month"), "reason": first_failing(feed_checks())})
    return batches.filter(F.col("month").isNotNull())


def load_log(batches: DataFrame, stored: DataFrame | None, table_rows: int) -> DataFrame:
    """One row per month, as if the months were loaded one after the other into the ``stored`` bookings.

    A month's newest version of a booking is new to the table if neither it nor
    an earlier month holds the booking, and an update if it is newer than all
    these. So one pass tells what each load does, whatever the number of months.
    ``table_rows`` is the size of the table before the first of them.
    """
    passing = F.col("reason").isNull()
    versions = batches.groupBy("month", "booking_id", "updated_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(passing).alias("passing")
    )
    bookings = versions.groupBy("month", "booking_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("passing").alias("passing"),
        F.count_if(F.col("passing") > 0).alias("versions"),
        F.max(F.when(F.col("passing") > 0, F.col("updated_at"))).alias("newest"),
    )
    if stored is not None:
        bookings = bookings.unionByName(stored.select("booking_id", F.col("updated_at").alias("newest")), allowMissingColumns=True)
    earlier = Window.partitionBy("booking_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    months = (
        bookings.withColumn("before", F.max("newest").over(earlier))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.sum(F.col("rows") - F.col("passing")).alias("rejected_rows"),
            F.sum(F.col("passing") - F.col("versions")).alias("repeated_rows"),
            F.count_if(F.col("newest").isNotNull() & F.col("before").isNull()).alias("inserted_bookings"),
            F.count_if(F.col("newest") > F.col("before")).alias("updated_bookings"),
        )
    )
    # One row per month: small enough to add up in order.
    so_far = F.sum("inserted_bookings").over(Window.orderBy("month"))
    return months.withColumn("table_rows", so_far + F.lit(table_rows))
