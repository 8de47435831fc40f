"""How bookings build up before arrival, how long they last, and what their changes do to revenue.

All read the whole change feed: when a booking was cancelled is only known from
its versions. A booking that was cancelled, reopened and cancelled again counts
as cancelled from the last time on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import count_if, utc_date
from tablewright.plans.bookings import ARRIVAL_PARTS, arrival_date, canceled

DAYS_BEFORE = (90, 60, 30, 7)


def arrivals_with_cancellation(feed: DataFrame) -> DataFrame:
    """Current bookings with a real ``arrival_date``: hotel, lead time, and ``cancelled_on`` if they are cancelled.

    One aggregate per booking finds the current version, the last one that was
    not cancelled, and the cancelled ones after it.
    """
    current = F.max(F.struct("updated_at", "hotel", "is_canceled", "lead_time", *ARRIVAL_PARTS)).alias("current")
    last_open = F.max(F.when(~canceled(), F.col("updated_at"))).alias("last_open")
    cancelled = F.collect_set(F.when(canceled(), F.col("updated_at"))).alias("cancelled")
    bookings = feed.groupBy("booking_id").agg(current, last_open, cancelled)
    since = F.filter("cancelled", lambda t: F.col("last_open").isNull() | (t > F.col("last_open")))
    return (
        bookings.select("current.*", utc_date(F.array_min(since)).alias("cancelled_on"))
        .withColumns({"hotel": F.upper(F.rtrim("hotel")), "arrival_date": arrival_date()})
        .filter(F.col("arrival_date").isNotNull())
        .select("hotel", "arrival_date", "lead_time", "is_canceled", "cancelled_on")
    )


def on_books(feed: DataFrame, days_before: Sequence[int] = DAYS_BEFORE) -> DataFrame:
    """Per hotel and arrival date: bookings on the books so many days before, and those that stand now."""

    def on_the_books(days: int):
        kept = ~canceled() | (F.col("cancelled_on") > F.date_sub("arrival_date", days))
        return count_if((F.col("lead_time") >= days) & kept).alias(f"on_books_{days}")

    return arrivals_with_cancellation(feed).groupBy("hotel", "arrival_date").agg(
        *map(on_the_books, days_before), count_if(~canceled()).alias("standing_bookings")
    )


def survival(feed: DataFrame) -> DataFrame:
    """Per hotel and day since booking: bookings that could still be cancelled, those that were, and the share left.

    A booking is at risk until it is cancelled, the guest arrives, or the feed
    ends. The share is the product of each day's share of bookings at risk that
    were not cancelled, so bookings with a short lead time count for as long as
    they say something. Days are bounded by the longest lead time, so the
    running figures are taken over a small table.
    """
    feed_end = feed.agg(utc_date(F.max("updated_at"))).scalar()
    booked = F.date_sub("arrival_date", F.col("lead_time"))
    left = F.when(canceled(), F.col("cancelled_on")).otherwise(F.least("arrival_date", feed_end))
    day = F.least(F.greatest(F.date_diff(left, booked), F.lit(0)), F.col("lead_time"))
    days = (
        arrivals_with_cancellation(feed)
        .filter(F.col("lead_time") >= 0)
        .groupBy("hotel", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("leaving"), count_if(canceled()).alias("cancelled"))
    )
    in_order = Window.partitionBy("hotel").orderBy("day")
    return (
        days.withColumn("at_risk", F.sum("leaving").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share_uncancelled", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(in_order))
        .filter(F.col("cancelled") > 0)
        .select("hotel", "day", "at_risk", "cancelled", "share_uncancelled")
    )


def revenue_changes(feed: DataFrame) -> DataFrame:
    """Per hotel and month: expected room revenue at its start and end, and what moved it in between.

    Each version of a booking adds its own value and takes away that of the
    version before, so the changes add up to the value of all current bookings.
    Balances run over months, which are few.
    """
    nights = F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")
    versions = feed.select(
        "booking_id", "updated_at", F.upper(F.rtrim("hotel")).alias("hotel"), "is_canceled",
        F.when(canceled(), 0.0).otherwise(F.col("adr") * nights).alias("value"),
    ).distinct()
    before = F.lag(F.struct("hotel", "is_canceled", "value")).over(Window.partitionBy("booking_id").orderBy("updated_at"))
    kind = F.when(F.col("before").isNull(), "new").when(canceled() & (F.col("before.is_canceled") == 0), "cancelled").otherwise("changed")
    amounts = F.array(
        F.struct("hotel", F.col("value").alias("amount")), F.struct(F.col("before.hotel").alias("hotel"), (-F.col("before.value")).alias("amount"))
    )
    moved = (
        versions.withColumn("before", before)
        .select(F.trunc(utc_date("updated_at"), "month").alias("month"), kind.alias("kind"), F.explode(amounts).alias("part"))
        .filter(F.col("part.hotel").isNotNull())
    )
    parts = [F.sum(F.when(F.col("kind") == k, F.col("part.amount")).otherwise(0.0)).alias(f"{k}_revenue") for k in ("new", "cancelled", "changed")]
    months = moved.groupBy("part.hotel", "month").agg(*parts)
    change = F.col("new_revenue") + F.col("cancelled_revenue") + F.col("changed_revenue")
    so_far = F.sum(change).over(Window.partitionBy("hotel").orderBy("month"))
    months = months.withColumns({"closing_revenue": so_far, "opening_revenue": so_far - change})
    names = [f"{c}_revenue" for c in ("opening", "new", "cancelled", "changed", "closing")]
    # Adding zero turns a negative zero into a plain one.
    return months.select("hotel", "month", *[(F.round(c, 2) + 0.0).alias(c) for c in names])


AGENTS_SCHEMA = "hotel string, arrival_date date, agents binary"
#: Precision of the sketches: counts are off by less than one per cent as a rule.
SKETCH_BITS = 14


def daily_agents(feed: DataFrame) -> DataFrame:
    """Per hotel and arrival date, a sketch of the different agents; sketches of several days can be merged."""
    booked = feed.select(F.upper(F.rtrim("hotel")).alias("hotel"), arrival_date().alias("arrival_date"), "agent")
    booked = booked.filter(F.col("arrival_date").isNotNull() & F.col("agent").isNotNull())
    return booked.groupBy("hotel", "arrival_date").agg(F.hll_sketch_agg("agent", F.lit(SKETCH_BITS)).alias("agents"))


def merged_agents(sketches: DataFrame, *keys) -> DataFrame:
    """One sketch for each group of ``keys``."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("agents").alias("agents"))


def active_agents(sketches: DataFrame) -> DataFrame:
    """Different agents per hotel in each month, and in the year that ends with it, from stored daily sketches."""
    months = merged_agents(sketches, "hotel", F.trunc("arrival_date", "month").alias("month"))
    years = months.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months("month", k))))
    years = merged_agents(years, "hotel", "month").withColumnRenamed("agents", "year")
    return months.join(years, ["hotel", "month"]).select(
        "hotel", "month", F.hll_sketch_estimate("agents").alias("agents_in_month"), F.hll_sketch_estimate("year").alias("agents_in_year")
    )
