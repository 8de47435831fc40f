"""Streaming booking job: current bookings and cancellations per arrival date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import latest_per_key
from tablewright.plans.bookings import BOOKING_ID_BUCKET_WIDTH, arrival_date, booking_bucket
from tablewright.sources.schemas import BOOKINGS
from tablewright.sources.keyed import BUCKET, KeyedTable
from tablewright.sources.tables import stream_table
from tablewright.streaming.runner import run_to_end

CURRENT_SCHEMA = "booking_id bigint, updated_at timestamp, arrival_date date, is_canceled int"
COUNTS_SCHEMA = "arrival_date date, total_bookings bigint, total_cancellations bigint"


def _contribution(version: str, sign: int) -> Column:
    """What a booking's version adds to the counts of its arrival date, or withdraws from them."""
    canceled = F.when(F.col(f"{version}.is_canceled") == 1, sign).otherwise(0)
    return F.struct(
        F.col(f"{version}.arrival_date").alias("arrival_date"),
        F.lit(sign).cast("bigint").alias("total_bookings"),
        canceled.cast("bigint").alias("total_cancellations"),
    )


def _changes(newest: DataFrame, stored: DataFrame) -> DataFrame:
    """Contributions to the counts where ``newest`` replaces or joins the stored version of a booking."""
    def version(of: str) -> Column:
        return F.struct(*[F.col(f"{of}.{c}").alias(c) for c in ("updated_at", "arrival_date", "is_canceled")])

    pairs = newest.alias("n").join(stored.alias("o"), "booking_id", "left")
    pairs = pairs.select(F.greatest(version("n"), version("o")).alias("winner"), version("o").alias("old"))
    is_new = F.col("old.updated_at").isNull()
    withdrawn = F.when(~is_new, _contribution("old", -1))
    changed = pairs.filter(is_new | (F.col("winner.updated_at") != F.col("old.updated_at")))
    return changed.select(F.inline(F.array_compact(F.array(_contribution("winner", 1), withdrawn))))


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("arrival_date").agg(
        F.sum("total_bookings").alias("total_bookings"), F.sum("total_cancellations").alias("total_cancellations")
    )


def daily_cancellations(
    spark: SparkSession,
    feed_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    bucket_width: int = BOOKING_ID_BUCKET_WIDTH,
) -> DataFrame:
    """Current bookings and cancellations per arrival date, following amendments as they stream in.

    The stored ``current`` table holds, per booking, the version with the
    greatest ``updated_at`` seen so far (only the columns the counts need),
    bucketed by booking-id range. For each batch, a booking whose current
    version changes withdraws its old version's contribution and adds the new
    one; the per-date deltas are added to the stored ``counts`` (bucketed by
    arrival month). Only touched buckets of either table are rewritten. A
    version that arrives late and is older than the stored one changes
    nothing.

    Of a batch, the newest version per booking is found once and kept. The counts
    are staged first, then the current bookings are merged, then the counts are
    published. A retried batch republishes what is staged and stages only what is
    missing; the counts' delta is computed only while ``current`` is still as it
    was before the batch.
    """
    current = KeyedTable(
        spark, f"{root}/current", CURRENT_SCHEMA, ["booking_id"], ["updated_at"],
        lambda: booking_bucket(bucket_width),
    )
    counts = KeyedTable(
        spark, f"{root}/counts", COUNTS_SCHEMA, ["arrival_date"], [],
        lambda: F.date_format(F.col("arrival_date"), "yyyy-MM"), combine=_sum_counts,
    )

    def add_batch(newest: DataFrame, batch_id: int) -> None:
        if newest.isEmpty():
            return
        if not counts.is_staged(batch_id):
            stored = current.stored_for(current.with_bucket(newest))
            old = spark.createDataFrame([], CURRENT_SCHEMA) if stored is None else stored.drop(BUCKET)
            counts.stage(_sum_counts(_changes(newest, old)), batch_id)
        current.merge(newest, batch_id)
        counts.publish(batch_id)

    feed = stream_table(spark, feed_path, BOOKINGS, max_files_per_trigger)
    slim = feed.select("booking_id", "updated_at", arrival_date().alias("arrival_date"), "is_canceled")
    run_to_end(slim, add_batch, f"{root}/checkpoint", prepare=lambda batch: latest_per_key(batch, ["booking_id"], ["updated_at"]))
    return counts.read().filter(F.col("total_bookings") > 0)
