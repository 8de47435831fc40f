"""Hotel booking jobs over the ``bookings`` change feed."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablewright.plans import bookings as bk
from tablewright.plans import demand, monthly_load as loading
from tablewright.sources import KeyedTable, new_location, read_table
from tablewright.sources.commits import commit, committed_folders, is_committed
from tablewright.sources.keyed import BUCKET
from tablewright.sources.schemas import BOOKINGS
from tablewright.streaming import bookings as bk_stream


def _bookings(spark, tables_dir, declared: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "bookings", declared=declared)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the bookings table, write it once and read it back."""
    return write_table(bk.clean(_bookings(spark, tables_dir)), new_location(spark, "bookings_clean"))


def date_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten bookings with their arrival parts beside the combined date."""
    return bk.date_preview(_bookings(spark, tables_dir), 10)


def average_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean week and weekend nights per booking."""
    return bk.average_stay(_bookings(spark, tables_dir))


def cancel_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of bookings cancelled."""
    return bk.cancel_rate(_bookings(spark, tables_dir))


def cancel_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation percentage per arrival year and quarter."""
    return bk.cancel_by_quarter(_bookings(spark, tables_dir))


def cancel_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and cancellation percentage per party type."""
    return bk.cancel_by_segment(_bookings(spark, tables_dir))


def guest_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncancelled bookings per guest country."""
    return bk.guest_countries(_bookings(spark, tables_dir))


def rate_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily rate per reserved room type."""
    return bk.rate_by_room(_bookings(spark, tables_dir))


def peak_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest daily rate per guest country."""
    return bk.peak_rate_by_country(_bookings(spark, tables_dir))


def requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Special requests per reservation status."""
    return bk.requests_by_status(_bookings(spark, tables_dir))


def lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lead time of cancelled and kept bookings."""
    return bk.lead_time(_bookings(spark, tables_dir))


def cancel_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation figures per travel agent."""
    return bk.cancel_by_agent(_bookings(spark, tables_dir))


def repeat_guest_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bookings by repeated guests per hotel and market segment, and their cancellation rate."""
    return bk.repeat_guest_share(_bookings(spark, tables_dir))


def sales_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily rate per travel agent."""
    return bk.sales_by_agent(_bookings(spark, tables_dir))


def top_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten agents with the highest mean daily rate."""
    return bk.top_agents(_bookings(spark, tables_dir), 10)


def top_agent_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per guest country of the ten agents with the highest mean daily rate."""
    return bk.top_agent_countries(_bookings(spark, tables_dir), 10)


def revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room revenue of uncancelled bookings per party type."""
    return bk.revenue_by_segment(_bookings(spark, tables_dir))


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and share of all bookings per distribution channel."""
    return bk.channel_share(_bookings(spark, tables_dir))


def adr_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the daily rate per room type."""
    return bk.adr_quantiles(_bookings(spark, tables_dir))


def current_table(spark: SparkSession, root: str, width: int = bk.BOOKING_ID_BUCKET_WIDTH) -> KeyedTable:
    """The stored current bookings: one row per booking, bucketed by booking-id range."""
    return KeyedTable(spark, root, BOOKINGS, ["booking_id"], ["updated_at"], lambda: bk.booking_bucket(width))


def status_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the feed with its declared schema and merge it into a stored current table.

    ``root`` names the folder of a table to start or to continue.
    """
    table = current_table(spark, root or new_location(spark, "bookings_current"))
    return table.merge(_bookings(spark, tables_dir, declared=True), tag=time.time_ns())


def stream_daily_cancellations(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current bookings and cancellations per arrival date, kept by a stream over the feed.

    ``root`` names the folder of a stream to start or to continue with files that are new.
    """
    root = root or new_location(spark, "bookings_daily_stream")
    return bk_stream.daily_cancellations(spark, f"{tables_dir.rstrip('/')}/bookings.parquet", root)


def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a cancellation model on current bookings and score the held-out ones."""
    from tablewright.plans import cancellation

    root = new_location(spark, "bookings_cancellation_model")
    current = bk.current_bookings(_bookings(spark, tables_dir))
    return cancellation.train_and_score(current, root)


def monthly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, mean rate and room nights per hotel and arrival month of current bookings."""
    return bk.monthly_rates(_bookings(spark, tables_dir))


def nightly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms occupied, arrivals and room revenue per hotel and night."""
    return bk.nightly_occupancy(_bookings(spark, tables_dir))


def version_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the feed into a stored history of all booking versions, each with the time it was valid.

    ``root`` names the folder of a history to start or to continue.
    """
    schema = f"{BOOKINGS}, valid_to timestamp, is_current boolean"
    root = root or new_location(spark, "bookings_history")
    table = KeyedTable(
        spark, root, schema, ["booking_id", "updated_at"], [], bk.booking_bucket,
        combine=lambda rows: bk.version_spans(rows, BUCKET), gathered=True, repeatable=True,
    )
    feed = _bookings(spark, tables_dir, declared=True)
    return table.merge(feed.selectExpr("*", "timestamp(null) valid_to", "boolean(null) is_current"), tag=time.time_ns())


def on_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings on the books 90, 60, 30 and 7 days before each arrival date, and those that stand now."""
    return demand.on_books(_bookings(spark, tables_dir))


def survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bookings still uncancelled by days since booking."""
    return demand.survival(_bookings(spark, tables_dir))


def agent_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents by mean daily rate, drawn towards the overall mean where bookings are few."""
    return bk.agent_ranking(_bookings(spark, tables_dir))


def revenue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected room revenue moved each month, by new, cancelled and changed bookings."""
    return demand.revenue_changes(_bookings(spark, tables_dir))


def agents_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored summaries of agents, one per hotel and arrival date, bucketed by month."""
    keys = ["hotel", "arrival_date"]
    return KeyedTable(
        spark, root, demand.AGENTS_SCHEMA, keys, [], lambda: F.date_format("arrival_date", "yyyy-MM"),
        combine=lambda rows: demand.merged_agents(rows, *keys),
    )


def active_agents(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Different agents per hotel and month, and in the year up to it, from stored daily summaries.

    ``root`` names the folder of summaries to start or to continue.
    """
    table = agents_table(spark, root or new_location(spark, "bookings_agents"))
    return demand.active_agents(table.merge(demand.daily_agents(_bookings(spark, tables_dir)), tag=time.time_ns()))


def monthly_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the months of the feed that are not yet in a stored current table, and return the log of all loads.

    ``root`` names the folder to start or to continue. It holds the current
    bookings (``table``), rejected rows with their reason by month
    (``quarantine``) and the log. A month in the log is not loaded again. The log
    of a load is written first: a load that was interrupted after that is
    finished by the next run, with the figures it began with.
    """
    root = (root or new_location(spark, "bookings_monthly")).rstrip("/")
    table = current_table(spark, f"{root}/table")
    batches = loading.monthly_batches(_bookings(spark, tables_dir, declared=True))

    def logged() -> list[str]:
        return sorted(committed_folders(spark, f"{root}/log/load=*"))

    def finish(load: int) -> None:
        done = f"{root}/finished/load={load:06d}"
        if is_committed(spark, done):
            return
        months = spark.read.schema(loading.LOG_SCHEMA).parquet(f"{root}/log/load={load:06d}").select("month")
        rows = batches.join(F.broadcast(months), "month")  # one row per month of the calendar
        rejected = rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rejected.partitionBy("month").parquet(f"{root}/quarantine")
        table.merge(rows.filter(F.col("reason").isNull()), tag=load)
        commit(spark, done)

    loads = logged()
    new = batches
    if loads:
        finish(len(loads))
        log = spark.read.schema(loading.LOG_SCHEMA).parquet(*loads)
        new = batches.join(F.broadcast(log.select("month")), "month", "left_anti")
    if not new.isEmpty():
        stored = table.stored_for(table.with_bucket(new))
        place = f"{root}/log/load={len(loads) + 1:06d}"
        loading.load_log(new, stored, table.read().count()).coalesce(1).write.mode("overwrite").parquet(place)
        commit(spark, place)
        finish(len(loads) + 1)
    loads = logged()
    return spark.read.schema(loading.LOG_SCHEMA).parquet(*loads) if loads else spark.createDataFrame([], loading.LOG_SCHEMA)
