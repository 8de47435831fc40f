"""Streaming epidemic jobs: current series, weekly totals with late rows, running vaccinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import monday_on_or_before, percent, utc_midnight
from tablewright.plans import epidemic as epi
from tablewright.sources.schemas import EPI_DEATHS, EPI_VACCINATIONS
from tablewright.sources.keyed import KeyedTable, rebalanced
from tablewright.sources.snapshots import VersionedTable
from tablewright.sources.tables import stream_table
from tablewright.streaming.runner import run_to_end, state_before

# Rows may count towards a week until this many days after the week's Monday.
WEEK_CLOSES_AFTER_DAYS = 21


def current_series(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert each micro-batch of the daily feed into a stored current series; return the final table.

    The merge keeps, per (location, date), the greatest row by arrival time,
    then larger counts; it is associative, so any split of the feed into
    batches gives the table the batch job gives. Each batch rewrites only the
    months it touches.
    """
    table = KeyedTable(spark, f"{root}/table", EPI_DEATHS, epi.FEED_KEY, epi.FEED_ORDER, epi.series_bucket)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.merge(batch, batch_id)

    feed = stream_table(spark, feed_path, EPI_DEATHS, max_files_per_trigger)
    run_to_end(feed, upsert, f"{root}/checkpoint")
    return table.read()


WEEKLY_COLUMNS = ["location", "week_start", "weekly_new_cases", "weekly_new_deaths", "counted_rows"]


def week_columns(df: DataFrame) -> DataFrame:
    """Add the Monday ``week_start`` and the instant ``week_closes`` (midnight UTC) after which rows are late."""
    start = monday_on_or_before("date")
    return df.withColumn("week_start", start).withColumn(
        "week_closes", utc_midnight(F.date_add(start, WEEK_CLOSES_AFTER_DAYS))
    )


def _week_month() -> Column:
    return F.date_format(monday_on_or_before("date"), "yyyy-MM")


def _sum_weeks(reports: DataFrame) -> DataFrame:
    return week_columns(reports).groupBy("location", "week_start").agg(
        F.sum("new_cases").alias("weekly_new_cases"),
        F.sum("new_deaths").alias("weekly_new_deaths"),
        F.count(F.lit(1)).alias("counted_rows"),
    )


def report_tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable]:
    """The distinct reports counted towards their weeks, and those that came too late, by month of the week."""
    return tuple(
        KeyedTable(spark, f"{root}/{name}", EPI_DEATHS, [], [], _week_month, combine=lambda rows: rows.distinct())
        for name in ("counted", "late")
    )


CLOSED_WEEKS = (
    "location string, week_start date, weekly_new_cases double, weekly_new_deaths double, counted_rows bigint, "
    "batch int, entry string"
)


def closed_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The weeks that have closed, by the batch that wrote them.

    ``entry`` is ``emitted`` once per week, and ``corrected`` where rows that
    arrived in time reached the stream after the week had been emitted.
    """
    return spark.read.schema(CLOSED_WEEKS).parquet(f"{root}/closed")


def weekly_cases(
    spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weekly new cases and deaths per location from the daily feed read as a stream.

    A row counts towards its week (Monday start) if it arrived before
    midnight UTC 21 days after the week's Monday; later rows go to the
    ``late`` table. Both tables hold each distinct row once, in whatever order
    and batch it and its copies come, so every row of the feed is in one of
    them. A batch rewrites only the months it reaches. A week is emitted once,
    as soon as a row has arrived after it closed. In a feed in order of arrival
    it cannot change after that; in any other, changes are written as
    corrections (see ``closed_weeks``). The returned table has every week,
    closed or still open when the input ends.
    """
    counted, late = report_tables(spark, root)
    newest = VersionedTable(spark, f"{root}/newest", "newest timestamp")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        in_time = F.col("loaded_at") < F.col("week_closes")
        rows = week_columns(batch)
        for table, part in ((counted, rows.filter(in_time)), (late, rows.filter(~in_time))):
            if not part.isEmpty():
                table.merge(part, batch_id)

        _, before = state_before(newest, batch_id)
        previous = before.first()[0] if before is not None else None
        latest = batch.agg(F.max("loaded_at")).first()[0]
        latest = max(latest, previous) if previous is not None else latest
        newest.write(spark.createDataFrame([(latest,)], "newest timestamp"), batch_id + 1)
        closes = utc_midnight(F.date_add("week_start", WEEK_CLOSES_AFTER_DAYS))
        weeks, known = counted.read(), F.lit(None)
        if previous is not None:
            # Months of the weeks that can close now or changed; a day of margin covers time zones.
            since = F.date_format(F.date_sub(F.to_date(F.lit(previous)), WEEK_CLOSES_AFTER_DAYS + 1), "yyyy-MM")
            first = F.least(since, F.lit(rows.filter(in_time).agg(F.min(_week_month())).first()[0]))
            weeks, known = counted.read_buckets(F.col("bucket") >= first), F.col("known")
        weeks = _sum_weeks(weeks).filter(closes <= F.lit(latest))
        if previous is not None:
            written = closed_weeks(spark, root).filter(
                (F.col("batch") < batch_id) & (F.col("week_start") >= F.to_date(F.concat(first, F.lit("-01"))))
            )
            # Rows are only ever added to a week, so their number tells whether it changed.
            written = written.groupBy("location", "week_start").agg(F.max("counted_rows").alias("known"))
            weeks = weeks.join(written, ["location", "week_start"], "left")
            weeks = weeks.filter(known.isNull() | (F.col("counted_rows") > known))
        entry = F.when(known.isNull(), "emitted").otherwise("corrected").alias("entry")
        weeks.select(*WEEKLY_COLUMNS, entry).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "entry"
        ).parquet(f"{root}/closed/batch={batch_id}")

    run_to_end(stream_table(spark, feed_path, EPI_DEATHS, max_files_per_trigger), add_batch, f"{root}/checkpoint")
    return _sum_weeks(counted.read()).select(*WEEKLY_COLUMNS)


FEED_ROWS = (
    "kind string, iso_code string, continent string, location string, date date, population double, "
    "new_vaccinations string, loaded_at timestamp"
)
DAYS_SCHEMA = "location string, date date, death_rows bigint, vaccinations bigint"
MONTHS_SCHEMA = "location string, month string, month_total bigint, version int"
RUNNING_SCHEMA = "location string, date date, rolling_people_vaccinated bigint, version int"
PAIR_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations"]
RESULT_COLUMNS = PAIR_COLUMNS + ["rolling_people_vaccinated", "vaccination_coverage_percentage"]


def _month(c: str = "date"):
    return F.date_format(F.col(c), "yyyy-MM")


def _sum_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("location", "date").agg(
        F.sum("death_rows").alias("death_rows"), F.sum("vaccinations").alias("vaccinations")
    )


def rolling_vaccinations(
    spark: SparkSession,
    deaths_path: str,
    vacc_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running vaccination totals kept current while both daily feeds stream in.

    Stored parts, each updated only where a batch reaches:

    - ``inputs``: every arrived row, by batch and month;
    - ``pairs``: the joined (country report, vaccination report) rows; a batch
      adds the pairs its rows form with each other and with stored rows of the
      same (location, date), reading only the months it touches;
    - ``days``: per (location, date), the number of country report rows and
      the sum of vaccinations read leniently (additive);
    - ``months``: per (location, month), the sum over its days of report rows
      times vaccinations, which is what the month adds to the running total;
    - ``running``: per (location, date), the running total.

    Within one (location, date) the pairs' vaccinations add up to report rows
    times the vaccination sum. A late row changes its day and every later day
    of its location, so a batch rewrites ``running`` from the earliest month
    it touches onward, starting from the sum of the earlier ``months`` rows:
    the cost of a batch follows the months it reaches back to, not the
    length of the history. The result rows are the pairs joined to the
    running totals.
    """
    inputs_root, pairs_root = f"{root}/inputs", f"{root}/pairs"
    days = KeyedTable(spark, f"{root}/days", DAYS_SCHEMA, ["location", "date"], [], _month, combine=_sum_days)
    months_t = KeyedTable(spark, f"{root}/months", MONTHS_SCHEMA, ["location", "month"], ["version"], lambda: F.col("month"))
    running = KeyedTable(spark, f"{root}/running", RUNNING_SCHEMA, ["location", "date"], ["version"], _month)
    input_schema = FEED_ROWS + ", batch int, month string"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rebalanced(batch.withColumn("month", _month()), "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(
            f"{inputs_root}/batch={batch_id}"
        )
        # Months this batch touches: at most one value per month of the series.
        months = sorted(r[0] for r in batch.select(_month()).distinct().collect())
        earlier = spark.read.schema(input_schema).parquet(inputs_root).filter(
            (F.col("batch") < batch_id) & F.col("month").isin(months)
        ).drop("batch", "month")
        new_d = epi.countries(batch.filter(F.col("kind") == "deaths"))
        new_v = batch.filter(F.col("kind") == "vaccinations")
        old_d = epi.countries(earlier.filter(F.col("kind") == "deaths"))
        old_v = earlier.filter(F.col("kind") == "vaccinations")

        def pairs(d: DataFrame, v: DataFrame) -> DataFrame:
            left = d.select("continent", "location", "date", "population")
            right = v.select("location", "date", "new_vaccinations")
            return left.join(right, ["location", "date"]).select(*PAIR_COLUMNS)

        added = pairs(new_d, old_v.unionByName(new_v)).unionByName(pairs(old_d, new_v))
        rebalanced(added.withColumn("month", _month()), "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(
            f"{pairs_root}/batch={batch_id}"
        )

        zero = F.lit(0).cast("bigint")
        partial = new_d.select("location", "date", F.lit(1).cast("bigint").alias("death_rows"), zero.alias("vaccinations")).unionByName(
            new_v.select("location", "date", zero.alias("death_rows"), epi.vaccination_value(lenient=True).alias("vaccinations"))
        )
        if not days.is_staged(batch_id):
            days.stage(_sum_days(partial), batch_id)
        days.publish(batch_id)

        first = months[0]
        recent = days.read_buckets(F.col("bucket") >= first)
        day_total = F.col("death_rows") * F.col("vaccinations")
        if not months_t.is_staged(batch_id):
            touched = recent.filter(_month().isin(months)).groupBy("location", _month().alias("month")).agg(
                F.sum(day_total).alias("month_total")
            )
            months_t.stage(touched.withColumn("version", F.lit(batch_id)), batch_id)
        months_t.publish(batch_id)

        if not running.is_staged(batch_id):
            offsets = months_t.read().filter(F.col("month") < first).groupBy("location").agg(
                F.sum("month_total").alias("_offset")
            )
            w = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            within = recent.select("location", "date", F.sum(day_total).over(w).alias("_within"))
            rebuilt = within.join(offsets, "location", "left").select(
                "location",
                "date",
                F.when(F.col("_offset").isNull(), F.col("_within"))
                .when(F.col("_within").isNull(), F.col("_offset"))
                .otherwise(F.col("_within") + F.col("_offset"))
                .alias("rolling_people_vaccinated"),
                F.lit(batch_id).alias("version"),
            )
            running.stage(rebuilt, batch_id)
        running.publish(batch_id)

    deaths = stream_table(spark, deaths_path, EPI_DEATHS, max_files_per_trigger).select(
        F.lit("deaths").alias("kind"), "iso_code", "continent", "location", "date", "population",
        F.lit(None).cast("string").alias("new_vaccinations"), "loaded_at",
    )
    vacc = stream_table(spark, vacc_path, EPI_VACCINATIONS, max_files_per_trigger).select(
        F.lit("vaccinations").alias("kind"), "iso_code", "continent", "location", "date",
        F.lit(None).cast("double").alias("population"), "new_vaccinations", "loaded_at",
    )
    run_to_end(deaths.unionByName(vacc), add_batch, f"{root}/checkpoint")
    if not running.has_rows():
        empty = epi.rolling_vaccinations(
            spark.createDataFrame([], EPI_DEATHS), spark.createDataFrame([], EPI_VACCINATIONS)
        )
        return empty.select(*RESULT_COLUMNS)
    stored_pairs = spark.read.schema(
        "continent string, location string, date date, population double, new_vaccinations string, "
        "batch int, month string"
    ).parquet(pairs_root)
    return (
        stored_pairs.join(running.read().drop("version"), ["location", "date"])
        .withColumn("vaccination_coverage_percentage", percent("rolling_people_vaccinated", "population"))
        .select(*RESULT_COLUMNS)
    )
