"""Hotel bookings: cleaning, cancellation rates, guest mix and revenue.

The table is a change feed: a booking can appear again with a later
``updated_at``. The analyses below count every stored row, as a report over
the raw table does; ``current_bookings`` reduces the feed to one row per
booking for the jobs that need the current state.

"Rate" and "percentage" are ``part / whole * 100`` as doubles. A party is
``Couples`` (2 adults, no children, no babies), else ``Family`` (any child or
baby), else ``Other``; a row whose head counts cannot be read is left out of
the party analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import count_if, count_text, count_text_readable, date_from_parts, percent
from tablewright.operators import alter_column_type, drop_columns, latest_per_key, update_all
from tablewright.operators.quality import split_by_reason

ARRIVAL_PARTS = ["arrival_date_year", "arrival_date_month", "arrival_date_day_of_month"]


def canceled():
    """True for a cancelled booking."""
    return F.col("is_canceled") == 1


def arrival_date():
    """The arrival date named by year text, month name and day; NULL when no real date."""
    return date_from_parts(*ARRIVAL_PARTS)


def with_arrival_date(df: DataFrame) -> DataFrame:
    """Upper-case the month name and add ``arrival_date``, keeping the three parts."""
    return df.withColumn("arrival_date_month", F.upper("arrival_date_month")).withColumn(
        "arrival_date", arrival_date()
    )


def clean(df: DataFrame) -> DataFrame:
    """Typed status date, upper-cased hotel, meal and month, one arrival date in place of its parts.

    No row is dropped. The status date must be ISO text or NULL; other text
    fails the job.
    """
    typed = alter_column_type(df, "reservation_status_date", "date")
    upper = update_all(typed, {"hotel": F.upper("hotel"), "meal": F.upper("meal")})
    return drop_columns(with_arrival_date(upper), ARRIVAL_PARTS)


def date_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the three arrival parts beside the date they name."""
    return with_arrival_date(df).select(*ARRIVAL_PARTS, "arrival_date").limit(n)


def average_stay(df: DataFrame) -> DataFrame:
    """One row: mean week nights and mean weekend nights per booking."""
    return df.agg(
        F.avg("stays_in_week_nights").alias("avg_week_nights"),
        F.avg("stays_in_weekend_nights").alias("avg_weekend_nights"),
    )


def cancel_rate(df: DataFrame) -> DataFrame:
    """One row: the percentage of bookings that were cancelled."""
    return df.agg(percent(count_if(canceled()), F.count(F.lit(1))).alias("cancellation_rate"))


def cancel_by_quarter(df: DataFrame) -> DataFrame:
    """Cancellation percentage per arrival year and quarter, in time order."""
    d = arrival_date()
    return (
        df.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
        .agg(percent(count_if(canceled()), F.count(F.lit(1))).alias("cancellation_rate"))
        .orderBy("year", "quarter")
    )


def party_type():
    """Couples, Family or Other from the parsed head counts."""
    a, c, b = (count_text(x) for x in ("adults", "children", "babies"))
    return (
        F.when((a == 2) & (c == 0) & (b == 0), F.lit("Couples"))
        .when((c > 0) | (b > 0), F.lit("Family"))
        .otherwise(F.lit("Other"))
    )


def readable_parties(df: DataFrame) -> DataFrame:
    """Rows whose three head counts can all be read, with ``booking_type``."""
    ok = count_text_readable("adults") & count_text_readable("children") & count_text_readable("babies")
    return df.filter(ok).withColumn("booking_type", party_type())


def cancel_by_segment(df: DataFrame) -> DataFrame:
    """Bookings, cancellations and cancellation percentage per party type."""
    return (
        readable_parties(df)
        .groupBy("booking_type")
        .agg(F.count(F.lit(1)).alias("total_bookings"), count_if(canceled()).alias("total_cancellations"))
        .withColumn("cancellation_percentage", percent("total_cancellations", "total_bookings"))
        .orderBy("booking_type")
    )


def guest_countries(df: DataFrame) -> DataFrame:
    """Uncancelled bookings per guest country (NULL is one country), most first."""
    return (
        df.filter(F.col("is_canceled") == 0)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("number_of_guests"))
        .orderBy(F.col("number_of_guests").desc())
    )


def rate_by_room(df: DataFrame) -> DataFrame:
    """Mean average daily rate per reserved room type."""
    return df.groupBy("reserved_room_type").agg(F.avg("adr").alias("average_adr"))


def peak_rate_by_country(df: DataFrame) -> DataFrame:
    """Highest average daily rate per guest country, highest first."""
    return (
        df.groupBy("country")
        .agg(F.max("adr").alias("highest_adr"))
        .orderBy(F.col("highest_adr").desc())
    )


def requests_by_status(df: DataFrame) -> DataFrame:
    """Total special requests per reservation status."""
    return df.groupBy("reservation_status").agg(
        F.sum(F.col("total_of_special_requests").cast("bigint")).alias("total_special_requests")
    )


def lead_time(df: DataFrame) -> DataFrame:
    """Mean lead time of cancelled and of kept bookings."""
    return df.groupBy("is_canceled").agg(F.avg("lead_time").alias("average_lead_time"))


def _with_agent(df: DataFrame) -> DataFrame:
    return df.filter(F.col("agent").isNotNull())


def cancel_by_agent(df: DataFrame) -> DataFrame:
    """Bookings, cancellations and cancellation percentage per agent, highest percentage first."""
    return (
        _with_agent(df)
        .groupBy("agent")
        .agg(F.count(F.lit(1)).alias("total_bookings"), count_if(canceled()).alias("total_cancellations"))
        .withColumn("cancellation_rate", percent("total_cancellations", "total_bookings"))
        .orderBy(F.col("cancellation_rate").desc())
    )


def sales_by_agent(df: DataFrame) -> DataFrame:
    """Mean average daily rate per agent, cancelled bookings included, highest first."""
    return (
        _with_agent(df)
        .groupBy("agent")
        .agg(F.avg("adr").alias("average_sales"))
        .orderBy(F.col("average_sales").desc())
    )


def top_agents(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agents with the highest mean daily rate, ties to the lower id."""
    return (
        _with_agent(df)
        .groupBy("agent")
        .agg(F.avg("adr").alias("_mean"))
        .orderBy(F.col("_mean").desc(), F.col("agent").asc())
        .limit(k)
        .select("agent")
    )


def agent_ranking(df: DataFrame) -> DataFrame:
    """Agents by mean daily rate, the mean of those with few bookings drawn towards that of all.

    How far depends on how much rates vary within an agent's bookings and how
    much between agents. Both follow from one small row per agent.
    """
    agents = _with_agent(df).groupBy("agent").agg(
        F.count(F.lit(1)).alias("total_bookings"), F.avg("adr").alias("mean_rate"), F.var_pop("adr").alias("_var")
    )
    n, a = F.col("total_bookings"), F.col("mean_rate")
    whole = agents.agg(
        F.struct(
            F.sum(n).alias("rows"), F.count(F.lit(1)).alias("agents"), (F.sum(n * a) / F.sum(n)).alias("mean"), F.sum(n * n).alias("squares"),
            F.sum(n * F.col("_var")).alias("within"), F.sum(n * a * a).alias("rates"),
        )
    ).scalar()
    ranked = agents.withColumn("_all", whole)
    t = {c: F.col(f"_all.{c}") for c in ("rows", "agents", "mean", "squares", "within", "rates")}

    def ratio(x, y):
        return F.coalesce(F.try_divide(x, y), F.lit(0.0))

    within = ratio(t["within"], t["rows"] - t["agents"])
    spread = t["rates"] - t["rows"] * t["mean"] * t["mean"] - (t["agents"] - 1) * within
    between = F.greatest(ratio(spread, t["rows"] - t["squares"] / t["rows"]), F.lit(0.0))
    ranked = ranked.withColumns({"_within": within, "_between": n * between})
    adjusted = t["mean"] + (a - t["mean"]) * ratio(F.col("_between"), F.col("_between") + F.col("_within"))
    return ranked.select("agent", "total_bookings", "mean_rate", adjusted.alias("adjusted_rate")).orderBy(F.desc("adjusted_rate"), "agent")


def top_agent_countries(df: DataFrame, k: int = 10) -> DataFrame:
    """Bookings per guest country for the top ``k`` agents, chosen before the country filter.

    The agent list holds at most ``k`` rows, so it is broadcast into a semi
    join and the bookings are never shuffled for it.
    """
    agents = F.broadcast(top_agents(df, k))
    return (
        df.join(agents, "agent", "left_semi")
        .filter(F.col("country").isNotNull())
        .groupBy("agent", "country")
        .agg(F.count(F.lit(1)).alias("number_of_bookings"))
        .orderBy(F.col("agent").asc(), F.col("number_of_bookings").desc())
    )


def revenue_by_segment(df: DataFrame) -> DataFrame:
    """Room revenue (rate times nights) of uncancelled bookings per party type, highest first."""
    nights = F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")
    return (
        readable_parties(df.filter(F.col("is_canceled") == 0))
        .groupBy("booking_type")
        .agg(F.sum(F.col("adr") * nights).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc())
    )


def channel_share(df: DataFrame) -> DataFrame:
    """Bookings per distribution channel and their percentage of all bookings, largest first.

    The whole is the sum of the per-channel counts (one row per channel), not a
    second scan of the table.
    """
    counts = df.groupBy("distribution_channel").agg(F.count(F.lit(1)).alias("total_bookings"))
    whole = F.sum("total_bookings").over(Window.partitionBy())
    return counts.withColumn("percentage_of_bookings", percent("total_bookings", whole)).orderBy(
        F.col("percentage_of_bookings").desc()
    )


def adr_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate median and 90th percentile of the daily rate per room type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a room type
    with very many rows is summarised map-side; rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx("adr", [0.5, 0.9], accuracy)
    return (
        df.groupBy("reserved_room_type")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
        .select(
            "reserved_room_type",
            "row_count",
            F.col("_q")[0].alias("median_adr"),
            F.col("_q")[1].alias("p90_adr"),
        )
    )


# Booking ids per storage bucket of the current table; ids grow with booking
# time, so amendments of recent bookings touch few buckets.
BOOKING_ID_BUCKET_WIDTH = 2_000_000


def booking_bucket(width: int = BOOKING_ID_BUCKET_WIDTH):
    """Storage bucket of a booking id: its range of ``width`` ids."""
    return F.floor(F.col("booking_id") / F.lit(width)).cast("bigint")


def current_bookings(feed: DataFrame) -> DataFrame:
    """One row per booking: the version with the greatest ``updated_at``."""
    return latest_per_key(feed, ["booking_id"], ["updated_at"])


def feed_checks():
    """The checks a booking row must pass to be analysed, in order."""
    parties_ok = count_text_readable("adults") & count_text_readable("children") & count_text_readable("babies")
    status = F.col("reservation_status_date")
    iso = status.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(status, "yyyy-MM-dd").isNotNull()
    return [
        ("bad_arrival_date", arrival_date().isNull()),
        ("bad_guest_counts", ~parties_ok),
        ("negative_rate", F.col("adr") < 0),
        ("bad_status_date", status.isNull() | ~F.coalesce(iso, F.lit(False))),
    ]


def validate_feed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows fit for analysis unchanged, other rows with the first failing reason)."""
    return split_by_reason(df, feed_checks())


RATE_COLUMNS = [
    "booking_id", "updated_at", "hotel", "is_canceled", "arrival_date_year", "arrival_date_month",
    "arrival_date_day_of_month", "stays_in_week_nights", "stays_in_weekend_nights", "adr",
]


def repeat_guest_share(df: DataFrame) -> DataFrame:
    """Per hotel and market segment, the share of bookings by repeated guests and how many of those are cancelled."""
    repeated = F.col("is_repeated_guest") == 1
    return (
        df.groupBy(F.upper(F.rtrim("hotel")).alias("hotel"), "market_segment")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            count_if(repeated).alias("repeat_bookings"),
            count_if(repeated & canceled()).alias("_canceled"),
        )
        .withColumn("repeat_share", percent("repeat_bookings", "total_bookings"))
        .withColumn("repeat_cancellation_rate", percent("_canceled", "repeat_bookings"))
        .drop("_canceled")
    )


def monthly_rates(df: DataFrame) -> DataFrame:
    """Per hotel and arrival month, over current uncancelled bookings: bookings, mean rate, room nights.

    The feed is reduced to current versions first; hotel names are compared
    upper-cased without surrounding blanks; bookings without a real arrival
    date are left out.
    """
    current = current_bookings(df.select(*RATE_COLUMNS)).filter(F.col("is_canceled") == 0)
    d = arrival_date()
    nights = F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")
    return (
        current.withColumn("_d", d)
        .filter(F.col("_d").isNotNull())
        .groupBy(F.upper(F.trim("hotel")).alias("hotel"), F.year("_d").alias("year"), F.month("_d").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.avg("adr").alias("average_adr"),
            F.sum(nights.cast("bigint")).alias("room_nights"),
        )
        .orderBy("hotel", "year", "month")
    )


def nightly_occupancy(df: DataFrame) -> DataFrame:
    """Per hotel and night, over current uncancelled bookings: rooms occupied, arrivals and room revenue.

    Bookings are added up by arrival and length of stay before they are spread
    over their nights. Those without a real arrival date or a night are left out.
    """
    nights = F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")
    stays = (
        current_bookings(df.select(*RATE_COLUMNS))
        .filter(F.col("is_canceled") == 0)
        .groupBy(F.upper(F.rtrim("hotel")).alias("hotel"), arrival_date().alias("_arrival"), nights.alias("_nights"))
        .agg(F.count(F.lit(1)).alias("_rooms"), F.sum("adr").alias("_adr"))
        .filter(F.col("_arrival").isNotNull() & (F.col("_nights") > 0))
    )
    last = F.date_add("_arrival", F.col("_nights") - 1)
    return (
        stays.withColumn("night", F.explode(F.sequence("_arrival", last)))
        .groupBy("hotel", "night")
        .agg(
            F.sum("_rooms").alias("occupied_rooms"),
            F.sum(F.when(F.col("night") == F.col("_arrival"), F.col("_rooms")).otherwise(0)).alias("arrivals"),
            F.sum("_adr").alias("room_revenue"),
        )
    )


def version_spans(versions: DataFrame, *buckets: str) -> DataFrame:
    """One row per booking version with ``valid_to``, when the next one replaced it, and ``is_current``.

    Rows move once, by ranges of booking ids: this brings copies and versions of a
    booking together, and leaves ids that are stored together in few tasks. They are
    sorted by ``buckets`` first, columns that follow from the id, so that a write
    in these buckets needn't sort them again.
    """
    versions = versions.drop("valid_to", "is_current").repartitionByRange("booking_id")
    versions = latest_per_key(versions, [*buckets, "booking_id", "updated_at"], [])
    following = F.lead("updated_at").over(Window.partitionBy(*buckets, "booking_id").orderBy("updated_at"))
    return versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
