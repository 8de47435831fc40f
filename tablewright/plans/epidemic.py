"""Epidemic daily series: rates, peaks, weekly trends and running vaccination totals.

``deaths`` has one report row per location and date (cases, deaths,
population); ``vacc`` has daily vaccinations as text for the same locations
and dates. Rows with a NULL ``continent`` are roll-ups of several countries;
"countries" means the other rows. Location parameters accept text or a Column
(for example a scalar subquery), so a job can choose the location lazily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import integer_or_fail, percent, signed_integer, week_of_year
from tablewright.functions._col import lit
from tablewright.operators import latest_per_key, running_total, running_total_global
from tablewright.operators.quality import split_by_reason

FEED_KEY = ["location", "date"]
# Arrival order of a report; later wins, then larger counts (NULL lowest).
FEED_ORDER = ["loaded_at", "total_cases", "new_cases"]


def countries(df: DataFrame) -> DataFrame:
    """Rows of single countries: roll-up rows have a NULL continent."""
    return df.filter(F.col("continent").isNotNull())


def total_deaths_int() -> Column:
    """Cumulative deaths held as integer text, as a bigint; other text fails the job."""
    return integer_or_fail("total_deaths")


def daily_series(deaths: DataFrame) -> DataFrame:
    """Countries' daily cases, deaths and population, by location and date."""
    return countries(deaths).select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    ).orderBy("location", "date")


def case_fatality(deaths: DataFrame, part) -> DataFrame:
    """Daily deaths as a percentage of cases for countries whose name contains ``part`` (any case)."""
    td = total_deaths_int()
    return (
        countries(deaths)
        .filter(F.lower(F.col("location")).contains(F.lower(lit(part))))
        .select(
            "location",
            "date",
            "total_cases",
            td.alias("total_deaths"),
            percent(td, "total_cases").alias("death_percentage"),
        )
        .orderBy("location", "date")
    )


def infection_rate(deaths: DataFrame) -> DataFrame:
    """Daily cases as a percentage of population, for every location, roll-ups included."""
    return deaths.select(
        "location",
        "date",
        "population",
        "total_cases",
        percent("total_cases", "population").alias("percent_population_infected"),
    ).orderBy("location", "date")


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Per (location, population): highest case count and highest infected percentage."""
    share = F.try_divide(F.col("total_cases"), F.col("population"))
    return (
        deaths.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            (F.max(share) * 100).alias("percent_population_infected"),
        )
        .orderBy(F.col("percent_population_infected").desc_nulls_last())
    )


def peak_deaths_by_location(deaths: DataFrame) -> DataFrame:
    """Per country, the numerically highest cumulative death count."""
    return (
        countries(deaths)
        .groupBy("location")
        .agg(F.max(total_deaths_int()).alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last())
    )


def peak_deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Per continent, the highest cumulative death count of any one of its countries."""
    return (
        countries(deaths)
        .groupBy("continent")
        .agg(F.max(total_deaths_int()).alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last())
    )


def global_totals(deaths: DataFrame) -> DataFrame:
    """One row: countries' new cases and new deaths summed, and deaths per 100 cases."""
    return (
        countries(deaths)
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(F.col("new_deaths").cast("bigint")).alias("total_deaths"),
        )
        .withColumn("death_percentage", percent("total_deaths", "total_cases"))
    )


def _weekly(df: DataFrame, keys: list) -> DataFrame:
    return (
        df.withColumn("year", F.year("date"))
        .withColumn("week_number", week_of_year("date"))
        .groupBy(*keys)
        .agg(
            F.sum("new_cases").alias("weekly_new_cases"),
            F.sum("new_deaths").alias("weekly_new_deaths"),
        )
    )


def weekly_trend(deaths: DataFrame, location) -> DataFrame:
    """New cases and deaths per calendar week (Sunday start, 1 January in week 1) of one location."""
    one = deaths.filter(F.col("location") == lit(location))
    return (
        _weekly(one, ["location", "year", "week_number"])
        .select("location", "week_number", "year", "weekly_new_cases", "weekly_new_deaths")
        .orderBy("year", "week_number")
    )


def weekly_trend_all(deaths: DataFrame) -> DataFrame:
    """New cases and deaths per calendar week of every location."""
    return _weekly(deaths, ["location", "year", "week_number"]).select(
        "location", "year", "week_number", "weekly_new_cases", "weekly_new_deaths"
    )


def _mortality(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        percent(F.sum("new_deaths"), F.sum("new_cases")).alias("mortality_rate")
    )


def daily_mortality(deaths: DataFrame, location) -> DataFrame:
    """Per date of one location: summed new deaths per 100 summed new cases."""
    one = deaths.filter(F.col("location") == lit(location))
    return _mortality(one, ["date"]).orderBy("date")


def daily_mortality_all(deaths: DataFrame) -> DataFrame:
    """Per location and date: summed new deaths per 100 summed new cases."""
    return _mortality(deaths, ["location", "date"])


def vaccination_value(lenient: bool) -> Column:
    """Daily vaccinations read from text.

    Signed digit text (blanks trimmed) is read as a whole number. Blank text is
    0. Other text and NULL are 0 when ``lenient``, else NULL (no value).
    """
    raw = F.col("new_vaccinations")
    v = signed_integer(raw)
    if lenient:
        return F.coalesce(v, F.lit(0).cast("bigint"))
    return F.when(F.trim(raw) == "", F.lit(0).cast("bigint")).otherwise(v)


def latest_population(deaths: DataFrame) -> DataFrame:
    """Per location: the population on its latest reported date.

    If the rows of that date disagree about the population the job fails.
    """
    per_day = deaths.groupBy("location", "date").agg(
        F.min("population").alias("_lo"),
        F.max("population").alias("_hi"),
        F.count("population").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    last = per_day.groupBy("location").agg(
        F.max(F.struct("date", "_lo", "_hi", "_n", "_rows")).alias("_d")
    )
    d = F.col("_d")
    conflict = (d["_lo"] != d["_hi"]) | ((d["_n"] > 0) & (d["_n"] < d["_rows"]))
    pop = F.when(
        F.coalesce(conflict, F.lit(False)),
        F.raise_error(F.concat(F.lit("different populations on the latest date of "), F.col("location"))),
    ).otherwise(d["_lo"])
    return last.select("location", pop.cast("double").alias("population"))


def vaccination_coverage(vacc: DataFrame, deaths: DataFrame, location) -> DataFrame:
    """Running vaccinations of one location and their percentage of its latest population."""
    loc = F.col("location") == lit(location)
    v = signed_integer("new_vaccinations")
    kept = vacc.filter(loc).select("location", "date", v.alias("v")).filter(F.col("v").isNotNull())
    running = running_total(kept, "v", ["location"], "date", "cumulative_vaccinations")
    pop = latest_population(deaths.filter(loc))
    return (
        running.join(pop, "location", "left")
        .select(
            "date",
            "cumulative_vaccinations",
            percent("cumulative_vaccinations", "population").alias("coverage_percentage"),
        )
        .orderBy("date")
    )


def _vaccination_pairs(deaths: DataFrame, vacc: DataFrame, lenient: bool) -> DataFrame:
    """Every (country report, vaccination report) pair of a location and date, with a running total.

    The total runs over a location's pairs by date, all pairs of a date
    together. A location has as many rows as days and reports, so its window
    stays small however many locations there are.
    """
    c = countries(deaths).select("continent", "location", "date", "population")
    v = vacc.select("location", "date", "new_vaccinations", vaccination_value(lenient).alias("_v"))
    by_date = Window.partitionBy("location").orderBy("date")
    total = F.sum("_v").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return c.join(v, ["location", "date"]).withColumn("rolling_people_vaccinated", total).drop("_v")


def rolling_vaccinations(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Countries' rows joined to vaccinations with a running total per location (missing counts 0)."""
    pairs = _vaccination_pairs(deaths, vacc, lenient=True)
    return pairs.select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        "rolling_people_vaccinated",
        percent("rolling_people_vaccinated", "population").alias("vaccination_coverage_percentage"),
    ).orderBy("location", "date")


def vaccination_view_rows(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """The joined rows with a running total that is NULL until the first reported value."""
    pairs = _vaccination_pairs(deaths, vacc, lenient=False)
    return pairs.select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated"
    )


def global_cumulative_vaccinations(vacc: DataFrame) -> DataFrame:
    """Countries' vaccinations summed per date, with a running total over all dates."""
    v = signed_integer("new_vaccinations")
    daily = (
        countries(vacc)
        .select("date", v.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("date")
        .agg(F.sum("v").alias("daily_vaccinations"))
    )
    return running_total_global(daily, "daily_vaccinations", "date", "cumulative_vaccinations").select(
        "date", "daily_vaccinations", "cumulative_vaccinations"
    ).orderBy("date")


def series_bucket():
    """Storage bucket of a (location, date) key: its month, so late rows touch few buckets."""
    return F.date_format(F.col("date"), "yyyy-MM")


def current_series(feed: DataFrame) -> DataFrame:
    """One row per (location, date): the latest arrival, ties to larger counts."""
    return latest_per_key(feed, FEED_KEY, FEED_ORDER)




def feed_checks():
    """The checks a daily report row must pass, in order."""
    return [
        ("negative_count", (F.col("new_cases") < 0) | (F.col("new_deaths") < 0)),
        (
            "bad_total_deaths",
            F.col("total_deaths").isNotNull() & ~F.col("total_deaths").rlike(r"^[0-9]+$"),
        ),
        ("missing_population", F.col("population").isNull() | (F.col("population") <= 0)),
    ]


def validate_feed(deaths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with the first failing reason)."""
    return split_by_reason(deaths, feed_checks())


def continent_daily_totals(deaths: DataFrame) -> DataFrame:
    """Per continent and date, from the current series: summed new cases and deaths, reporting countries.

    Repeated and restated reports are reduced to the current one first, so a
    re-sent day is not counted twice.
    """
    columns = dict.fromkeys([*FEED_KEY, *FEED_ORDER, "continent", "new_cases", "new_deaths"])
    current = countries(current_series(deaths.select(*columns)))
    return (
        current.groupBy("continent", "date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.countDistinct("location").alias("reporting_countries"),
        )
        .orderBy("continent", "date")
    )


# A report is late when it arrives this many whole days or more after its day began (UTC).
LATE_AFTER_DAYS = 3


def reporting_lag(deaths: DataFrame) -> DataFrame:
    """Per location: report rows, rows arriving late, their percentage, and the longest delay in days."""
    delay = F.floor(
        (F.unix_seconds(F.col("loaded_at")) - F.unix_date(F.col("date")).cast("bigint") * 86400) / 86400
    ).cast("int")
    return (
        deaths.withColumn("_delay", delay)
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("report_rows"),
            F.count_if(F.col("_delay") >= LATE_AFTER_DAYS).alias("late_rows"),
            F.max("_delay").alias("max_delay_days"),
        )
        .withColumn("late_percentage", percent("late_rows", "report_rows"))
        .select("location", "report_rows", "late_rows", "late_percentage", "max_delay_days")
    )


def dashboard_daily(deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Current daily rows of countries with seven-day means and vaccinations so far.

    Vaccinations of days without a death report count too. Windows are per
    location, which has one row a day.
    """
    kept = ["new_cases", "new_deaths", "population", "continent"]
    reports = latest_per_key(countries(deaths).select(*FEED_KEY, "loaded_at", *kept), FEED_KEY, ["loaded_at", *kept])
    doses = vacc.select(*FEED_KEY, "loaded_at", vaccination_value(lenient=True).alias("_v"))
    doses = latest_per_key(doses, FEED_KEY, ["loaded_at", "_v"]).drop("loaded_at")
    by_date = Window.partitionBy("location").orderBy(F.unix_date("date"))
    week, so_far = by_date.rangeBetween(-6, 0), by_date.rangeBetween(Window.unboundedPreceding, 0)
    return (
        reports.join(doses, FEED_KEY, "full")
        .withColumns(
            {
                "average_new_cases": F.avg("new_cases").over(week),
                "average_new_deaths": F.avg("new_deaths").over(week),
                "vaccinations_so_far": F.coalesce(F.sum("_v").over(so_far), F.lit(0).cast("bigint")),
            }
        )
        .filter(F.col("loaded_at").isNotNull())
        .select(
            "continent", "location", "date", "population", "new_cases", "new_deaths",
            "average_new_cases", "average_new_deaths", "vaccinations_so_far",
            percent("vaccinations_so_far", "population").alias("vaccinations_percentage"),
        )
    )


def vaccination_reconciliation(vacc: DataFrame) -> DataFrame:
    """Where the rise of a location's reported total differs from the sum of its daily vaccinations."""
    order = ["loaded_at", "total_vaccinations", "new_vaccinations"]
    current = latest_per_key(vacc.select(*FEED_KEY, *order), FEED_KEY, order)
    by_date = Window.partitionBy("location").orderBy("date")
    v = signed_integer("new_vaccinations")
    sums = current.withColumns({"_sum": F.coalesce(F.sum(v).over(by_date), F.lit(0)), "_read": F.count(v).over(by_date)})
    totals = sums.filter(F.col("total_vaccinations").isNotNull())
    before = {f"previous_{c}": F.lag(c).over(by_date) for c in ("date", "total_vaccinations", "_sum", "_read")}
    return (
        totals.withColumns(before)
        .filter(F.col("previous_date").isNotNull())
        .select(
            "location",
            "date",
            "previous_date",
            (F.col("total_vaccinations") - F.col("previous_total_vaccinations")).alias("reported_rise"),
            (F.col("_sum") - F.col("previous__sum")).alias("daily_sum"),
            (F.date_diff("date", "previous_date") - (F.col("_read") - F.col("previous__read"))).alias("unread_days"),
        )
        .withColumn("difference", F.col("reported_rise") - F.col("daily_sum"))
        .filter(F.col("difference") != 0)
    )
