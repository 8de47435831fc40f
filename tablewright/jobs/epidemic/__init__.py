"""Epidemic jobs over ``epi_deaths`` and ``epi_vaccinations``.

Jobs about one location take the alphabetically first country of the feed,
chosen lazily by a scalar subquery, so they run unchanged on any scale of
the tables. The library functions in ``tablewright.plans.epidemic`` take any
location.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tablewright.plans import epidemic as epi
from tablewright.sources import KeyedTable, VersionedTable, create_view, new_location, read_table
from tablewright.sources.schemas import EPI_DEATHS
from tablewright.streaming import epidemic as epi_stream

VIEW_NAME = "percent_population_vaccinated"
#: Last day of the daily series.
FEED_END = date(2022, 12, 31)


def _deaths(spark, tables_dir, declared: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "epi_deaths", declared=declared)


def _vacc(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "epi_vaccinations")


def first_country(deaths: DataFrame) -> Column:
    """The alphabetically first country name, as a scalar subquery."""
    return epi.countries(deaths).agg(F.min("location")).scalar()


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries' daily case and death series by location and date."""
    return epi.daily_series(_deaths(spark, tables_dir))


def case_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily case fatality of countries whose name contains the first country's name in capitals."""
    deaths = _deaths(spark, tables_dir)
    return epi.case_fatality(deaths, F.upper(first_country(deaths)))


def infection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily infected share of the population of every location."""
    return epi.infection_rate(_deaths(spark, tables_dir))


def peak_infection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest case count and infected share per location and population."""
    return epi.peak_infection(_deaths(spark, tables_dir))


def peak_deaths_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest cumulative death count per country."""
    return epi.peak_deaths_by_location(_deaths(spark, tables_dir))


def peak_deaths_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest cumulative death count of any country per continent."""
    return epi.peak_deaths_by_continent(_deaths(spark, tables_dir))


def global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries' summed new cases and deaths and the death percentage."""
    return epi.global_totals(_deaths(spark, tables_dir))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths of the first country."""
    deaths = _deaths(spark, tables_dir)
    return epi.weekly_trend(deaths, first_country(deaths))


def weekly_trend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths of every location."""
    return epi.weekly_trend_all(_deaths(spark, tables_dir))


def daily_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deaths per 100 cases of the first country."""
    deaths = _deaths(spark, tables_dir)
    return epi.daily_mortality(deaths, first_country(deaths))


def daily_mortality_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deaths per 100 cases of every location."""
    return epi.daily_mortality_all(_deaths(spark, tables_dir))


def vaccination_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running vaccinations of the first country and their share of its latest population."""
    deaths = _deaths(spark, tables_dir)
    return epi.vaccination_coverage(_vacc(spark, tables_dir), deaths, first_country(deaths))


def rolling_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries' rows joined to vaccinations with running totals and coverage."""
    return epi.rolling_vaccinations(_deaths(spark, tables_dir), _vacc(spark, tables_dir))


def vaccination_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the joined running totals as a view and read it back by name."""
    rows = epi.vaccination_view_rows(_deaths(spark, tables_dir), _vacc(spark, tables_dir))
    return create_view(rows, VIEW_NAME)


def global_cumulative_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries' vaccinations per date with a running total over all dates."""
    return epi.global_cumulative_vaccinations(_vacc(spark, tables_dir))


def current_series_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored current daily series: one row per (location, date), bucketed by month."""
    return KeyedTable(spark, root, EPI_DEATHS, epi.FEED_KEY, epi.FEED_ORDER, epi.series_bucket)


def deaths_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the daily feed with its declared schema and merge it into a stored current series.

    ``root`` names the folder of a series to start or to continue.
    """
    table = current_series_table(spark, root or new_location(spark, "epi_current_series"))
    return table.merge(_deaths(spark, tables_dir, declared=True), tag=time.time_ns())


def stream_weekly_cases(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Weekly totals per location from the feed read as a stream, late rows set aside.

    ``root`` names the folder of a stream to start or to continue with files that are new.
    """
    root = root or new_location(spark, "epi_weekly_stream")
    return epi_stream.weekly_cases(spark, f"{tables_dir.rstrip('/')}/epi_deaths.parquet", root)


def stream_current_series(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current daily series kept up to date from the feed read as a stream.

    ``root`` names the folder of a stream to start or to continue with files that are new.
    """
    root = root or new_location(spark, "epi_current_stream")
    return epi_stream.current_series(spark, f"{tables_dir.rstrip('/')}/epi_deaths.parquet", root)


def stream_rolling_vaccinations(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running vaccination totals kept current from both feeds read as streams.

    ``root`` names the folder of a stream to start or to continue with files that are new.
    """
    root = root or new_location(spark, "epi_rolling_stream")
    base = tables_dir.rstrip("/")
    return epi_stream.rolling_vaccinations(
        spark, f"{base}/epi_deaths.parquet", f"{base}/epi_vaccinations.parquet", root
    )


def continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases and deaths per continent from the current series."""
    return epi.continent_daily_totals(_deaths(spark, tables_dir))


def reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each location's daily reports arrive."""
    return epi.reporting_lag(_deaths(spark, tables_dir))


def dashboard_daily(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the daily table behind the charts, and read it back.

    ``root`` names the folder that the charts read; each run adds a snapshot there, and the latest one holds.
    """
    table = VersionedTable(spark, root or new_location(spark, "epi_dashboard"))
    rows = epi.dashboard_daily(_deaths(spark, tables_dir), _vacc(spark, tables_dir))
    return table.write(rows, (table.latest() or 0) + 1)


def vaccination_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where daily vaccinations do not add up to the rise of the reported total."""
    return epi.vaccination_reconciliation(_vacc(spark, tables_dir))
