"""Property-sale jobs over the ``housing`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.rules import column_rules as find_rules
from tablewright.plans import comparables
from tablewright.plans import housing as hs
from tablewright.sources import new_location, read_table


def _housing(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "housing")


def inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale ordered by parcel."""
    return hs.inspect(_housing(spark, tables_dir))


def address_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales without an address paired with the other sales of their parcel."""
    return hs.address_candidates(_housing(spark, tables_dir))


def fill_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with missing addresses filled from their parcel."""
    return hs.fill_address(_housing(spark, tables_dir))


def split_property_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property addresses split into street and city."""
    df = hs.split_property_address(_housing(spark, tables_dir))
    return df.select("unique_id", "property_address", "property_split_address", "property_split_city")


def split_owner_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner addresses split into street, city and state."""
    df = hs.split_owner_address(_housing(spark, tables_dir))
    return df.select("unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state")


def vacant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per stored sold-as-vacant value."""
    return hs.vacant_counts(_housing(spark, tables_dir))


def recode_vacant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sold-as-vacant flag with Y and N spelled out."""
    return hs.recode_vacant(_housing(spark, tables_dir)).select("unique_id", "sold_as_vacant")


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with repeated entries removed, lowest id kept."""
    return hs.deduplicate(_housing(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales keyed in more than once, with copies and the id kept."""
    return hs.duplicate_report(_housing(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning job: one plan, written once, read back."""
    path = new_location(spark, "housing_clean")
    hs.clean(_housing(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale price figures per city and year after filling, splitting and deduplicating."""
    return hs.price_by_city(_housing(spark, tables_dir))


def resales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale beside the previous sale of its parcel: days held and price change."""
    return hs.resales(_housing(spark, tables_dir))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly price index from parcels sold more than once."""
    return hs.price_index(_housing(spark, tables_dir))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price estimates from the five most similar earlier sales, beside the price paid."""
    sales = _housing(spark, tables_dir).select("unique_id", *hs.SALE_KEY, "land_use", "total_value", "year_built")
    return comparables.comparable_sales(sales.transform(hs.fill_address).transform(hs.deduplicate))


def column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that identify a sale or determine another column, apart from one row in a hundred."""
    return find_rules(_housing(spark, tables_dir))
