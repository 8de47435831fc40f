"""Property sales cleaning: fill addresses, split them, recode a flag, remove repeated sales.

A parcel has many sales. The cleaning steps run in a fixed order: the
address is filled before it is split and before it is used as part of the
duplicate key, and it is dropped last.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import part_from_right, percent, split_at_first
from tablewright.operators import drop_columns, fill_from_group, first_per_key, repeated_groups

# Columns that identify one sale; rows equal in all of them were keyed in twice.
SALE_KEY = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
# Columns the cleaned table no longer needs.
UNUSED = ["owner_address", "tax_district", "property_address", "sale_date"]


def inspect(df: DataFrame) -> DataFrame:
    """Every sale, ordered by parcel."""
    return df.orderBy("parcel_id")


def address_candidates(df: DataFrame) -> DataFrame:
    """Each sale without an address beside every other sale of its parcel and the address it offers.

    The output is, by definition, one row per such pair; it is an equi-join on
    the parcel, so a parcel's pairs are produced where its rows meet.
    """
    a = df.filter(F.col("property_address").isNull()).select("parcel_id", "unique_id").alias("a")
    b = df.select(
        F.col("parcel_id").alias("b_parcel"),
        F.col("unique_id").alias("donor_unique_id"),
        F.col("property_address").alias("donor_address"),
    )
    pairs = a.join(b, (F.col("parcel_id") == F.col("b_parcel")) & (F.col("unique_id") != F.col("donor_unique_id")))
    return pairs.select(
        "parcel_id", "unique_id", "donor_unique_id", "donor_address", F.col("donor_address").alias("proposed_address")
    )


def fill_address(df: DataFrame) -> DataFrame:
    """Fill a missing address with the least address of another sale of the same parcel."""
    return fill_from_group(df, "property_address", ["parcel_id"], pick="min")


def split_property_address(df: DataFrame) -> DataFrame:
    """Add street (before the first comma) and city (after it, blanks kept)."""
    street, city = split_at_first("property_address", ",")
    return df.withColumns({"property_split_address": street, "property_split_city": city})


def split_owner_address(df: DataFrame) -> DataFrame:
    """Add street, city and state: commas become dots, parts 3, 2, 1 from the right, blanks kept."""
    dotted = F.replace(F.col("owner_address"), F.lit(","), F.lit("."))
    return df.withColumns(
        {
            "owner_split_address": part_from_right(dotted, 3),
            "owner_split_city": part_from_right(dotted, 2),
            "owner_split_state": part_from_right(dotted, 1),
        }
    )


def vacant_counts(df: DataFrame) -> DataFrame:
    """Sales per stored flag value (exact text); the NULL group counts 0; smallest first."""
    return (
        df.groupBy("sold_as_vacant")
        .agg(F.count("sold_as_vacant").alias("vacant_count"))
        .orderBy(F.col("vacant_count").asc())
    )


def recode_vacant(df: DataFrame) -> DataFrame:
    """``Y`` reads ``Yes`` and ``N`` reads ``No`` (case and trailing blanks ignored); else unchanged."""
    f = F.upper(F.rtrim(F.col("sold_as_vacant")))
    return df.withColumn(
        "sold_as_vacant",
        F.when(f == "Y", F.lit("Yes")).when(f == "N", F.lit("No")).otherwise(F.col("sold_as_vacant")),
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the lowest id of each group of sales equal in the sale key (NULL equals NULL)."""
    return first_per_key(df, SALE_KEY, ["unique_id"])


def duplicate_report(df: DataFrame) -> DataFrame:
    """Each sale keyed in more than once: key values, number of copies, id kept."""
    return repeated_groups(df, SALE_KEY, "unique_id")


def clean(df: DataFrame) -> DataFrame:
    """The whole cleaning: fill, split both addresses, recode, deduplicate, drop unused columns."""
    return (
        df.transform(fill_address)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(recode_vacant)
        .transform(deduplicate)
        .transform(lambda d: drop_columns(d, UNUSED))
    )


def price_by_city(df: DataFrame) -> DataFrame:
    """Per city (from the filled, split address) and sale year, over deduplicated sales: price figures."""
    sales = df.select(*dict.fromkeys(["unique_id", *SALE_KEY]))
    cleaned = sales.transform(fill_address).transform(deduplicate).transform(split_property_address)
    return (
        cleaned.groupBy(F.trim("property_split_city").alias("city"), F.year("sale_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.avg("sale_price").alias("average_price"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
        )
        .orderBy("city", "year")
    )


def resales(df: DataFrame) -> DataFrame:
    """Each sale beside the sale before it of the same parcel, over filled and deduplicated sales."""
    columns = dict.fromkeys(["unique_id", *SALE_KEY])
    sales = df.select(*columns).transform(fill_address).transform(deduplicate)
    in_order = Window.partitionBy("parcel_id").orderBy("sale_date", "unique_id")
    before = {f"previous_{c}": F.lag(c).over(in_order) for c in ("unique_id", "sale_date", "sale_price")}
    change = F.col("sale_price") - F.col("previous_sale_price")
    return (
        sales.withColumns(before)
        .filter(F.col("previous_unique_id").isNotNull())
        .select(
            "parcel_id",
            "unique_id",
            "sale_date",
            "sale_price",
            *before,
            F.date_diff("sale_date", "previous_sale_date").alias("days_held"),
            percent(change, "previous_sale_price").alias("price_change_percentage"),
        )
    )


def _close_ids(a: Column, b: Column) -> Column:
    """True if one character more, less or other, or two neighbours swapped, turns ``a`` into ``b``."""

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == b)
    return (a != b) & ((F.levenshtein(a, b) <= 1) | swap)


def mistyped_parcels(df: DataFrame) -> DataFrame:
    """Sales that are alone with their address under their parcel id, where a close id has that address too.

    Two close ids become equal when at most one character is left out of each,
    so ids meet by address and what is left of them, and only these pairs are
    compared. Addresses of a single parcel id are left out first, and repeated
    pairs of address and id are counted, as an id has many such remains. A hash
    stands for the address and a remainder.
    """
    address = F.regexp_replace(F.trim(F.upper("property_address")), " +", " ")
    sales = df.select("unique_id", "parcel_id", address.alias("address")).dropna(subset=["address", "parcel_id"])
    ids = sales.groupBy("address").agg(F.min("parcel_id").alias("least"), F.max("parcel_id").alias("greatest"))
    parcels = (
        sales.join(ids.filter("least < greatest"), "address", "left_semi")
        .groupBy("address", "parcel_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.min("unique_id").alias("unique_id"))
    )
    rest = F.transform(
        F.sequence(F.lit(0), F.length("parcel_id")),  # 0 leaves out nothing
        lambda i: F.when(i == 0, F.col("parcel_id")).otherwise(
            F.concat(F.substring("parcel_id", F.lit(1), i - 1), F.substring("parcel_id", i + 1, F.length("parcel_id")))
        ),
    )
    remains = parcels.withColumn("rest", F.explode(F.array_distinct(rest))).withColumn("place", F.xxhash64("address", "rest"))
    lone = remains.filter("sales = 1").select("place", "unique_id", "parcel_id")
    others = remains.select("place", F.col("parcel_id").alias("likely_parcel_id"), F.col("sales").alias("supporting_sales"))
    pairs = lone.join(others, "place").filter(_close_ids(F.col("parcel_id"), F.col("likely_parcel_id")))
    best = F.min(F.struct((-F.col("supporting_sales")).alias("sales"), "likely_parcel_id")).alias("best")
    found = pairs.groupBy("unique_id", "parcel_id").agg(best)
    return found.select("unique_id", "parcel_id", "best.likely_parcel_id", (-F.col("best.sales")).alias("supporting_sales"))


def price_index(df: DataFrame) -> DataFrame:
    """Price level per quarter, 100 in the first, that best explains the price changes of resold parcels.

    Least squares over the logarithms of the changes. They are added up for each
    pair of quarters by Spark; only these sums, whose number the calendar
    bounds, are solved for here. A quarter that no resales link to the first has no index.
    """
    quarters = [F.trunc(c, "quarter").alias(n) for c, n in (("previous_sale_date", "start"), ("sale_date", "end"))]
    pairs = resales(df).filter((F.col("sale_price") > 0) & (F.col("previous_sale_price") > 0))
    growth = F.log(F.col("sale_price") / F.col("previous_sale_price"))
    sums = pairs.groupBy(*quarters).agg(F.count(F.lit(1)).alias("n"), F.sum(growth).alias("growth")).collect()

    names = sorted({q for r in sums for q in (r["start"], r["end"])})
    at = {q: i for i, q in enumerate(names)}
    counts, weights, changes = np.zeros(len(names), int), np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in sums:
        a, b = at[r["start"]], at[r["end"]]
        counts[list({a, b})] += r["n"]
        if a != b:
            weights[[a, b], [b, a]] -= r["n"]
            weights[[a, b], [a, b]] += r["n"]
            changes[[a, b]] += [-r["growth"], r["growth"]]
    linked = np.arange(len(names)) == 0
    for _ in names:
        linked |= (weights[linked] != 0).any(axis=0)
    level, free = np.zeros(len(names)), np.flatnonzero(linked)[1:]
    level[free] = np.linalg.solve(weights[np.ix_(free, free)], changes[free])
    rows = [(q, int(counts[i]), float(100 * np.exp(level[i])) if linked[i] else None) for q, i in at.items()]
    return df.sparkSession.createDataFrame(rows, "quarter date, pairs bigint, price_index double").orderBy("quarter")
