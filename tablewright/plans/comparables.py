"""Price estimates from the most similar earlier sales.

Sales are sorted by land use, total value and year built, and cut into blocks
of a few thousand. Each sale first meets the sales of its own block. The fifth
best there bounds how far a better one can be, so afterwards it meets only the
other blocks that reach into that distance and hold an earlier sale. No sale
meets a whole land use, and no block grows with the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import percent
from tablewright.sources.workspace import new_location

BLOCK_SALES = 8192
COMPARABLES = 5
#: What a year between two buildings counts for, in units of total value.
YEAR_WEIGHT = 1000

FOUND = "sale bigint, distance bigint, age int, unique_id bigint, sale_price bigint"


def nearest_earlier(sales: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """The nearest earlier ``others`` of each sale; of equally near ones the latest, then the lowest id, come first."""
    others = others.sort_values(["day", "unique_id", "sale_price"], ascending=[False, True, True], ignore_index=True)
    value, year, day = (others[c].to_numpy() for c in ("total_value", "year_built", "day"))
    found = []
    for at in range(0, len(sales), 256):
        part = sales.iloc[at : at + 256]
        mine = {c: part[c].to_numpy()[:, None] for c in ("total_value", "year_built", "day")}
        # Others are sorted from late to early: those before this place are no earlier than any sale of the part.
        skip = int(np.searchsorted(-day, -mine["day"].max(), "right"))
        far = np.abs(mine["total_value"] - value[skip:]) + YEAR_WEIGHT * np.abs(mine["year_built"] - year[skip:])
        far[day[skip:] >= mine["day"]] = np.iinfo(np.int64).max
        if not far.shape[1]:
            continue
        last = min(COMPARABLES, far.shape[1]) - 1
        limit = np.minimum(np.partition(far, last, axis=1)[:, last], np.iinfo(np.int64).max - 1)
        row, place = np.nonzero(far <= limit[:, None])
        order = np.lexsort((place, far[row, place], row))
        row, place = row[order], place[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < COMPARABLES
        row, place = row[kept], place[kept]
        best = others.iloc[place + skip]
        found.append(
            pd.DataFrame(
                {
                    "sale": part["sale"].to_numpy()[row],
                    "distance": far[row, place],
                    "age": -best["day"].to_numpy(),
                    "unique_id": best["unique_id"].to_numpy(),
                    "sale_price": best["sale_price"].to_numpy(),
                }
            )
        )
    return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")}, dtype="int64")


def comparable_sales(sales: DataFrame) -> DataFrame:
    """Each sale's five nearest earlier sales of its land use, their median price, and how far the paid price is from it.

    Distance is the difference in total value plus 1000 for each year between
    the buildings. Sales without a value, year, date or price take no part, and
    those with fewer than five earlier sales are left out.
    """
    needed = ["land_use", "total_value", "year_built", "day", "unique_id", "sale_price"]
    rows = sales.withColumns({"day": F.unix_date("sale_date"), "year_built": F.col("year_built").cast("bigint")}).select(*needed).dropna()
    kept = new_location(sales.sparkSession, "comparable_sales")
    rows.write.parquet(f"{kept}/sales")
    rows = sales.sparkSession.read.parquet(f"{kept}/sales")
    blocks = rows.repartitionByRange(rows.count() // BLOCK_SALES + 1, *needed)
    # Written, so that block and sale numbers stay the same if a task is run again.
    blocks.select("*", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("sale")).write.parquet(f"{kept}/blocks")
    rows = sales.sparkSession.read.parquet(f"{kept}/blocks")

    near = rows.groupBy("land_use", "block").applyInPandas(lambda group: nearest_earlier(group, group), FOUND)
    near.write.parquet(f"{kept}/near")
    near = sales.sparkSession.read.schema(FOUND).parquet(f"{kept}/near")
    reach = near.groupBy("sale").agg(F.count(F.lit(1)).alias("found"), F.max(F.struct("distance", "age")).alias("last"))
    reach = reach.filter(F.col("found") == COMPARABLES).select("sale", "last")

    spans = rows.groupBy("land_use", F.col("block").alias("other_block")).agg(
        *[f(c).alias(f"{n}_{c}") for c in ("total_value", "year_built", "day") for n, f in (("min", F.min), ("max", F.max))]
    )

    def gap(c: str):
        return F.greatest(F.col(f"min_{c}") - F.col(c), F.col(c) - F.col(f"max_{c}"), F.lit(0))

    least = F.struct(
        (gap("total_value") + YEAR_WEIGHT * gap("year_built")).alias("distance"),
        (-F.least(F.col("max_day"), F.col("day") - 1)).alias("age"),
    )
    visits = (
        rows.join(reach, "sale", "left")
        .join(spans, "land_use")
        .filter((F.col("block") != F.col("other_block")) & (F.col("min_day") < F.col("day")))
        .filter(F.col("last").isNull() | (least <= F.col("last")))
        .select("land_use", F.col("other_block").alias("block"), "sale", "total_value", "year_built", "day")
    )
    others = sales.sparkSession.read.parquet(f"{kept}/blocks")
    further = visits.groupBy("land_use", "block").cogroup(others.groupBy("land_use", "block")).applyInPandas(nearest_earlier, FOUND)

    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "age", "unique_id", "sale_price"))), 1, COMPARABLES)
    found = near.unionByName(further).groupBy("sale").agg(best.alias("best")).filter(F.size("best") == COMPARABLES)
    estimate = F.array_sort("best.sale_price")[COMPARABLES // 2]
    return (
        rows.select("sale", "unique_id", "sale_price")
        .join(found, "sale")
        .select("unique_id", "sale_price", F.col("best.unique_id").alias("comparable_ids"), estimate.alias("estimated_price"))
        .withColumn("price_difference_percentage", percent(F.col("sale_price") - F.col("estimated_price"), "estimated_price"))
    )
