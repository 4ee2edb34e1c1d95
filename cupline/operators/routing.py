"""Merging the two feeds, filtering and routing drink rows.

All of these are narrow transformations: no shuffle, no state. They work the
same on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupline.schemas import (
    COCONUT_MILK_CODE,
    HIGH_CALORIE_THRESHOLD,
    NO_MILK_CODE,
    POSITION_COLUMNS,
    PRODUCT_COLUMNS,
    ROUTE_COCONUT_MILK,
    ROUTE_HIGH_CALORIE,
    ROUTE_NO_MILK,
    ROUTE_OTHER_MILK,
)

MERGED_COLUMNS = POSITION_COLUMNS + PRODUCT_COLUMNS


def merge_feeds(
    cdc_rows: DataFrame, direct_rows: DataFrame, columns: list[str] = MERGED_COLUMNS
) -> DataFrame:
    """UNION ALL of the decoded change feed and the decoded direct feed.

    Duplicates are kept and there is no order between the feeds; ``topic``
    tells the source.
    """
    return cdc_rows.select(*columns).unionByName(direct_rows.select(*columns))


def is_high_calorie(calories: Column, threshold: float = HIGH_CALORIE_THRESHOLD) -> Column:
    """Calories strictly above the threshold. NaN never qualifies (Spark orders
    NaN above every number, so the guard is needed); +Infinity does."""
    return (calories > F.lit(threshold)) & ~F.isnan(calories)


def high_calorie(rows: DataFrame, threshold: float = HIGH_CALORIE_THRESHOLD) -> DataFrame:
    return rows.where(is_high_calorie(F.col("calories"), threshold))


def milk_route(milk: Column) -> Column:
    """Exactly one milk route per row; the first matching branch wins.

    0 (or -0.0) is no milk, 4 is coconut milk, everything else (other codes,
    fractions, negatives, NaN) is other milk.
    """
    return (
        F.when(milk == F.lit(NO_MILK_CODE), F.lit(ROUTE_NO_MILK))
        .when(milk == F.lit(COCONUT_MILK_CODE), F.lit(ROUTE_COCONUT_MILK))
        .otherwise(F.lit(ROUTE_OTHER_MILK))
    )


def route_by_milk(rows: DataFrame) -> DataFrame:
    return rows.withColumn("route", milk_route(F.col("milk")))


def no_milk(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("milk") == F.lit(NO_MILK_CODE))


def coconut_milk(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("milk") == F.lit(COCONUT_MILK_CODE))


def other_milk(rows: DataFrame) -> DataFrame:
    milk = F.col("milk")
    # NaN equals neither code, so it lands here as well.
    return rows.where(~((milk == F.lit(NO_MILK_CODE)) | (milk == F.lit(COCONUT_MILK_CODE))))


def keyed_records(rows: DataFrame) -> DataFrame:
    """Rows that carry a key (an empty string is a key). Input of the
    projections and the join; routes and aggregates keep null keys."""
    return rows.where(F.col("key").isNotNull())


def route_records(rows: DataFrame, threshold: float = HIGH_CALORIE_THRESHOLD) -> DataFrame:
    """One output record per write of the routing job.

    Each row goes once to its milk route and, when high-calorie, once more to
    ``high_calorie``. A single generator over each row, so there is no union
    and the input is read once.
    """
    targets = F.array_compact(
        F.array(
            milk_route(F.col("milk")),
            F.when(is_high_calorie(F.col("calories"), threshold), F.lit(ROUTE_HIGH_CALORIE)),
        )
    )
    return rows.select(F.explode(targets).alias("route"), *MERGED_COLUMNS)


def metric_pairs(rows: DataFrame, name: str, value: str = "calories") -> DataFrame:
    """(constant key, value) pairs: the shape the all-time aggregates group by."""
    return rows.select(F.lit(name).alias("key"), F.col(value))
