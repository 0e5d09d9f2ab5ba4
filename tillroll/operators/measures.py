"""Shared aggregate expressions, defined once to keep all operators consistent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import columns
from tillroll.functions.amounts import mean, null_if_nan, total

# Measures reported per product or month, in output order.
ROLLUP_MEASURES = ("total_revenue", "num_orders", "avg_revenue")


def revenue_measures(revenue: Column) -> list[Column]:
    """Return aggregates for total revenue, order count, mean and sample standard deviation.

    Any row with non-null revenue counts as an order, including zero amounts and refunds.
    """
    return [
        total(revenue).alias("total_revenue"),
        F.count(revenue).alias("num_orders"),
        mean(revenue).alias("avg_revenue"),
        null_if_nan(F.stddev_samp(revenue)).alias("revenue_std"),
    ]


def coverage_measures(quantity: Column, day: Column) -> list[Column]:
    """Return aggregates for units sold (truncated after summing) and the first and last day.

    Rows with null revenue are included.
    """
    return [
        total(quantity).try_cast("long").alias("total_units"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    ]


def aggregate_revenue_by(
    df: DataFrame, revenue: Column, key: Column, key_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``revenue_measures`` for each non-null value of ``key``, aliased as ``key_name``."""
    grouped = df.where(key.isNotNull()).groupBy(*columns(by), key.alias(key_name))
    return grouped.agg(*revenue_measures(revenue))
