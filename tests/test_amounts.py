"""Tests that sums stay exact regardless of magnitude or summation order."""

from decimal import Decimal

import pytest

from tests.compare import collect_rows
from tillroll import basic_kpis, kpis


@pytest.mark.parametrize("data_type", ["decimal(18, 2)", "double"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_large_total_preserves_cent_precision(spark, data_type, partitions):
    revenue_expr = f"CAST(100000000.01 AS {data_type}) AS revenue"
    orders_df = spark.range(200_001, numPartitions=partitions).selectExpr(revenue_expr)
    actual_df = basic_kpis(orders_df).select("total_revenue")
    assert collect_rows(actual_df) == [(float(Decimal("100000000.01") * 200_001),)]


def test_decimals_beyond_double_precision_cancel_exactly(spark):
    revenue_expr = (
        "explode(array(1000000000000000.01, -1000000000000000.00, 0.02)) AS revenue"
    )
    actual_df = kpis(spark.range(1).selectExpr(revenue_expr))
    assert collect_rows(actual_df.select("total_revenue", "median_order_value")) == [
        (0.03, 0.02)
    ]
