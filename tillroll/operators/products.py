"""Aggregate revenue per product and select the top products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.frames import columns
from tillroll.operators.measures import aggregate_revenue_by
from tillroll.operators.ranking import POSITION_COL, revenue_sort_order, top_n_per_group
from tillroll.operators.roles import RoleColumns, Roles

TOP_N = 10


def product_rollup(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute total revenue, order count and mean revenue per product, in no particular order.

    Products with no revenue are kept with a total of 0. The result is empty if the product column
    is missing.
    """
    role_cols = RoleColumns(df, roles)
    return aggregate_revenue_by(
        df, role_cols.revenue, role_cols.product, roles.product, by
    ).drop("revenue_std")


def top_products(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = (), top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` rows of ``product_rollup`` by total revenue, in descending order."""
    top_df = top_n_per_group(
        product_rollup(df, roles, by), revenue_sort_order(roles.product), top_n, by
    )
    return top_df.orderBy(*columns(by), POSITION_COL).drop(POSITION_COL)
