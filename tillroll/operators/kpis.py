"""Summary KPIs: revenue, units, order values, order count and the reporting period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.frames import columns, union_all
from tillroll.functions.amounts import round_to_cents
from tillroll.functions.labels import MISSING_DATE_LABEL, format_period
from tillroll.operators.breakdowns import Breakdowns
from tillroll.operators.measures import (
    ROLLUP_MEASURES,
    coverage_measures,
    revenue_measures,
)
from tillroll.operators.roles import RoleColumns, Roles

_MONEY_KPIS = ("total_revenue", "avg_order_value", "median_order_value", "revenue_std")
_OVERALL_MEASURES = (
    *ROLLUP_MEASURES,
    "revenue_std",
    "total_units",
    "first_day",
    "last_day",
)


def basic_kpis(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute all KPIs except the median in one lazy aggregation that allows column pruning."""
    role_cols = RoleColumns(df, roles)
    measures_df = df.groupBy(*columns(by)).agg(
        *revenue_measures(role_cols.revenue),
        *coverage_measures(role_cols.quantity, role_cols.day),
    )
    return _select_kpis(measures_df, by)


def kpis(df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = ()) -> DataFrame:
    """Compute the unrounded KPIs. Triggers Spark jobs when called.

    If there are no orders, the total and count are 0 and the other statistics are null. If there
    are no dates, the period start and end are ``N/A``.
    """
    return kpis_from_breakdowns(Breakdowns(df, RoleColumns(df, roles), {}, by), by)


def kpis_from_breakdowns(breakdowns: Breakdowns, by: Sequence[str] = ()) -> DataFrame:
    """Derive the ``kpis`` result from a precomputed aggregation."""
    overall_df = breakdowns.overall().select(*columns(by), *_OVERALL_MEASURES)
    # Union and aggregate to keep groups with no median and to return a row for empty input.
    grouped = union_all([overall_df, breakdowns.medians()]).groupBy(*columns(by))
    measure_names = (*_OVERALL_MEASURES, "median_order_value")
    return _select_kpis(
        grouped.agg(*(F.max(name).alias(name) for name in measure_names)), by
    )


def summarize(kpis_df: DataFrame) -> DataFrame:
    """Format KPIs for display: round amounts to cents and combine the period into one label."""
    rounded = {
        name: round_to_cents(name) for name in _MONEY_KPIS if name in kpis_df.columns
    }
    period = format_period("period_start", "period_end")
    return kpis_df.withColumns({**rounded, "period": period}).drop(
        "period_start", "period_end"
    )


def _select_kpis(measures_df: DataFrame, by: Sequence[str]) -> DataFrame:
    median_cols = [name for name in measures_df.columns if name == "median_order_value"]
    return measures_df.selectExpr(
        *columns(by),
        "coalesce(total_revenue, 0) AS total_revenue",
        "coalesce(total_units, 0) AS total_units",
        "avg_revenue AS avg_order_value",
        *median_cols,
        "coalesce(num_orders, 0) AS num_transactions",
        "revenue_std",
        f"coalesce(string(first_day), '{MISSING_DATE_LABEL}') AS period_start",
        f"coalesce(string(last_day), '{MISSING_DATE_LABEL}') AS period_end",
    )
