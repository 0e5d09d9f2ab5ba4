"""Compute all report metrics from a single aggregation of the transactions.

Revenue is rescanned only if that aggregation does not resolve the median.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.frames import columns, run_concurrently
from tillroll.operators.breakdowns import Breakdowns
from tillroll.operators.kpis import kpis_from_breakdowns, summarize
from tillroll.operators.products import TOP_N
from tillroll.operators.ranking import (
    POSITION_COL,
    revenue_sort_order,
    top_n_per_group,
    with_row_number,
)
from tillroll.operators.roles import RoleColumns, Roles
from tillroll.operators.segments import with_revenue_share
from tillroll.operators.trends import fill_missing_months

TOP_PRODUCTS = "top_products"
MONTHLY_TREND = "monthly_trend"


def segment_section_name(segment: str) -> str:
    """Return the report section name for a segment column."""
    return f"segment_{segment}"


@dataclass(frozen=True)
class Metrics:
    """Lazy DataFrames derived from one materialized aggregate, without rescanning transactions.

    Attributes:
        roles: The column roles, limited to the segments present in the input.
        by: The grouping columns that identify each independent report.
        kpis: The unrounded KPIs.
        sections: The report DataFrames by section name, with row numbers in ``POSITION_COL``.
        key_counts: Per section, the maximum number of distinct products, months or segment values
            in any one report.
    """

    roles: Roles
    by: tuple[str, ...]
    kpis: DataFrame
    sections: Mapping[str, DataFrame]
    key_counts: Mapping[str, int]

    @property
    def summary(self) -> DataFrame:
        return summarize(self.kpis)

    @property
    def top_products(self) -> DataFrame:
        return self._in_order(TOP_PRODUCTS)

    @property
    def monthly_trend(self) -> DataFrame:
        return self._in_order(MONTHLY_TREND)

    def segment(self, name: str) -> DataFrame:
        return self._in_order(segment_section_name(name))

    def _in_order(self, section: str) -> DataFrame:
        return (
            self.sections[section]
            .orderBy(*columns(self.by), POSITION_COL)
            .drop(POSITION_COL)
        )


def compute_metrics(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = (), top_n: int = TOP_N
) -> Metrics:
    """Compute KPIs, top products, the monthly trend and all segments together.

    Triggers Spark jobs when called. Raises ``ValueError`` if the revenue column is missing; other
    missing roles produce empty DataFrames, and missing segments are skipped.
    """
    role_cols = RoleColumns(df, roles)
    segments = role_cols.segments
    section_keys = {
        TOP_PRODUCTS: role_cols.product,
        MONTHLY_TREND: F.last_day(role_cols.day),
    }
    section_keys.update(
        {segment_section_name(name): key for name, key in segments.items()}
    )
    breakdowns = Breakdowns(df, role_cols, section_keys, by)
    kpis_df, key_counts = run_concurrently(
        df.sparkSession,
        [lambda: kpis_from_breakdowns(breakdowns, by), breakdowns.most_values],
    )

    products_df = breakdowns.per(TOP_PRODUCTS, roles.product).drop("revenue_std")
    sections = {
        TOP_PRODUCTS: top_n_per_group(
            products_df, revenue_sort_order(roles.product), top_n, by
        ),
        MONTHLY_TREND: fill_missing_months(
            breakdowns.per(MONTHLY_TREND, roles.date), roles.date, by
        ),
    }
    for name in segments:
        section = segment_section_name(name)
        shares_df = with_revenue_share(
            breakdowns.per(section, name), by, key_counts[section]
        )
        sections[section] = with_row_number(
            shares_df, revenue_sort_order(name), by, key_counts[section]
        )
    resolved_roles = replace(roles, segments=tuple(segments))
    return Metrics(resolved_roles, tuple(by), kpis_df, sections, key_counts)
