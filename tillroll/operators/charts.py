"""Build sorted, labelled chart tables for use in any plotting or BI tool."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import column, columns, union_all
from tillroll.functions.amounts import round_to_cents
from tillroll.functions.labels import format_dollars, month_label, format_percent
from tillroll.operators.metrics import (
    MONTHLY_TREND,
    TOP_PRODUCTS,
    Metrics,
    segment_section_name,
)
from tillroll.operators.ranking import POSITION_COL
from tillroll.operators.roles import Roles
from tillroll.operators.trends import growth_rates

REVENUE_TREND = "revenue_trend"
GROWTH_RATES = "growth_rates"

# Title, x-axis label and y-axis label of each chart that does not depend on a segment.
_CHART_LABELS = {
    REVENUE_TREND: ("Monthly Revenue Trend", "Month", "Revenue ($)"),
    GROWTH_RATES: ("Month-over-Month Revenue Growth (%)", "Month", "Growth (%)"),
    TOP_PRODUCTS: ("Top Products by Revenue", "Revenue ($)", None),
}


def build_revenue_line(trend_df: DataFrame, month_col: str = "date") -> DataFrame:
    """Return one point per month of a ``monthly_trend``, in chronological order."""
    return trend_df.select(
        column(month_col).alias("month_end"),
        "total_revenue",
        format_dollars("total_revenue").alias("revenue_label"),
        *_chart_label_columns(*_CHART_LABELS[REVENUE_TREND]),
    ).orderBy("month_end")


def build_growth_bars(growth_df: DataFrame, month_col: str = "date") -> DataFrame:
    """Return one bar per month of ``growth_rates`` with a non-null rate. Zero counts as up."""
    growth_pct = F.col("mom_growth_pct")
    return (
        growth_df.where(growth_pct.isNotNull())
        .orderBy(column(month_col))
        .select(
            month_label(column(month_col)).alias("month"),
            growth_pct,
            F.when(growth_pct < 0, "down").otherwise("up").alias("direction"),
            *_chart_label_columns(*_CHART_LABELS[GROWTH_RATES]),
        )
    )


def build_product_bars(
    top_products_df: DataFrame, product_col: str = "product"
) -> DataFrame:
    """Number the small ``top_products`` table by ascending revenue, so the top bar is highest."""
    revenue_window = Window.orderBy(
        round_to_cents("total_revenue"), column(product_col).cast("string").desc()
    )
    return top_products_df.select(
        F.row_number().over(revenue_window).alias("position"),
        column(product_col).alias("product"),
        "total_revenue",
        format_dollars("total_revenue").alias("revenue_label"),
        *_chart_label_columns(*_CHART_LABELS[TOP_PRODUCTS]),
    ).orderBy("position")


def build_segment_slices(segments_df: DataFrame, segment_col: str) -> DataFrame:
    """Return one slice per row of a ``segment_analysis``, preserving row order."""
    return segments_df.select(
        column(segment_col).alias("segment"),
        "total_revenue",
        "revenue_share_pct",
        format_percent(F.col("revenue_share_pct")).alias("share_label"),
        *_segment_label_columns(segment_col),
    )


def build_chart_tables(metrics: Metrics) -> dict[str, DataFrame]:
    """Return the charts that a single report has data for, keyed by name and in report order."""
    if metrics.by:
        raise ValueError(
            "These charts show a single report; use chart_points with `by`."
        )
    roles, charts = metrics.roles, {}
    if metrics.key_counts[MONTHLY_TREND]:
        trend_df = metrics.monthly_trend
        charts[REVENUE_TREND] = build_revenue_line(trend_df, roles.date)
        charts[GROWTH_RATES] = build_growth_bars(
            growth_rates(trend_df, month=roles.date), roles.date
        )
    if metrics.key_counts[TOP_PRODUCTS]:
        charts[TOP_PRODUCTS] = build_product_bars(metrics.top_products, roles.product)
    for name in roles.segments:
        charts[segment_section_name(name)] = build_segment_slices(
            metrics.segment(name), name
        )
    return charts


def required_columns(roles: Roles) -> dict[str, str]:
    """Map each chart name, in report order, to the column it requires besides revenue."""
    base_columns = {
        REVENUE_TREND: roles.date,
        GROWTH_RATES: roles.date,
        TOP_PRODUCTS: roles.product,
    }
    return base_columns | {segment_section_name(name): name for name in roles.segments}


def build_chart_points(metrics: Metrics) -> DataFrame:
    """Combine all charts for any number of reports into one table, with a row per data point.

    Each row has the ``by`` columns, the ``chart``, its ``position`` in drawing order, the title and
    axis labels, a ``label`` and a ``value``. Totals are rounded to cents before computing growth.
    """
    group_cols = columns(metrics.by)
    roles = metrics.roles
    rank = F.col(POSITION_COL)
    rounded_revenue = round_to_cents("total_revenue")
    month = month_label(column(roles.date))

    def select_points(
        chart: str,
        df: DataFrame,
        label: Column,
        position: Column = rank,
        value: Column = rounded_revenue,
    ) -> DataFrame:
        static_labels = _CHART_LABELS.get(chart)
        return df.select(
            *group_cols,
            F.lit(chart).alias("chart"),
            position.cast("int").alias("position"),
            *(
                _chart_label_columns(*static_labels)
                if static_labels
                else _segment_label_columns(required_columns(roles)[chart])
            ),
            label.cast("string").alias("label"),
            value.alias("value"),
        )

    trend_df = metrics.sections[MONTHLY_TREND]
    report_window = Window.partitionBy(*group_cols)
    growth_df = growth_rates(
        trend_df.withColumn("total_revenue", rounded_revenue),
        month=roles.date,
        by=metrics.by,
    )
    growth_pct = F.col("mom_growth_pct")
    position_asc, position_desc = (
        F.row_number().over(report_window.orderBy(key)) for key in (rank, rank.desc())
    )
    segment_sections = {name: segment_section_name(name) for name in roles.segments}
    return union_all(
        [
            select_points(REVENUE_TREND, trend_df, month),
            select_points(
                GROWTH_RATES,
                growth_df.where(growth_pct.isNotNull()),
                month,
                position_asc,
                growth_pct,
            ),
            select_points(
                TOP_PRODUCTS,
                metrics.sections[TOP_PRODUCTS],
                column(roles.product),
                position_desc,
            ),
            *(
                select_points(key, metrics.sections[key], column(name))
                for name, key in segment_sections.items()
            ),
        ]
    )


def _chart_label_columns(
    title: str, x_axis: str | None = None, y_axis: str | None = None
) -> list[Column]:
    labels = {"title": title, "x_axis": x_axis, "y_axis": y_axis}
    return [F.lit(text).cast("string").alias(name) for name, text in labels.items()]


def _segment_label_columns(segment: str) -> list[Column]:
    return _chart_label_columns(f"Revenue by {' '.join(segment.split('_')).title()}")
