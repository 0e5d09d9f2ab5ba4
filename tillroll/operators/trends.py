"""Monthly revenue, month-over-month growth and running totals.

Windows run over one row per month, so their size depends on the date range, not the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import column, columns, quote_identifier
from tillroll.functions.amounts import null_if_nan, safe_divide, sum_over_window
from tillroll.operators.measures import aggregate_revenue_by
from tillroll.operators.ranking import POSITION_COL
from tillroll.operators.roles import RoleColumns, Roles


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def monthly_trend(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute total revenue, order count and mean revenue per month, from first sale to last.

    Each month is labeled with its month-end date. The result is empty if there are no dates.
    """
    role_cols = RoleColumns(df, roles)
    totals_df = aggregate_revenue_by(
        df, role_cols.revenue, F.last_day(role_cols.day), roles.date, by
    )
    trend_df = fill_missing_months(totals_df, roles.date, by)
    return trend_df.drop(POSITION_COL).orderBy(*columns([*by, roles.date]))


def fill_missing_months(
    totals_df: DataFrame, month: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps in a monthly series with zero-revenue rows, and add a row number to every month.

    Each row is exploded into its own month plus the missing months that follow it. Joining to a
    calendar table would give the same result, but finding its date range would need a second scan.
    """
    keys, month_end = columns(by), column(month)
    month_window = Window.partitionBy(*keys).orderBy(month_end)
    months_to_next = calendar_months_between(
        month_end, F.lead(month_end).over(month_window)
    )
    gaps_df = totals_df.withColumns(
        {
            "_gap": F.coalesce(months_to_next - 1, F.lit(0)),
            "_elapsed": calendar_months_between(
                F.first(month_end).over(month_window), month_end
            ),
        }
    )
    return gaps_df.selectExpr("*", "explode(sequence(0, _gap)) AS _step").selectExpr(
        *keys,
        f"last_day(add_months({quote_identifier(month)}, _step)) AS {quote_identifier(month)}",
        "if(_step = 0, total_revenue, 0) AS total_revenue",
        "if(_step = 0, num_orders, 0) AS num_orders",
        "if(_step = 0, avg_revenue, NULL) AS avg_revenue",
        f"_elapsed + _step + 1 AS {POSITION_COL}",
    )


def growth_rates(
    trend_df: DataFrame,
    amount_col: str = "total_revenue",
    month: str = "date",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``mom_growth_pct`` and ``cumulative_revenue`` to a series with one row per month.

    Growth compares each row with the previous one, forward-filling null amounts. Growth from zero
    is infinite, or null if the amount stays zero. The running total is null where the row's own
    amount is null. The result is empty if ``amount_col`` does not exist.
    """
    if amount_col in trend_df.columns:
        amount = null_if_nan(column(amount_col).cast("double"))
    else:
        trend_df = trend_df.limit(0)
        amount = F.lit(None).cast("double")
    month_window = Window.partitionBy(*columns(by)).orderBy(column(month))
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    last_non_null = F.last(amount, ignorenulls=True)
    growth_rate = (
        safe_divide(
            last_non_null.over(cumulative_window), last_non_null.over(preceding_window)
        )
        - 1
    )
    return trend_df.withColumns(
        {
            "mom_growth_pct": growth_rate * 100,
            "cumulative_revenue": F.when(
                amount.isNotNull(), sum_over_window(amount, cumulative_window)
            ),
        }
    )


def get_latest_per_month(
    df: DataFrame,
    amount_col: str,
    date_col: str,
    version_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate versioned plan entries to one amount per ``month_end``.

    Keeps the entry with the highest ``version_col``, even if its amount is null.
    """
    latest_amount = F.max_by(
        null_if_nan(column(amount_col).cast("double")), column(version_col)
    )
    grouped = df.groupBy(*columns(by), F.last_day(column(date_col)).alias("month_end"))
    return grouped.agg(latest_amount.alias(amount_col))
