"""DuckDB SQL fragments for report sections.

Each query expects a ``transactions`` relation with ``sold_at``, ``product``, and decimal
``quantity`` and ``revenue`` columns. Its ``report_key`` column groups rows into independent reports.
"""

from collections.abc import Sequence

RANK_EXPR = "row_number() OVER (PARTITION BY report_key ORDER BY round(total, 2) DESC, label::VARCHAR)"

KPIS = """
    SELECT report_key, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
           trunc(coalesce(sum(quantity), 0))::BIGINT AS total_units,
           avg(revenue) AS avg_order_value, median(revenue)::DOUBLE AS median_order_value,
           count(revenue) AS num_transactions, stddev_samp(revenue) AS revenue_std,
           coalesce(min(sold_at)::DATE::VARCHAR, 'N/A') AS period_start,
           coalesce(max(sold_at)::DATE::VARCHAR, 'N/A') AS period_end
    FROM transactions GROUP BY report_key"""

MONTHS = """
    SELECT report_key, month_end, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
           count(revenue) AS num_orders, avg(revenue) AS avg_revenue
    FROM (
        SELECT report_key, last_day(unnest(generate_series(
            date_trunc('month', min(sold_at)), max(sold_at), INTERVAL 1 MONTH))) AS month_end
        FROM transactions GROUP BY report_key
        UNION ALL BY NAME
        SELECT report_key, last_day(sold_at) AS month_end, revenue FROM transactions
    )
    WHERE month_end IS NOT NULL GROUP BY ALL"""


def to_decimal(amount: str) -> str:
    """Return SQL that casts a double to decimal for order-independent sums. NaN becomes null."""
    return f"try_cast({amount} AS DECIMAL(38, 8))"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds an amount to cents, rounding half away from zero."""
    return f"round(({amount})::DECIMAL(38, 8), 2)::DOUBLE"


def growth_percent(current: str, previous: str) -> str:
    """Return SQL for percent growth: infinite if only ``previous`` is zero, null if both are."""
    return f"""CASE
        WHEN {previous} != 0 THEN ({current} / {previous} - 1) * 100
        WHEN {previous} = 0 AND {current} != 0 THEN sign({current}) * 'Infinity'::DOUBLE
    END"""


def ranked_groups_sql(group_col: str) -> str:
    """Return SQL for ranked revenue statistics grouped by ``group_col``, excluding null keys."""
    return f"""
    SELECT report_key, {RANK_EXPR} AS position, label, total::DOUBLE AS total_revenue, num_orders,
           avg_revenue, revenue_std,
           if(total = 0 AND sum(total) OVER whole = 0, NULL, 100 * total / sum(total) OVER whole)
               AS revenue_share_pct
    FROM (
        SELECT report_key, {group_col} AS label, coalesce(sum(revenue), 0) AS total,
               count(revenue) AS num_orders, avg(revenue) AS avg_revenue,
               stddev_samp(revenue) AS revenue_std
        FROM transactions WHERE {group_col} IS NOT NULL GROUP BY ALL
    ) WINDOW whole AS (PARTITION BY report_key)"""


SUMMARY = f"""
    SELECT report_key, {round_to_cents("total_revenue")} AS total_revenue, total_units,
           {round_to_cents("avg_order_value")} AS avg_order_value,
           {round_to_cents("median_order_value")} AS median_order_value, num_transactions,
           {round_to_cents("revenue_std")} AS revenue_std, period_start || ' to ' || period_end AS period
    FROM ({KPIS})"""


def report_records_sql(
    segments: Sequence[str], keys: str = "", position_type: str = "INT"
) -> str:
    """Return SQL for a full report, one row per record. ``keys`` is prepended to the select list."""
    sections = [
        f"""SELECT 'summary' AS section, 1 AS position, period AS label,
                   num_transactions AS num_orders, avg_order_value AS avg_revenue, *
            FROM ({SUMMARY})""",
        f"SELECT 'top_products' AS section, * EXCLUDE (revenue_std, revenue_share_pct)"
        f" FROM ({ranked_groups_sql('product')}) WHERE position <= 10",
        f"""SELECT 'monthly_trend' AS section, month_end::VARCHAR AS label, *,
                   row_number() OVER (PARTITION BY report_key ORDER BY month_end) AS position
            FROM ({MONTHS})""",
        *(
            f"SELECT 'segment_{name}' AS section, * REPLACE (label::VARCHAR AS label)"
            f" FROM ({ranked_groups_sql(name)})"
            for name in segments
        ),
    ]
    return f"""
    SELECT {keys} section, position::{position_type} AS position, label, total_revenue, num_orders,
           avg_revenue, revenue_std, revenue_share_pct, total_units, median_order_value
    FROM ({" UNION ALL BY NAME ".join(sections)})"""
