"""DuckDB reference SQL for the ledger queries."""

from tillroll.queries.report_sql import (
    KPIS,
    MONTHS,
    SUMMARY,
    round_to_cents,
    to_decimal,
    ranked_groups_sql,
    growth_percent,
    report_records_sql,
)


def _transactions_cte(report_key: str) -> str:
    return f"""
    WITH transactions AS (
        SELECT {report_key} AS report_key, order_date AS sold_at,
               * REPLACE ({to_decimal("quantity")} AS quantity, {to_decimal("revenue")} AS revenue)
        FROM sales_ledger
    )"""


def _exclusions_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS used_rows,
           count(*) - count({name}) AS excluded_rows,
           coalesce(sum(revenue) FILTER ({name} IS NULL), 0)::DOUBLE AS excluded_revenue
    FROM transactions"""


_ALL, _PER_STORE, _PER_PRODUCT = map(_transactions_cte, ("0", "store_id", "product"))
_ROLLUP_COLUMNS = "total_revenue, num_orders, avg_revenue"
_SEGMENT_COLUMNS = """
    total_revenue, num_orders, avg_revenue AS avg_order_value, revenue_std, revenue_share_pct"""
_REVENUE_LABEL = (
    "format('${:,}', round_even(total_revenue, 0)::BIGINT) AS revenue_label"
)
_GROWTH = f"""
    SELECT *, {growth_percent("total_revenue", "lag(total_revenue) OVER months")} AS mom_growth_pct,
           sum(total_revenue) OVER months AS cumulative_revenue
    FROM ({MONTHS}) WINDOW months AS (PARTITION BY report_key ORDER BY month_end)"""

ROLE_COLUMNS = f"""{_ALL}
    SELECT order_date, product, region, channel, quantity::DOUBLE AS quantity,
           revenue::DOUBLE AS revenue
    FROM transactions"""

EXCLUSIONS = _ALL + " UNION ALL ".join(
    map(
        _exclusions_sql,
        ["order_date", "product", "region", "channel", "quantity", "revenue"],
    )
)

TOTAL_REVENUE = f"{_ALL} SELECT total_revenue FROM ({KPIS})"
TOTAL_UNITS = f"{_ALL} SELECT total_units FROM ({KPIS})"
AVG_ORDER_VALUE = f"{_ALL} SELECT avg_order_value FROM ({KPIS})"
MEDIAN_ORDER_VALUE = f"{_ALL} SELECT median_order_value FROM ({KPIS})"
TRANSACTION_COUNT = f"{_ALL} SELECT num_transactions FROM ({KPIS})"
REVENUE_STD = f"{_ALL} SELECT revenue_std FROM ({KPIS})"
REPORTING_PERIOD = f"{_ALL} SELECT period_start, period_end FROM ({KPIS})"
KPI_SUMMARY = f"{_ALL} SELECT * EXCLUDE (report_key) FROM ({SUMMARY})"
STORE_KPI_SUMMARY = (
    f"{_PER_STORE} SELECT * RENAME (report_key AS store_id) FROM ({SUMMARY})"
)

PRODUCT_MEDIANS = f"""{_PER_PRODUCT}
    SELECT report_key AS product, median_order_value FROM ({KPIS}) WHERE report_key IS NOT NULL"""

PRODUCT_ROLLUP = f"{_ALL} SELECT label AS product, {_ROLLUP_COLUMNS} FROM ({ranked_groups_sql('product')})"
TOP_PRODUCTS = f"{PRODUCT_ROLLUP} WHERE position <= 10"

STORE_TOP_PRODUCTS = f"""{_PER_STORE}
    SELECT report_key AS store_id, label AS product, {_ROLLUP_COLUMNS}
    FROM ({ranked_groups_sql("product")}) WHERE position <= 10"""

MONTHLY_TREND = (
    f"{_ALL} SELECT month_end AS order_date, {_ROLLUP_COLUMNS} FROM ({MONTHS})"
)

PRODUCT_MONTHLY_TREND = f"""{_PER_PRODUCT}
    SELECT report_key AS product, month_end AS order_date, {_ROLLUP_COLUMNS} FROM ({MONTHS})
    WHERE report_key IS NOT NULL"""

MOM_GROWTH = f"{_ALL} SELECT month_end AS order_date, {_ROLLUP_COLUMNS}, mom_growth_pct FROM ({_GROWTH})"

CUMULATIVE_REVENUE = f"""{_ALL}
    SELECT month_end AS order_date, total_revenue, cumulative_revenue FROM ({_GROWTH})"""

STORE_GROWTH = f"""{_PER_STORE}
    SELECT * RENAME (report_key AS store_id, month_end AS order_date) FROM ({_GROWTH})"""

REGION_ANALYSIS = f"{_ALL} SELECT label AS region, {_SEGMENT_COLUMNS} FROM ({ranked_groups_sql('region')})"

CHANNEL_SHARES = f"""{_ALL}
    SELECT label AS channel, total_revenue, revenue_share_pct FROM ({ranked_groups_sql("channel")})"""

CUSTOMER_RANKING = f"""{_ALL}
    SELECT label AS customer_id, {_SEGMENT_COLUMNS}, position AS revenue_rank
    FROM ({ranked_groups_sql("customer_id")})"""

MULTI_SEGMENT = _ALL + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, label::VARCHAR AS segment, {_SEGMENT_COLUMNS} FROM ({ranked_groups_sql(name)})"
    for name in ("region", "channel", "store_id", "rep_id")
)

REVENUE_LINE = f"""{_ALL}
    SELECT month_end, total_revenue, {_REVENUE_LABEL},
           'Monthly Revenue Trend' AS title, 'Month' AS x_axis, 'Revenue ($)' AS y_axis
    FROM ({MONTHS})"""

GROWTH_BARS = f"""{_ALL}
    SELECT strftime(month_end, '%Y-%m') AS month, mom_growth_pct,
           if(mom_growth_pct >= 0, 'up', 'down') AS direction,
           'Month-over-Month Revenue Growth (%)' AS title, 'Month' AS x_axis, 'Growth (%)' AS y_axis
    FROM ({_GROWTH}) WHERE mom_growth_pct IS NOT NULL"""

PRODUCT_BARS = f"""{_ALL}
    SELECT (count(*) OVER () - position + 1)::INT AS position, label AS product, total_revenue,
           {_REVENUE_LABEL},
           'Top Products by Revenue' AS title, 'Revenue ($)' AS x_axis, NULL::VARCHAR AS y_axis
    FROM ({ranked_groups_sql("product")}) AS ranked WHERE ranked.position <= 10"""

REGION_SLICES = f"""{_ALL}
    SELECT label AS segment, total_revenue, revenue_share_pct,
           printf('%.1f%%', revenue_share_pct) AS share_label, 'Revenue by Region' AS title,
           NULL::VARCHAR AS x_axis, NULL::VARCHAR AS y_axis
    FROM ({ranked_groups_sql("region")})"""

CHART_SIZES = f"""{_ALL}
    SELECT 1 AS position, 'revenue_trend' AS chart, count(*) AS row_count FROM ({MONTHS})
    UNION ALL SELECT 2, 'growth_rates', count(mom_growth_pct) FROM ({_GROWTH})
    UNION ALL SELECT 3, 'top_products', least(10, count(DISTINCT product)) FROM transactions
    UNION ALL SELECT 4, 'segment_region', count(DISTINCT region) FROM transactions
    UNION ALL SELECT 5, 'segment_channel', count(DISTINCT channel) FROM transactions"""

STACKED_METRICS = f"""{_ALL}
    SELECT 'top_products' AS part, label, {_ROLLUP_COLUMNS} FROM ({ranked_groups_sql("product")}) WHERE position <= 10
    UNION ALL SELECT 'monthly_trend', month_end::VARCHAR, {_ROLLUP_COLUMNS} FROM ({MONTHS})
    UNION ALL SELECT 'kpis', 'all', total_revenue, num_transactions, avg_order_value
    FROM ({KPIS})"""

REPORT = _ALL + report_records_sql(["region", "channel"], position_type="BIGINT")
REPORT_WITH_CUSTOMERS = _ALL + report_records_sql(["region", "channel", "customer_id"])
STORE_REPORTS = _PER_STORE + report_records_sql(
    ["region", "channel"], keys="report_key AS store_id,", position_type="BIGINT"
)

_RESTATEMENT_COLUMNS = (
    f"txn_id, order_date, product, region, channel, {to_decimal('revenue')} AS revenue"
)

RESTATED_TOTALS = f"""
    WITH original AS (SELECT DISTINCT {_RESTATEMENT_COLUMNS} FROM sales_ledger),
    latest AS (
        SELECT {_RESTATEMENT_COLUMNS}, is_void FROM ledger_corrections
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY changed_at DESC, change_id DESC) = 1
    ), states AS (
        SELECT *, false AS restated FROM original
        UNION ALL SELECT *, true FROM original ANTI JOIN latest USING (txn_id)
        UNION ALL SELECT * EXCLUDE (is_void), true FROM latest SEMI JOIN original USING (txn_id)
        WHERE NOT is_void
    ), labelled AS (
        SELECT unnest(['summary', 'month', 'product', 'region', 'channel']) AS section,
               unnest(['all', strftime(order_date, '%Y-%m'), product, region, channel]) AS label,
               if(restated, NULL, revenue) AS earlier, if(restated, revenue, NULL) AS later
        FROM states
        UNION ALL SELECT 'month', strftime(unnest(generate_series(
            date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)), '%Y-%m'),
            NULL, NULL
        FROM states
    )
    SELECT section, label, count(earlier) AS orders_before, count(later) AS orders_after,
           {round_to_cents("coalesce(sum(earlier), 0)")} AS revenue_before,
           {round_to_cents("coalesce(sum(later), 0)")} AS revenue_after
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL"""
