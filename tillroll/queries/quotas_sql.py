"""DuckDB reference SQL for the quota queries."""

from tillroll.queries.report_sql import to_decimal, growth_percent

PLAN_GROWTH = f"""
    WITH plan AS (
        SELECT rep_id, last_day(quota_month) AS month_end,
               {to_decimal("quota_revenue")}::DOUBLE AS amount
        FROM rep_quotas
        QUALIFY row_number() OVER (PARTITION BY rep_id, month_end ORDER BY quota_id DESC) = 1
    ), filled AS (
        SELECT *, last_value(amount IGNORE NULLS) OVER (PARTITION BY rep_id ORDER BY month_end)
               AS known
        FROM plan
    )
    SELECT rep_id, month_end, amount AS quota_revenue,
           {growth_percent("known", "lag(known) OVER months")} AS mom_growth_pct,
           CASE WHEN amount IS NOT NULL THEN sum(amount) OVER months END AS cumulative_revenue
    FROM filled WINDOW months AS (PARTITION BY rep_id ORDER BY month_end)"""
