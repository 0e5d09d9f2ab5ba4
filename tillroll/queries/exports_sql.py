"""DuckDB reference SQL for the export queries."""

from tillroll.queries.report_sql import to_decimal, report_records_sql
from tillroll.queries.text_sql import null_if_token, parse_number, parse_timestamp

CONVERTED_DATES = f"""
    SELECT line_id, {parse_timestamp("sold_on")} AS sold_on, {parse_timestamp("created_at")} AS created_at,
           {parse_timestamp("ship_date")} AS ship_date, epoch_ms(paid_time) AS paid_time, updated_by,
           lifetime_value
    FROM reseller_export"""

REPEATED_LINES = f"""
    SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS copies,
           coalesce((count(*) - 1) * {parse_number("net_sales")}, 0) AS surplus_revenue
    FROM reseller_export
    GROUP BY sold_on, item_name, sales_area, seller_tier, net_sales, created_at, ship_date,
             paid_time, updated_by, lifetime_value
    HAVING count(*) > 1"""

EXPORT_REPORT = f"""
    WITH transactions AS (
        SELECT 0 AS report_key, {parse_timestamp("sold_on")} AS sold_at,
               {null_if_token("item_name")} AS product, {null_if_token("sales_area")} AS sales_area,
               seller_tier, NULL::DECIMAL AS quantity, {to_decimal(parse_number("net_sales"))} AS revenue
        FROM reseller_export
    ) {report_records_sql(["sales_area", "seller_tier"])}"""
