"""Metric, chart and report queries over ``sales_ledger``, the typed table of all transactions.

Redelivered rows are not deduplicated, and labels are compared without normalization.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.frames import union_all
from tillroll.operators import charts, kpis, median, products, roles, segments, trends
from tillroll.operators.metrics import MONTHLY_TREND, TOP_PRODUCTS, compute_metrics
from tillroll.operators.report import build_report_documents, flatten_report_documents
from tillroll.operators.roles import Roles
from tillroll.plans.report_job import run_report
from tillroll.plans.restatement import restate_ledger
from tillroll.queries.tables import read_table, read_report_records, table_path
from tillroll.sinks.reports import write_report
from tillroll.sinks.tables import export_charts
from tillroll.storage import new_work_folder

LEDGER_TABLE = "sales_ledger"
CORRECTIONS_TABLE = "ledger_corrections"
ROLES = Roles(date="order_date", segments=("region", "channel"))


def _read_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, LEDGER_TABLE)


def _read_ledger_with_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_ledger(spark, sf_dir).where(F.col(ROLES.product).isNotNull())


def _basic_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kpis.basic_kpis(_read_ledger(spark, sf_dir), ROLES)


def bind_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the role columns of every transaction, as used to compute metrics."""
    return roles.bind_roles(_read_ledger(spark, sf_dir), ROLES)


def null_exclusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and revenue excluded due to missing values in each role column."""
    return roles.count_exclusions(_read_ledger(spark, sf_dir), ROLES)


def total_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total revenue, net of refunds."""
    return _basic_kpis(spark, sf_dir).select("total_revenue")


def total_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total units sold as an integer, including rows with null revenue."""
    return _basic_kpis(spark, sf_dir).select("total_units")


def avg_order_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean revenue per order."""
    return _basic_kpis(spark, sf_dir).select("avg_order_value")


def transaction_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows with non-null revenue."""
    return _basic_kpis(spark, sf_dir).select("num_transactions")


def revenue_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sample standard deviation of order values."""
    return _basic_kpis(spark, sf_dir).select("revenue_std")


def reporting_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest and latest transaction dates."""
    return _basic_kpis(spark, sf_dir).select("period_start", "period_end")


def median_order_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact median order value."""
    return median.median_order_value(_read_ledger(spark, sf_dir), ROLES)


def product_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact median order value per product, or null if it has no revenue values."""
    return median.median_order_value(
        _read_ledger_with_product(spark, sf_dir), ROLES, by=["product"]
    )


def kpi_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary KPIs, formatted for a report."""
    return kpis.summarize(kpis.kpis(_read_ledger(spark, sf_dir), ROLES))


def store_kpi_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary KPIs for each store."""
    return kpis.summarize(
        kpis.kpis(_read_ledger(spark, sf_dir), ROLES, by=["store_id"])
    )


def product_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue, order count and mean order value by product."""
    return products.product_rollup(_read_ledger(spark, sf_dir), ROLES)


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(_read_ledger(spark, sf_dir), ROLES)


def store_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store."""
    return products.top_products(_read_ledger(spark, sf_dir), ROLES, by=["store_id"])


def monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue from the first sale to the last, including months with no sales."""
    return trends.monthly_trend(_read_ledger(spark, sf_dir), ROLES)


def product_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly trend for each product, zero-filling months with no sales."""
    return trends.monthly_trend(
        _read_ledger_with_product(spark, sf_dir), ROLES, by=["product"]
    )


def _compute_growth_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.growth_rates(monthly_trend(spark, sf_dir), month=ROLES.date)


def mom_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-over-month growth in percent. Growth from a zero-revenue month is infinite."""
    return _compute_growth_rates(spark, sf_dir).drop("cumulative_revenue")


def cumulative_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running total of monthly revenue."""
    return _compute_growth_rates(spark, sf_dir).select(
        ROLES.date, "total_revenue", "cumulative_revenue"
    )


def store_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly trend, growth rate and running total for each store."""
    trend_df = trends.monthly_trend(_read_ledger(spark, sf_dir), ROLES, by=["store_id"])
    return trends.growth_rates(trend_df, month=ROLES.date, by=["store_id"])


def segment_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue statistics and revenue share by region."""
    return segments.segment_analysis(_read_ledger(spark, sf_dir), "region", ROLES)


def revenue_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each channel's revenue share, excluding rows with a null channel."""
    channel_stats_df = segments.segment_analysis(
        _read_ledger(spark, sf_dir), "channel", ROLES
    )
    return channel_stats_df.select("channel", "total_revenue", "revenue_share_pct")


def segment_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all customers by revenue. This segment's cardinality grows with the ledger."""
    return segments.rank_segments(_read_ledger(spark, sf_dir), "customer_id", ROLES)


def multi_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The breakdowns by region, channel, store and seller, from one scan."""
    segment_roles = Roles(segments=("region", "channel", "store_id", "rep_id"))
    return segments.multi_segment(_read_ledger(spark, sf_dir), segment_roles)


def chart_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data for the monthly revenue line chart."""
    return charts.build_revenue_line(monthly_trend(spark, sf_dir), ROLES.date)


def chart_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data for the growth bar chart."""
    return charts.build_growth_bars(_compute_growth_rates(spark, sf_dir), ROLES.date)


def chart_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data for the top products bar chart."""
    return charts.build_product_bars(top_products(spark, sf_dir))


def chart_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data for the revenue-by-region pie chart."""
    return charts.build_segment_slices(segment_analysis(spark, sf_dir), "region")


def chart_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all chart tables and return the position, name and written row count of each."""
    tables = charts.build_chart_tables(
        compute_metrics(_read_ledger(spark, sf_dir), ROLES)
    )
    paths = export_charts(tables, new_work_folder(spark, "charts"))
    return union_all(
        spark.read.schema(table.schema)
        .parquet(path)
        .agg(
            F.lit(position).alias("position"),
            F.lit(name).alias("chart"),
            F.count("*").alias("row_count"),
        )
        for position, ((name, table), path) in enumerate(
            zip(tables.items(), paths), start=1
        )
    )


def metrics_bundle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the unrounded totals, top products and trend from a single scan into labelled rows."""
    metrics = compute_metrics(_read_ledger(spark, sf_dir), Roles(date=ROLES.date))
    month_str = F.col(ROLES.date).cast("string")
    metric_dfs = {
        "kpis": metrics.kpis.select(
            F.lit("all"), "total_revenue", "num_transactions", "avg_order_value"
        ),
        TOP_PRODUCTS: metrics.top_products,
        MONTHLY_TREND: metrics.monthly_trend.withColumn(ROLES.date, month_str),
    }
    output_cols = ("part", "label", "total_revenue", "num_orders", "avg_revenue")
    return union_all(
        df.select(F.lit(name), "*").toDF(*output_cols)
        for name, df in metric_dfs.items()
    )


def report_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the nested report and flatten it to one row per record, without writing it."""
    return flatten_report_documents(
        build_report_documents(compute_metrics(_read_ledger(spark, sf_dir), ROLES)),
        ROLES,
    )


def store_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one JSON report per store and read the reports back as one row per record."""
    metrics = compute_metrics(_read_ledger(spark, sf_dir), ROLES, by=["store_id"])
    reports_df = write_report(
        build_report_documents(metrics), new_work_folder(spark, "store-reports")
    )
    return flatten_report_documents(reports_df, ROLES, by=["store_id"])


def report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full report job with charts, region and channel segments, and a customer ranking."""
    source_path = table_path(sf_dir, LEDGER_TABLE)
    output_dir = new_work_folder(spark, "ledger-report")
    report = run_report(
        spark, source_path, output_dir, ROLES, segment_tables=["customer_id"]
    )
    return read_report_records(report)


def ledger_restatement_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corrected ledger and compare totals before and after, excluding redelivered rows."""
    corrections_df = read_table(spark, sf_dir, CORRECTIONS_TABLE)
    output_dir = new_work_folder(spark, "restated")
    return restate_ledger(
        _read_ledger(spark, sf_dir), corrections_df, output_dir, ROLES
    ).changes
