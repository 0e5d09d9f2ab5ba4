"""Queries over ``rep_quotas``, the monthly revenue quotas for each sales rep."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.trends import growth_rates, get_latest_per_month
from tillroll.queries.tables import read_table


def supplied_trend_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return growth and running totals of each rep's latest monthly quotas, without gap filling."""
    quotas_df = read_table(spark, sf_dir, "rep_quotas")
    latest_df = get_latest_per_month(
        quotas_df, "quota_revenue", "quota_month", "quota_id", by=["rep_id"]
    )
    return growth_rates(latest_df, "quota_revenue", "month_end", by=["rep_id"])
