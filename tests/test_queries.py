"""Check each built-in query against DuckDB, or a Python reference if SQL cannot express it."""

import math
from itertools import pairwise
from pathlib import Path

import pytest

from tests import brute_force
from tests.brute_force import Figures, fractions_to_floats, round_to_cents
from tests.builders import parse_ts, table
from tests.compare import assert_matches_sql, assert_rows_equal
from tillroll.queries import (
    exports,
    exports_sql,
    ledger,
    ledger_sql,
    quotas,
    quotas_sql,
    uploads,
    uploads_sql,
)

REFERENCE_SQL = {
    exports.coerce_dates: exports_sql.CONVERTED_DATES,
    exports.custom_roles_report_job: exports_sql.EXPORT_REPORT,
    exports.repeated_rows_audit: exports_sql.REPEATED_LINES,
    ledger.avg_order_value: ledger_sql.AVG_ORDER_VALUE,
    ledger.bind_roles: ledger_sql.ROLE_COLUMNS,
    ledger.chart_export: ledger_sql.CHART_SIZES,
    ledger.chart_growth: ledger_sql.GROWTH_BARS,
    ledger.chart_products: ledger_sql.PRODUCT_BARS,
    ledger.chart_segments: ledger_sql.REGION_SLICES,
    ledger.chart_trend: ledger_sql.REVENUE_LINE,
    ledger.cumulative_revenue: ledger_sql.CUMULATIVE_REVENUE,
    ledger.kpi_summary: ledger_sql.KPI_SUMMARY,
    ledger.ledger_restatement_job: ledger_sql.RESTATED_TOTALS,
    ledger.median_order_value: ledger_sql.MEDIAN_ORDER_VALUE,
    ledger.metrics_bundle: ledger_sql.STACKED_METRICS,
    ledger.mom_growth: ledger_sql.MOM_GROWTH,
    ledger.monthly_trend: ledger_sql.MONTHLY_TREND,
    ledger.multi_segment: ledger_sql.MULTI_SEGMENT,
    ledger.null_exclusion: ledger_sql.EXCLUSIONS,
    ledger.product_medians: ledger_sql.PRODUCT_MEDIANS,
    ledger.product_monthly_trend: ledger_sql.PRODUCT_MONTHLY_TREND,
    ledger.product_rollup: ledger_sql.PRODUCT_ROLLUP,
    ledger.report_document: ledger_sql.REPORT,
    ledger.report_job: ledger_sql.REPORT_WITH_CUSTOMERS,
    ledger.reporting_period: ledger_sql.REPORTING_PERIOD,
    ledger.revenue_share: ledger_sql.CHANNEL_SHARES,
    ledger.revenue_std: ledger_sql.REVENUE_STD,
    ledger.segment_analysis: ledger_sql.REGION_ANALYSIS,
    ledger.segment_ranking: ledger_sql.CUSTOMER_RANKING,
    ledger.store_growth: ledger_sql.STORE_GROWTH,
    ledger.store_kpi_summary: ledger_sql.STORE_KPI_SUMMARY,
    ledger.store_reports: ledger_sql.STORE_REPORTS,
    ledger.store_top_products: ledger_sql.STORE_TOP_PRODUCTS,
    ledger.top_products: ledger_sql.TOP_PRODUCTS,
    ledger.total_revenue: ledger_sql.TOTAL_REVENUE,
    ledger.total_units: ledger_sql.TOTAL_UNITS,
    ledger.transaction_count: ledger_sql.TRANSACTION_COUNT,
    quotas.supplied_trend_growth: quotas_sql.PLAN_GROWTH,
    uploads.column_type_drift: uploads_sql.TYPE_DRIFT,
    uploads.csv_bad_records: uploads_sql.RECORD_PROBLEMS,
    uploads.csv_ingest: uploads_sql.LOADED_ROWS,
    uploads.csv_report_job: uploads_sql.CSV_REPORT,
    uploads.infer_column_types: uploads_sql.COLUMN_TYPES,
    uploads.normalize_headers: uploads_sql.HEADER_MAPPING,
    uploads.replace_reuploaded_files: uploads_sql.CURRENT_FILES,
    uploads.validate_roles: uploads_sql.ROLE_CHECKS,
}


@pytest.fixture(scope="module")
def all_files(sf_dir):
    return brute_force.read_table(sf_dir, "csv") + brute_force.read_table(
        sf_dir, "workbook"
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sf_dir, query):
    assert_matches_sql(query(spark, sf_dir), REFERENCE_SQL[query], sf_dir)


@pytest.mark.parametrize(
    ("query", "sheet"),
    [(uploads.workbook_ingest, 0), (uploads.workbook_named_sheet_ingest, "Returns")],
)
def test_workbook_ingest(spark, sf_dir, query, sheet):
    files = [
        file
        for file in brute_force.read_table(sf_dir, "workbook", sheet)
        if file.accepted
    ]
    expected = [
        fractions_to_floats((file.file_id, *row.values()))
        for file in files
        for row in file.rows
    ]
    result_df = query(spark, sf_dir)
    assert result_df.columns == ["file_id", "sheet_row", *brute_force.DEFAULT_COLUMNS]
    assert expected
    assert_rows_equal(result_df, expected)


def test_workbook_report(spark, sf_dir, all_files):
    files = [file for file in all_files if file.accepted and file.source == "workbook"]
    expected = Figures([row for file in files for row in file.rows]).report()
    assert_rows_equal(uploads.workbook_report_job(spark, sf_dir), expected)


def test_mixed_folder_load_log(spark, sf_dir, all_files):
    expected = [
        (file.source, file.file_id, file.suffix, file.status)
        + (
            (len(file.rows), len(file.names))
            if file.status == "loaded"
            else (None, None)
        )
        for file in all_files
    ]
    assert_rows_equal(uploads.mixed_folder_load(spark, sf_dir), expected)


def test_per_file_metrics(spark, sf_dir, all_files):
    def build_summary_row(metrics: Figures) -> tuple:
        top_product = next((product for product, _ in metrics.ranked("product")), None)
        order_stats = metrics.mean, metrics.median, metrics.orders, metrics.std
        period_stats = metrics.period, len(metrics.months())
        return fractions_to_floats(
            (
                round_to_cents(metrics.total),
                metrics.units,
                *order_stats,
                *period_stats,
                top_product,
            )
        )

    accepted_files = [file for file in all_files if file.accepted]
    expected = [
        (file.source, file.file_id, *build_summary_row(Figures(file.rows)))
        for file in accepted_files
    ]
    assert_rows_equal(uploads.per_file_report_job(spark, sf_dir), expected)


def test_workbook_all_sheets_load(spark, sf_dir):
    def summarize_sheet(file: brute_force.File) -> tuple:
        metrics = Figures(file.rows)
        dates = [row["date"] for row in file.rows if row["date"]]
        totals = len(file.rows), metrics.orders, round_to_cents(metrics.total)
        return (
            ",".join(file.names),
            *totals,
            min(dates, default=None),
            max(dates, default=None),
        )

    sheets = brute_force.read_sheets(sf_dir)
    expected = [
        (file.file_id, position, name, *summarize_sheet(file))
        for position, name, file in sheets
    ]
    assert_rows_equal(uploads.workbook_all_sheets_load(spark, sf_dir), expected)


def test_per_upload_chart_points(spark, sf_dir, all_files):
    def build_chart_points(metrics: Figures) -> dict[str, list]:
        def rank_by_revenue(key: str) -> list[tuple[str, float]]:
            return [
                (label, round_to_cents(group.total))
                for label, group in metrics.ranked(key)
            ]

        monthly_totals = [
            (month[:-3], round_to_cents(group.total))
            for month, group in metrics.months()
        ]
        return {
            "revenue_trend": monthly_totals,
            "growth_rates": [
                (
                    month,
                    (
                        (current / previous - 1) * 100
                        if previous
                        else math.copysign(math.inf, current)
                    ),
                )
                for (_, previous), (month, current) in pairwise(monthly_totals)
                if previous or current
            ],
            "top_products": rank_by_revenue("product")[:10][::-1],
            "segment_region": rank_by_revenue("region"),
            "segment_channel": rank_by_revenue("channel"),
        }

    expected = [
        (file.source, file.file_id, chart, position, *point)
        for file in all_files
        if file.accepted
        for chart, points in build_chart_points(Figures(file.rows)).items()
        for position, point in enumerate(points, start=1)
    ]
    assert_rows_equal(
        uploads.upload_chart_job(spark, sf_dir).drop("title", "x_axis", "y_axis"),
        expected,
    )


def test_keeps_products_without_revenue_and_drops_null_product(spark, tmp_path):
    order_date = parse_ts("2025-01-31")
    rows = [
        (order_date, "A", 1.0),
        (order_date, "A", 4.0),
        (order_date, "A", None),
        (order_date, "B", None),
        (order_date, None, 9.0),
    ]
    ledger_df = table(
        spark, "order_date timestamp_ntz, product string, revenue double", rows
    )
    ledger_df.write.parquet(str(tmp_path / "sales_ledger.parquet"))
    assert_rows_equal(
        ledger.product_medians(spark, str(tmp_path)), [("A", 2.5), ("B", None)]
    )
    assert_rows_equal(
        ledger.product_monthly_trend(spark, str(tmp_path)),
        [("A", order_date.date(), 5.0, 2, 2.5), ("B", order_date.date(), 0.0, 0, None)],
    )


@pytest.mark.parametrize(
    "query",
    [ledger.report_job, ledger.ledger_restatement_job, exports.custom_roles_report_job],
    ids=lambda query: query.__name__,
)
def test_tables_with_nulls_and_duplicate_keys(spark, sf_dir, query):
    edge_case_dir = Path(sf_dir).with_name("odd")
    if not edge_case_dir.exists():
        pytest.skip("The data folder has no odd tables")
    assert_matches_sql(
        query(spark, str(edge_case_dir)), REFERENCE_SQL[query], str(edge_case_dir)
    )
