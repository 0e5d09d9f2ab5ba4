"""Revenue reporting on Apache Spark, from messy CSV files and workbooks to KPIs and reports."""

from tillroll.operators.cleaning import (
    clear_null_tokens,
    coerce_dates,
    normalize_headers,
)
from tillroll.operators.kpis import basic_kpis, kpis, summarize
from tillroll.operators.median import median_order_value
from tillroll.operators.metrics import Metrics, compute_metrics
from tillroll.operators.products import product_rollup, top_products
from tillroll.operators.roles import Roles, bind_roles
from tillroll.operators.segments import multi_segment, rank_segments, segment_analysis
from tillroll.operators.trends import growth_rates, monthly_trend
from tillroll.plans.current_files import CurrentFilesTable
from tillroll.plans.folder_load import load_folder
from tillroll.plans.ingest import Load, ingest
from tillroll.plans.per_file_reports import chart_each_upload, report_each_upload
from tillroll.plans.report_job import SavedReport, run_report
from tillroll.plans.restatement import restate_ledger
from tillroll.session import get_session
from tillroll.sinks.runs import latest_run
from tillroll.sources.folders import uploads_in_folder
from tillroll.sources.layout import ALL_SHEETS
from tillroll.sources.loader import load_csv, load_data
from tillroll.sources.uploads import Uploads, uploads_in_table

__version__ = "0.1.0"

__all__ = [
    "ALL_SHEETS",
    "CurrentFilesTable",
    "Load",
    "Metrics",
    "Roles",
    "SavedReport",
    "Uploads",
    "basic_kpis",
    "bind_roles",
    "chart_each_upload",
    "clear_null_tokens",
    "coerce_dates",
    "compute_metrics",
    "get_session",
    "growth_rates",
    "ingest",
    "kpis",
    "latest_run",
    "load_csv",
    "load_data",
    "load_folder",
    "median_order_value",
    "monthly_trend",
    "multi_segment",
    "normalize_headers",
    "product_rollup",
    "rank_segments",
    "report_each_upload",
    "restate_ledger",
    "run_report",
    "segment_analysis",
    "summarize",
    "top_products",
    "uploads_in_folder",
    "uploads_in_table",
]
