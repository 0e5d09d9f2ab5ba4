"""Generate a separate report or set of charts for every upload in a single job.

Uploads are not processed sequentially. They are the ``by`` groups of the standard metrics, so the
work is distributed across the cluster for a million small files and one very large file alike.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.frames import column, run_concurrently, union_all
from tillroll.functions.amounts import round_to_cents
from tillroll.functions.labels import format_period
from tillroll.operators.charts import build_chart_points, required_columns
from tillroll.operators.metrics import (
    TOP_PRODUCTS,
    Metrics,
    compute_metrics,
    segment_section_name,
)
from tillroll.operators.ranking import POSITION_COL
from tillroll.operators.report import build_report_documents
from tillroll.operators.roles import Roles
from tillroll.operators.trends import calendar_months_between
from tillroll.plans.ingest import DEFAULT_INGEST_ROLES, Load, write_load
from tillroll.sinks.reports import write_report
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import write_table
from tillroll.sources.layout import FILE_KEY, has_column
from tillroll.sources.uploads import Uploads
from tillroll.storage import checkpoint


@dataclass(frozen=True)
class FileReports:
    """The output of ``report_each_upload``, keyed by ``file_source`` and ``file_id``.

    Attributes:
        documents: The JSON report of each accepted upload.
        index: One row of summary metrics for each accepted upload.
        skipped: The rejected uploads, with the reason.
    """

    documents: DataFrame
    index: DataFrame
    skipped: DataFrame


@dataclass(frozen=True)
class FileCharts:
    """The output of ``chart_each_upload``.

    Attributes:
        points: The ``build_chart_points`` output for all accepted uploads, partitioned by chart.
        index: Each accepted upload with the names of its ``charts``, in order.
        skipped: The rejected uploads, with the reason.
    """

    points: DataFrame
    index: DataFrame
    skipped: DataFrame


def report_each_upload(
    uploads: Uploads, output_dir: str, roles: Roles = DEFAULT_INGEST_ROLES
) -> FileReports:
    """Write a report for each upload that has the revenue column, even if it has no rows.

    Missing products or dates produce empty lists, and the key for a missing segment column is
    omitted. Each run under ``output_dir`` has exactly one report per upload.
    """
    with new_run(uploads.spark, output_dir) as run_dir:
        load = write_load(uploads, run_dir, roles.normalized())
        metrics, accepted_df = _compute_upload_metrics(load), load.accepted
        # Both outputs use the top products, so checkpoint the ranking to compute it only once.
        checkpointed_sections = {
            TOP_PRODUCTS: checkpoint(metrics.sections[TOP_PRODUCTS])
        }
        metrics = replace(
            metrics, sections={**metrics.sections, **checkpointed_sections}
        )
        write_tasks = [
            lambda: write_report(
                _build_documents(metrics, accepted_df), run_dir, omit_null_sections=True
            ),
            lambda: write_table(_build_index(metrics), run_dir, "report_index"),
        ]
        return FileReports(
            *run_concurrently(uploads.spark, write_tasks), skipped=load.rejected
        )


def chart_each_upload(
    uploads: Uploads, output_dir: str, roles: Roles = DEFAULT_INGEST_ROLES
) -> FileCharts:
    """Export the charts of each upload that has the revenue column, as a new run.

    A chart is generated only if the upload has the date, product or segment column it requires.
    """
    with new_run(uploads.spark, output_dir) as run_dir:
        load = write_load(uploads, run_dir, roles.normalized())
        points_df = build_chart_points(_compute_upload_metrics(load))
        column_by_chart = required_columns(load.roles)
        chart_names = [
            F.when(has_column(name), chart) for chart, name in column_by_chart.items()
        ]
        index_df = load.accepted.select(
            *FILE_KEY,
            "file_path",
            F.array_compact(F.array(*chart_names)).alias("charts"),
        )
        write_tasks = [
            lambda: write_table(
                points_df, run_dir, "chart_points", partition_by="chart"
            ),
            lambda: write_table(index_df, run_dir, "chart_index"),
        ]
        return FileCharts(
            *run_concurrently(uploads.spark, write_tasks), skipped=load.rejected
        )


def _compute_upload_metrics(load: Load) -> Metrics:
    # Add a row of nulls per upload so that empty uploads still get metrics. It affects no aggregate.
    padded_df = union_all([load.transactions, load.accepted.select(*FILE_KEY)])
    return compute_metrics(padded_df, load.roles, by=FILE_KEY)


def _build_documents(metrics: Metrics, accepted_df: DataFrame) -> DataFrame:
    uploads_df = accepted_df.select(*FILE_KEY, "file_path", "columns")
    optional_sections = {
        segment_section_name(name): F.when(
            has_column(name), column(segment_section_name(name))
        )
        for name in metrics.roles.segments
    }
    documents = uploads_df.join(build_report_documents(metrics), list(FILE_KEY))
    return documents.withColumns(optional_sections).drop("columns")


def _build_index(metrics: Metrics) -> DataFrame:
    best_sellers = metrics.sections[TOP_PRODUCTS].where(F.col(POSITION_COL) == 1)
    top_product = column(metrics.roles.product).alias("top_product")
    best_sellers = best_sellers.select(*FILE_KEY, top_product)
    first_day = F.col("period_start")
    last_day = F.col("period_end")
    month_count = (
        calendar_months_between(first_day.try_cast("date"), last_day.try_cast("date"))
        + 1
    )
    return metrics.kpis.join(best_sellers, list(FILE_KEY), "left").select(
        *FILE_KEY,
        round_to_cents("total_revenue").alias("total_revenue"),
        "total_units",
        "avg_order_value",
        "median_order_value",
        "num_transactions",
        "revenue_std",
        format_period(first_day, last_day).alias("period"),
        F.coalesce(month_count, F.lit(0)).alias("trend_months"),
        "top_product",
    )
