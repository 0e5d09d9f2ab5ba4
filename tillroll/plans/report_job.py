"""The main job: load transactions, compute the metrics, export the charts and save the report."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.frames import union_all
from tillroll.functions.headers import normalize_name
from tillroll.operators.charts import build_chart_tables
from tillroll.operators.cleaning import (
    clear_null_tokens,
    coerce_dates,
    normalize_headers,
)
from tillroll.operators.metrics import Metrics, compute_metrics, segment_section_name
from tillroll.operators.ranking import POSITION_COL
from tillroll.operators.report import (
    RANK_COL,
    build_report_documents,
    flatten_report_documents,
    flatten_segment_table,
)
from tillroll.operators.roles import Roles
from tillroll.plans.ingest import Load, write_load
from tillroll.sinks.reports import REPORT_FOLDER, write_report
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import export_charts, write_table
from tillroll.sources.layout import Status, has_column, has_status
from tillroll.sources.loader import open_source
from tillroll.sources.uploads import Uploads
from tillroll.storage import join_path, require_output_outside_input

DEFAULT_OUTPUT_DIR = "output"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedReport:
    """The output of ``run_report``.

    Attributes:
        path: The JSON Lines output directory.
        documents: A DataFrame backed by that directory.
        roles: The normalized roles, which are also the field names in the report.
        charts: The paths of the chart tables.
        segment_tables: A DataFrame for each segment that was saved as a separate table.
        load: The transactions, quarantine and upload log, if the input was uploads.
    """

    path: str
    documents: DataFrame
    roles: Roles
    charts: list[str]
    segment_tables: Mapping[str, DataFrame]
    load: Load | None

    def as_dict(self) -> dict:
        """Return the saved document as a nested dict."""
        return self.documents.first().asDict(recursive=True)

    def records(self) -> DataFrame:
        """Flatten the saved report, including its segment tables, to one row per record."""
        segment_dfs = [
            flatten_segment_table(table, name)
            for name, table in self.segment_tables.items()
        ]
        return union_all(
            [flatten_report_documents(self.documents, self.roles), *segment_dfs]
        )


def run_report(
    spark: SparkSession,
    source: str | Uploads | DataFrame,
    output_dir: str = DEFAULT_OUTPUT_DIR,
    roles: Roles = Roles(),
    *,
    charts: bool = True,
    segment_tables: Sequence[str] = (),
    sheet: str | int = 0,
    exported_text: bool = False,
    allow_empty: bool = False,
) -> SavedReport:
    """Build a transaction report and save it as the new ``latest_run`` under ``output_dir``.

    Headers and role names are normalized the same way, and the date column is converted regardless
    of its name. Unusable uploads and missing segments are logged and skipped.

    Args:
        source: A path to pass to ``open_source``, or its return value.
        charts: Whether to export the chart tables.
        segment_tables: High-cardinality segments, such as customers. Each is saved in full as a
            ranked Parquet table, and the document contains its path instead of its rows.
        sheet: The name or zero-based index of the workbook sheet to read when ``source`` is a path.
        exported_text: For table input, whether strings still contain null tokens such as ``N/A``.
        allow_empty: Save an empty report if no upload is usable, instead of raising.

    Raises:
        FileNotFoundError: The path does not exist.
        ValueError: The format is not supported, or no input has the revenue column.
    """
    roles = replace(roles, segments=[*roles.segments, *segment_tables]).normalized()
    if not isinstance(source, (Uploads, DataFrame)):
        require_output_outside_input(spark, output_dir, source)
        source = open_source(spark, source, sheet)
    with new_run(spark, output_dir) as run_dir:
        if isinstance(source, Uploads):
            load = write_load(source, run_dir, roles)
            transactions = _drop_absent_segments(load, allow_empty)
        else:
            load, transactions = None, _clean_table(source, roles, exported_text)
        metrics = compute_metrics(transactions, roles)
        if missing_segments := [
            name for name in roles.segments if name not in metrics.roles.segments
        ]:
            log.warning(
                "Skipping segments that the input lacks: %s",
                ", ".join(missing_segments),
            )
        return _save_report(metrics, run_dir, charts, segment_tables, load)


def _save_report(
    metrics: Metrics,
    run_dir: str,
    charts: bool,
    segment_tables: Sequence[str],
    load: Load | None,
) -> SavedReport:
    chart_paths = export_charts(build_chart_tables(metrics), run_dir) if charts else []
    tables, table_paths = {}, {}
    for name in set(map(normalize_name, segment_tables)).intersection(
        metrics.roles.segments
    ):
        section = segment_section_name(name)
        ranked_df = metrics.sections[section].withColumnRenamed(POSITION_COL, RANK_COL)
        tables[name] = write_table(ranked_df, run_dir, f"ranked_{name}")
        table_paths[section] = join_path(run_dir, f"ranked_{name}")
    documents = write_report(
        build_report_documents(metrics, chart_paths, table_paths), run_dir
    )
    path = join_path(run_dir, REPORT_FOLDER)
    return SavedReport(path, documents, metrics.roles, chart_paths, tables, load)


def _clean_table(raw_df: DataFrame, roles: Roles, exported_text: bool) -> DataFrame:
    """Normalize headers, parse the date column and optionally replace null tokens with nulls.

    Only the date role is parsed, because a segment such as ``time_of_day`` must remain a string.
    """
    df = normalize_headers(raw_df)
    non_date_cols = set(df.columns) - {roles.date}
    df = coerce_dates(
        df, include=[roles.date], exclude=non_date_cols, formats=roles.date_formats
    )
    return clear_null_tokens(df) if exported_text else df


def _drop_absent_segments(load: Load, allow_empty: bool) -> DataFrame:
    """Return the loaded transactions without the segment columns that no accepted upload has."""
    is_accepted = has_status(Status.LOADED)
    segments = load.roles.segments
    accepted_count, rejected_count, reason, *segment_flags = load.uploads.agg(
        F.count_if(is_accepted),
        F.count_if(~is_accepted),
        F.min("reason"),
        *(F.bool_or(is_accepted & has_column(name)) for name in segments),
    ).first()
    if not accepted_count and not allow_empty:
        raise ValueError(f"Nothing to report on. {reason or 'The input has no files'}")
    if rejected_count:
        log.warning(
            "Skipped %d of %d uploads; see %s",
            rejected_count,
            accepted_count + rejected_count,
            load.path,
        )
    return load.transactions.drop(
        *(name for name, is_present in zip(segments, segment_flags) if not is_present)
    )
