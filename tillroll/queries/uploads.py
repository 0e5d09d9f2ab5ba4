"""Jobs and data quality checks for the outlet files in ``csv_uploads`` and ``workbook_uploads``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.roles import Roles
from tillroll.plans.current_files import CurrentFilesTable
from tillroll.plans.folder_load import summarize_loaded_files, load_folder
from tillroll.plans.ingest import ingest
from tillroll.plans.per_file_reports import chart_each_upload, report_each_upload
from tillroll.plans.report_job import run_report
from tillroll.queries.tables import (
    NON_DATE_COLUMNS,
    read_table,
    read_report_records,
    table_path,
)
from tillroll.sinks.tables import write_table
from tillroll.sources import audits
from tillroll.sources.fields import infer_types, unpivot_records
from tillroll.sources.layout import ALL_SHEETS, SUPPORTED_FORMATS
from tillroll.sources.uploads import Uploads, uploads_in_table
from tillroll.storage import new_work_folder

CSV_UPLOADS_TABLE = "csv_uploads"
WORKBOOK_UPLOADS_TABLE = "workbook_uploads"
ROLES = Roles("Revenue", "Quantity", "Date", "Product", segments=("Region", "Channel"))
RETURNS_SHEET = "Returns"
NUMERIC_COLUMNS = ("quantity", "revenue", "lifetime_value")


def _read_csv_uploads(spark: SparkSession, sf_dir: str) -> Uploads:
    return uploads_in_table(read_table(spark, sf_dir, CSV_UPLOADS_TABLE), "csv")


def _read_workbook_uploads(
    spark: SparkSession, sf_dir: str, sheet: str | int
) -> Uploads:
    return uploads_in_table(
        read_table(spark, sf_dir, WORKBOOK_UPLOADS_TABLE), "workbook", sheet=sheet
    )


def _read_all_uploads(
    spark: SparkSession, sf_dir: str, formats: Sequence[str] | None = None
) -> Uploads:
    csv_uploads = uploads_in_table(
        read_table(spark, sf_dir, CSV_UPLOADS_TABLE), "csv", formats
    )
    workbook_uploads = uploads_in_table(
        read_table(spark, sf_dir, WORKBOOK_UPLOADS_TABLE), "workbook", formats
    )
    return csv_uploads.union(workbook_uploads)


def normalize_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each raw header field in each CSV file to its normalized column name."""
    return audits.build_header_mapping(_read_csv_uploads(spark, sf_dir).files()).drop(
        "file_source"
    )


def validate_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each CSV file is valid for reporting and list its missing roles and segments.

    The written table also includes an error message for the sender of each file that has no
    revenue column.
    """
    checks_df = audits.check_roles(_read_csv_uploads(spark, sf_dir).files(), ROLES)
    written_df = write_table(checks_df, new_work_folder(spark, "audit"), "role_checks")
    return written_df.drop("file_source", "file_path", "message")


def infer_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each column in each CSV file from all of its values."""
    cells_df = unpivot_records(_read_csv_uploads(spark, sf_dir).records())
    return infer_types(cells_df, by=["file_id"], not_dates=NON_DATE_COLUMNS).drop(
        "position"
    )


def column_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count CSV files by column name and inferred type to detect schema drift."""
    return audits.type_drift(infer_column_types(spark, sf_dir))


def csv_bad_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine CSV records that are dropped, padded or partly nulled on load, with the reason."""
    bad_records_df = audits.find_record_problems(
        _read_csv_uploads(spark, sf_dir).records(), ROLES
    )
    quarantine_df = write_table(
        bad_records_df, new_work_folder(spark, "audit"), "quarantine"
    )
    return quarantine_df.select("file_id", "record_no", "problem", "raw_value")


def csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all CSV files that have a revenue column into one typed table."""
    result = ingest(
        _read_csv_uploads(spark, sf_dir), new_work_folder(spark, "csv-ingest"), ROLES
    )
    return result.transactions.drop("file_source", "record_no")


def workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the first sheet of all workbooks into one typed table."""
    return _ingest_sheet(spark, sf_dir, sheet=0)


def workbook_named_sheet_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ``Returns`` sheet of every workbook that has one into one typed table."""
    return _ingest_sheet(spark, sf_dir, RETURNS_SHEET)


def _ingest_sheet(spark: SparkSession, sf_dir: str, sheet: str | int) -> DataFrame:
    uploads = _read_workbook_uploads(spark, sf_dir, sheet)
    transactions_df = ingest(
        uploads, new_work_folder(spark, "workbook-ingest"), ROLES
    ).transactions
    sheet_rows_df = transactions_df.drop("file_source").withColumnRenamed(
        "record_no", "sheet_row"
    )
    return sheet_rows_df.withColumn("sheet_row", F.col("sheet_row").cast("int"))


def mixed_folder_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both upload tables as one drop folder, by file extension, and return per-file status."""
    uploads = _read_all_uploads(spark, sf_dir, SUPPORTED_FORMATS)
    output_dir = new_work_folder(spark, "load")
    return load_folder(
        uploads, output_dir, numbers=NUMERIC_COLUMNS, not_dates=NON_DATE_COLUMNS
    ).log.selectExpr(
        "file_source AS source",
        "file_id",
        "suffix",
        "status",
        "row_count",
        "column_count",
    )


def workbook_all_sheets_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every sheet of every workbook into one table and return a summary of each sheet."""
    uploads = _read_workbook_uploads(spark, sf_dir, ALL_SHEETS)
    output_dir = new_work_folder(spark, "sheets")
    result = load_folder(
        uploads, output_dir, numbers=NUMERIC_COLUMNS, not_dates=NON_DATE_COLUMNS
    )
    return summarize_loaded_files(result).selectExpr(
        "file_id",
        "sheet_position",
        "sheet_name",
        "coalesce(columns, '') AS column_names",
        "row_count",
        "num_orders",
        "total_revenue",
        "first_date",
        "last_date",
    )


def replace_reuploaded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files in batches, keeping only the latest version of each path."""
    table = CurrentFilesTable(spark, new_work_folder(spark, "current-files"), ROLES)
    table.load(_read_csv_uploads(spark, sf_dir), batches=2)
    return table.summary()


def csv_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one combined report, with charts, for all CSV files."""
    return _run_report(spark, table_path(sf_dir, CSV_UPLOADS_TABLE), charts=True)


def workbook_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one combined report, without charts, for the first sheets of all workbooks."""
    return _run_report(spark, table_path(sf_dir, WORKBOOK_UPLOADS_TABLE), charts=False)


def _run_report(spark: SparkSession, path: str, charts: bool) -> DataFrame:
    output_dir = new_work_folder(spark, "upload-report")
    report = run_report(spark, path, output_dir, ROLES, charts=charts, allow_empty=True)
    return read_report_records(report)


def per_file_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report for each CSV file and workbook, and return their summary KPIs."""
    output_dir = new_work_folder(spark, "file-reports")
    reports = report_each_upload(_read_all_uploads(spark, sf_dir), output_dir, ROLES)
    return reports.index.withColumnRenamed("file_source", "source")


def upload_chart_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the charts for each CSV file and workbook, and read back all data points."""
    output_dir = new_work_folder(spark, "file-charts")
    charts = chart_each_upload(_read_all_uploads(spark, sf_dir), output_dir, ROLES)
    return charts.points.withColumnRenamed("file_source", "source")
