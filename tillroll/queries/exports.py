"""Queries over ``reseller_export``, an external system's export with unparsed string values."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.operators.repeats import find_duplicate_rows
from tillroll.operators.roles import Roles
from tillroll.plans.report_job import run_report
from tillroll.queries.tables import (
    NON_DATE_COLUMNS,
    read_table,
    read_report_records,
    table_path,
)
from tillroll.storage import new_work_folder

EXPORT_TABLE = "reseller_export"
ROLES = Roles(
    revenue="Net Sales",
    date="Sold On",
    product="Item Name",
    segments=("Sales Area", "Seller Tier"),
)


def coerce_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date columns as timestamps, plus the two non-date columns with date-like names."""
    converted_df = cleaning.coerce_dates(
        read_table(spark, sf_dir, EXPORT_TABLE),
        include=[ROLES.normalized().date],
        exclude=NON_DATE_COLUMNS,
        epoch_units={"paid_time": "ms"},
    )
    return converted_df.select(
        "line_id",
        "sold_on",
        "created_at",
        "ship_date",
        "paid_time",
        "updated_by",
        "lifetime_value",
    )


def repeated_rows_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's duplicate rows and the amount by which they overstate reported revenue."""
    return find_duplicate_rows(
        read_table(spark, sf_dir, EXPORT_TABLE), "line_id", ROLES.normalized()
    )


def custom_roles_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a report by area and seller tier using the export's column names and return its records."""
    path = table_path(sf_dir, EXPORT_TABLE)
    output_dir = new_work_folder(spark, "export-report")
    report = run_report(
        spark, path, output_dir, ROLES, charts=False, exported_text=True
    )
    return read_report_records(report)
