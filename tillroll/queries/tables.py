"""Helpers for reading tables from the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.report_job import SavedReport
from tillroll.storage import join_path, require_path

# This column matches the date name pattern but holds a user name in the exports.
NON_DATE_COLUMNS = ("updated_by",)


def table_path(sf_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory. Raises ``FileNotFoundError`` if it does not exist."""
    path = table_path(sf_dir, name)
    require_path(spark, path)
    return spark.read.parquet(path)


def read_report_records(report: SavedReport) -> DataFrame:
    """Read a saved report back as one row per record, keyed by section and position."""
    return report.records().withColumn("position", F.col("position").cast("int"))
