"""The common schema that every file format is read into, with related constants and helpers.

A *files* DataFrame has one row per upload:

    file_source, file_id    the key: the source folder or table, and the file's ID within it
    file_path, uploaded_at
    status                  one of ``Status``
    header                  the raw header, null unless the file loaded
    columns                 the normalized column names, comma-separated
    column_count            the number of columns
    sheet_position          workbooks only: the sheet's zero-based index in tab order
    sheet_name              workbooks only

A *records* DataFrame repeats those columns for each record of the upload, and adds:

    record_no               1, 2, ... in a CSV file, or the sheet row number in a workbook
    kind                    one of ``RowKind``
    fields                  the values as text
    times                   workbooks only: the timestamp of each date-formatted cell
    record                  CSV only: the raw record

Each upload, even a rejected one, also has a file-level row with ``record_no`` 0. This lets a single
pass produce both the data and the per-file load log. When all sheets of a workbook are read, each
sheet gets its own file-level row.
"""

import re
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import with_pushdown_barrier, sql_string_literal
from tillroll.functions.headers import lower_case, normalize_name_array

CSV = ".csv"
XLSX = ".xlsx"
SUPPORTED_FORMATS = (CSV, XLSX)
UNSUPPORTED_FORMAT_MESSAGE = "Unsupported file format '%s'. Supported formats: %s"

# Selects every sheet. No sheet can have this name.
ALL_SHEETS = "*"
SHEET_COLUMNS = ("sheet_position", "sheet_name")

FILE_KEY = ("file_source", "file_id")
IDENTITY_COLUMNS = (*FILE_KEY, "file_path", "uploaded_at")
IDENTITY_SCHEMA = (
    "file_source string, file_id bigint, file_path string, uploaded_at timestamp_ntz"
)
FILE_COLUMNS = (*IDENTITY_COLUMNS, "status", "header", "columns", "column_count")


class RowKind(StrEnum):
    """The type of a row in a records DataFrame."""

    FILE = "file"
    DATA = "data"
    TOO_MANY_FIELDS = "too_many_fields"
    RUNAWAY_QUOTE = "runaway_quote"


class Status(StrEnum):
    """The load status of an upload."""

    LOADED = "loaded"
    EMPTY = "empty"
    UNREADABLE = "unreadable"
    UNSUPPORTED = "unsupported"
    HIDDEN = "hidden"
    MISSING_SHEET = "missing_sheet"
    MISSING_REVENUE = "missing_revenue"


def is_kind(kind: RowKind) -> Column:
    """Return a predicate for rows of the given kind in a records DataFrame."""
    return F.col("kind") == kind


def is_quarantined() -> Column:
    """Return a predicate for records that cannot be loaded."""
    return ~F.col("kind").isin(RowKind.FILE, RowKind.DATA)


def has_status(*statuses: Status) -> Column:
    """Return a predicate for uploads with any of the given statuses."""
    return F.col("status").isin(*statuses)


def has_column(name: str) -> Column:
    """Return whether an upload has the normalized column ``name``; false if it did not load."""
    return F.expr(f"coalesce(find_in_set({sql_string_literal(name)}, columns), 0) > 0")


def column_names() -> Column:
    """Return an upload's normalized column names as an array."""
    return F.split("columns", ",")


def file_extension(path: Column | str) -> Column:
    """Return a path's lowercase extension, including the dot, or an empty string if it has none."""
    return lower_case(F.regexp_extract(path, r"\.[^./]*+\z", 0))


def detect_format(formats: Sequence[str], path: Column) -> Column:
    """Match a path's suffix against ``formats``, ignoring case; default to ``Status.UNSUPPORTED``."""
    # Unlike coalesce, CASE lets the optimizer detect that a reader has nothing to scan.
    file_format = F.lit(Status.UNSUPPORTED)
    for suffix in formats:
        file_format = F.when(
            path.rlike(rf"(?i){re.escape(suffix)}\z"), suffix
        ).otherwise(file_format)
    return file_format


def with_column_names(files: DataFrame) -> DataFrame:
    """Add ``columns`` and ``column_count`` to rows that have a ``header``.

    The names are stored and searched on every record, which is much cheaper with a single string
    than with an array. Normalized names never contain a comma.
    """
    names = F.array_join(normalize_name_array(F.col("header")), ",")
    column_count = F.array_size("header").alias("column_count")
    return files.select(
        "*", with_pushdown_barrier(names).alias("columns"), column_count
    )
