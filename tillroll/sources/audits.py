"""Audit uploads for senders: load status, header mapping, missing roles and invalid records.

These functions take the files and records DataFrames produced by ``Uploads``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.headers import has_date_keyword_expr
from tillroll.functions.parsing import null_if_token, parse_number, parse_timestamp
from tillroll.operators.roles import MISSING_COLUMNS_MESSAGE, Roles
from tillroll.sources.fields import field_index
from tillroll.sources.layout import (
    FILE_KEY,
    UNSUPPORTED_FORMAT_MESSAGE,
    RowKind,
    Status,
    column_names,
    has_column,
    has_status,
    is_kind,
    file_extension,
)
from tillroll.sources.uploads import Uploads

TOO_FEW_FIELDS = "too_few_fields"


def upload_status_columns(uploads: Uploads, roles: Roles | None = None) -> list[Column]:
    """Return an upload's ``status`` and a human-readable ``reason``, which is null if it loaded.

    If ``roles`` is given, the revenue column is also required.
    """
    status = F.col("status")
    supported_formats = F.lit(", ".join(uploads.formats))
    reasons = {
        Status.UNSUPPORTED: F.format_string(
            UNSUPPORTED_FORMAT_MESSAGE, file_extension("file_path"), supported_formats
        ),
        Status.UNREADABLE: "The content is damaged or is not of the format that the suffix names",
        Status.HIDDEN: "Spark cannot read a name that begins with '_' or '.'; rename it",
        Status.EMPTY: "The file has no header",
        Status.MISSING_SHEET: f"The workbook has no sheet {uploads.sheet!r}",
    }
    if roles:
        roles = roles.normalized()
        is_missing_revenue = (status == Status.LOADED) & ~has_column(roles.revenue)
        status = F.when(is_missing_revenue, Status.MISSING_REVENUE).otherwise(status)
        reasons[Status.MISSING_REVENUE] = _missing_revenue_message(roles)
    reason = F.coalesce(
        *(F.when(status == code, message) for code, message in reasons.items())
    )
    return [status.alias("status"), reason.alias("reason")]


def _missing_revenue_message(roles: Roles) -> Column:
    available_columns = F.concat_ws(", ", column_names())
    return F.format_string(
        MISSING_COLUMNS_MESSAGE, F.lit(roles.revenue), available_columns
    )


def build_header_mapping(files: DataFrame) -> DataFrame:
    """Return one row per header field, with its raw text, normalized name and date-like flag."""
    fields = files.select(
        *FILE_KEY, "header", F.posexplode(column_names()).alias("index", "name")
    )
    return fields.select(
        *FILE_KEY,
        (F.col("index") + 1).alias("position"),
        F.coalesce(F.get("header", "index"), F.lit("")).alias("raw_header"),
        F.col("name").alias("column_name"),
        has_date_keyword_expr(F.col("name")).alias("date_like"),
    )


def check_roles(files: DataFrame, roles: Roles) -> DataFrame:
    """Return whether each supported upload is accepted for reporting, and its missing columns."""
    roles = roles.normalized()

    def format_missing_columns(names: Sequence[str]) -> Column:
        return F.concat_ws(",", *(F.when(~has_column(name), name) for name in names))

    is_accepted = has_column(roles.revenue)
    return files.where(~has_status(Status.UNSUPPORTED)).select(
        *FILE_KEY,
        "file_path",
        is_accepted.alias("accepted"),
        format_missing_columns(roles.core).alias("missing_roles"),
        format_missing_columns(roles.segments).alias("skipped_segments"),
        F.coalesce("columns", F.lit("")).alias("available_columns"),
        F.when(~is_accepted, _missing_revenue_message(roles)).alias("message"),
    )


def find_record_problems(records: DataFrame, roles: Roles) -> DataFrame:
    """Return one row per record and problem, for uploads that have a revenue column.

    Loading drops records with ``too_many_fields``, so their values are not validated. It pads those
    with ``too_few_fields``, and sets a ``bad_date``, ``bad_quantity`` or ``bad_revenue`` to null.
    """
    roles = roles.normalized()
    value_checks = {
        "bad_date": (roles.date, partial(parse_timestamp, formats=roles.date_formats)),
        "bad_quantity": (roles.quantity, parse_number),
        "bad_revenue": (roles.revenue, parse_number),
    }

    def flag_problem(name: str, condition: Column, raw_value: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(name).alias("problem"), raw_value.alias("raw_value")),
        )

    null_string = F.lit(None).cast("string")
    raw_value_cols = {}
    problems = [
        flag_problem(
            RowKind.TOO_MANY_FIELDS, is_kind(RowKind.TOO_MANY_FIELDS), null_string
        ),
        flag_problem(
            RowKind.RUNAWAY_QUOTE, is_kind(RowKind.RUNAWAY_QUOTE), null_string
        ),
        flag_problem(
            TOO_FEW_FIELDS, F.expr("size(fields) < column_count"), null_string
        ),
    ]
    for name, (column_name, parse) in value_checks.items():
        index = field_index(column_name)
        text = F.col(name)
        raw_value_cols[name] = F.when(is_kind(RowKind.DATA), F.get("fields", index))
        parse_failed = parse(text).isNull() & F.get("times", index).isNull()
        problems.append(
            flag_problem(name, parse_failed & null_if_token(text).isNotNull(), text)
        )
    return (
        records.where(~is_kind(RowKind.FILE) & has_column(roles.revenue))
        .withColumns(raw_value_cols)
        .select(
            *FILE_KEY, "file_path", "record_no", "record", F.inline(F.array(*problems))
        )
        .where(F.col("problem").isNotNull())
    )


def type_drift(column_types: DataFrame) -> DataFrame:
    """Aggregate per-file ``infer_types`` results into file counts by column and inferred type.

    Multiple rows for a column indicate schema drift; ``example_file_id`` gives a file to inspect.
    """
    return column_types.groupBy("column_name", "inferred_type").agg(
        F.count("*").alias("file_count"),
        F.sum("value_count").alias("value_count"),
        F.sum("null_count").alias("null_count"),
        F.min("file_id").alias("example_file_id"),
    )
