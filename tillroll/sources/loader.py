"""Load a file, a glob pattern or a folder as one typed table with normalized column names."""

import logging
from collections.abc import Collection, Mapping
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.frames import column, alias_with_split_codegen
from tillroll.functions.headers import normalize_names
from tillroll.operators.cleaning import coerce_dates, normalize_headers
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import write_table
from tillroll.sources.fields import (
    ColumnType,
    infer_types,
    parse_as,
    unpivot_records,
    unpivot_table,
    select_typed_fields,
)
from tillroll.sources.folders import uploads_in_folder
from tillroll.sources.layout import (
    SUPPORTED_FORMATS,
    UNSUPPORTED_FORMAT_MESSAGE,
    RowKind,
    Status,
    has_status,
    is_kind,
    is_quarantined,
)
from tillroll.sources.uploads import Uploads, uploads_in_table
from tillroll.storage import is_file, require_path, stage_as_parquet

PARQUET_SUFFIX = ".parquet"
_NO_HEADER_MESSAGE = "Found no file with a header at %s"

# Column where Spark's CSV source stores records with too few or too many fields.
# The name cannot collide with a header.
_CORRUPT_RECORD_COL = "_misfit"
_END_SENTINEL = "\N{SYMBOL FOR END OF TEXT}"

log = logging.getLogger(__name__)


def open_source(
    spark: SparkSession, path: str, sheet: str | int = 0
) -> DataFrame | Uploads:
    """Open a path as either a Parquet table of rows or uploads, depending on its contents.

    Uploads are CSV files and workbooks, standalone or in a Parquet table with a ``file_body``
    column. Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for a single file in
    an unsupported format, including legacy ``.xls``.
    """
    require_path(spark, path)
    if is_file(spark, path):
        suffix = PurePosixPath(path).suffix.lower()
        supported_suffixes = (*SUPPORTED_FORMATS, PARQUET_SUFFIX)
        if suffix not in supported_suffixes:
            raise ValueError(
                UNSUPPORTED_FORMAT_MESSAGE % (suffix, ", ".join(supported_suffixes))
            )
        is_table = suffix == PARQUET_SUFFIX
    else:
        is_table = _contains_only_parquet(spark, path)
    if not is_table:
        return uploads_in_folder(spark, path, sheet=sheet)
    table = spark.read.parquet(str(path))
    return (
        uploads_in_table(table, sheet=sheet) if "file_body" in table.columns else table
    )


def open_uploads(spark: SparkSession, path: str, sheet: str | int = 0) -> Uploads:
    """Open a path like ``open_source``, but require uploads, for jobs that process whole files."""
    source = open_source(spark, path, sheet)
    if isinstance(source, DataFrame):
        raise ValueError(
            f"{path} is a table of rows, not of uploads: it has no file_body column"
        )
    return source


def load_data(
    spark: SparkSession,
    path: str,
    *,
    sheet: str | int = 0,
    types: Mapping[str, str] | None = None,
    not_dates: Collection[str] = (),
    quarantine_dir: str | None = None,
    csv_options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Load CSV files, workbooks or Parquet, normalizing column names and parsing dates.

    Files are combined by column name, and each column's type is inferred from all of its values.
    Records with too many fields, and hidden or unsupported files in a folder, are skipped with a
    warning. An unreadable file raises ``ValueError``; to log such files and continue, use
    ``load_folder`` or ``ingest``.

    Args:
        sheet: The workbook sheet to read: its name, its zero-based index, or ``ALL_SHEETS``.
        types: ``ColumnType`` overrides by normalized name, for CSV and workbook columns.
        not_dates: Columns with date-like names that should not be parsed as dates.
        quarantine_dir: Where to write skipped records, as the ``quarantine`` table of a new run.
        csv_options: Spark CSV options, such as ``sep``. If given, ``load_csv`` is used.
    """
    if csv_options:
        load_kwargs = {
            "types": types,
            "not_dates": not_dates,
            "quarantine_dir": quarantine_dir,
        }
        return load_csv(spark, path, **load_kwargs, **csv_options)
    source = open_source(spark, path, sheet)
    if isinstance(source, DataFrame):
        return coerce_dates(normalize_headers(source), exclude=not_dates)

    # Validation, inference and reading are three passes, so stage the records to parse only once.
    quarantined_record = F.when(is_quarantined(), F.col("record"))
    records = stage_as_parquet(
        source.records().drop("header").withColumn("record", quarantined_record)
    )
    _validate_files(records)
    _quarantine_records(
        records.where(is_quarantined()).select("file_path", "record"), quarantine_dir
    )
    if not (
        inferred_types := _collect_inferred_types(unpivot_records(records), not_dates)
    ):
        raise ValueError(_NO_HEADER_MESSAGE % path)
    return select_typed_fields(
        records.where(is_kind(RowKind.DATA)), inferred_types | dict(types or {})
    )


def load_csv(
    spark: SparkSession,
    path: str,
    *,
    types: Mapping[str, str] | None = None,
    not_dates: Collection[str] = (),
    quarantine_dir: str | None = None,
    **options: object,
) -> DataFrame:
    """Load CSV files that share one header using Spark's built-in CSV source.

    This is the cheapest way to read a very large export: files split without a shuffle or a copy,
    and declaring every column in ``types`` skips the inference scan. Columns are matched by
    position. Records with too many fields are skipped as in ``load_data``. If any line has an
    unclosed quote, each file is read by a single task, because only then does Spark honour line
    breaks inside quotes.
    """
    require_path(spark, path)
    options = {
        "escape": '"',
        **{name.lower(): value for name, value in options.items()},
    }
    quote = str(options.get("quote", '"'))
    if str(options.get("multiline")).lower() != "true" and _has_unclosed_quote(
        spark, path, quote
    ):
        log.warning(
            "Found unbalanced quotes; reading each file of %s in one piece", path
        )
        options["multiline"] = True
    first_record = spark.read.options(**options).csv(str(path), header=False).first()
    if first_record is None:
        raise ValueError(_NO_HEADER_MESSAGE % path)
    header = [cell or "" for cell in first_record]
    names = normalize_names(header)
    # Spark rejects files with a mismatched header, but only if the header is usable as a schema.
    can_validate_header = all(header) and len({cell.lower() for cell in header}) == len(
        header
    )
    schema = _text_schema(
        [*(header if can_validate_header else names), _CORRUPT_RECORD_COL]
    )
    # Disable column pruning: Spark only detects a wrong field count if it parses every field.
    validation_options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
        "columnPruning": False,
    }
    reader = spark.read.option("enforceSchema", not can_validate_header).options(
        **options, **validation_options
    )
    scan = reader.csv(str(path), schema, header=True).select("*", "_metadata.file_path")
    records = scan.toDF(*names, _CORRUPT_RECORD_COL, "_file")
    has_extra_fields = _has_too_many_fields(names, options)
    invalid_records = records.where(has_extra_fields).selectExpr(
        "_file AS file_path", f"{_CORRUPT_RECORD_COL} AS record"
    )
    _quarantine_records(invalid_records, quarantine_dir)
    valid_records = records.where(~has_extra_fields).select(names)

    column_types = dict(types or {})
    if undeclared_cols := [name for name in names if name not in column_types]:
        column_types |= _collect_inferred_types(
            unpivot_table(valid_records.select(undeclared_cols)), not_dates
        )
    typed_cols = {
        n: parse_as(column(n), column_types.get(n, ColumnType.EMPTY)) for n in names
    }
    return valid_records.select(*alias_with_split_codegen(typed_cols))


def _contains_only_parquet(spark: SparkSession, path: str) -> bool:
    files = spark.read.load(str(path), format="binaryFile", recursiveFileLookup=True)
    return bool(
        files.agg(F.bool_and(F.col("path").endswith(PARQUET_SUFFIX))).first()[0]
    )


def _text_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _has_unclosed_quote(spark: SparkSession, path: str, quote: str) -> bool:
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(quote)))
    return not spark.read.text(str(path)).where(quote_count % 2 == 1).isEmpty()


def _has_too_many_fields(names: list[str], options: Mapping[str, object]) -> Column:
    """Return a predicate for corrupt records that have too many fields rather than too few.

    A record has too few only if a sentinel appended as an extra field is parsed into a column.
    """
    separator = options.get("sep", options.get("delimiter", ","))
    with_sentinel = F.concat(
        F.btrim(_CORRUPT_RECORD_COL, F.lit("\r\n")),
        F.lit(f"{separator}{_END_SENTINEL}"),
    )
    schema = ", ".join(f"field_{index} string" for index in range(len(names)))
    fields = F.from_csv(
        with_sentinel, schema, {name: str(value) for name, value in options.items()}
    )
    has_too_few_fields = column(names[-1]).isNull() & fields.cast("string").contains(
        _END_SENTINEL
    )
    return F.col(_CORRUPT_RECORD_COL).isNotNull() & ~has_too_few_fields


def _quarantine_records(records: DataFrame, quarantine_dir: str | None) -> None:
    if quarantine_dir:
        with new_run(records.sparkSession, quarantine_dir) as run:
            records = write_table(records, run, "quarantine")
    if count := records.count():
        log.warning("Left out %d records that do not fit their header", count)


def _validate_files(records: DataFrame) -> None:
    rejected_files = records.where(
        is_kind(RowKind.FILE) & ~has_status(Status.LOADED, Status.EMPTY)
    )
    status_counts = rejected_files.groupBy("status").agg(
        F.count("*"), F.min("file_path")
    )
    for status, count, example_path in status_counts.collect():
        if status in (Status.UNREADABLE, Status.MISSING_SHEET):
            raise ValueError(f"Cannot load {example_path}: {status}")
        log.warning("Passed over %d %s files, such as %s", count, status, example_path)


def _collect_inferred_types(
    cells: DataFrame, not_dates: Collection[str]
) -> dict[str, str]:
    rows = infer_types(cells, not_dates=not_dates).collect()
    rows.sort(key=lambda row: (row.position, row.column_name))
    return {row.column_name: row.inferred_type for row in rows}
