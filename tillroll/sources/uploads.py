"""Read uploaded files from multiple senders, where each file has its own header."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillroll.frames import with_pushdown_barrier, union_all
from tillroll.sources import csv_text, workbooks
from tillroll.sources.balancing import count_scan_tasks
from tillroll.sources.csv_lines import LargeCsvFiles
from tillroll.sources.layout import (
    CSV,
    FILE_KEY,
    IDENTITY_COLUMNS,
    SUPPORTED_FORMATS,
    XLSX,
    RowKind,
    detect_format,
)
from tillroll.sources.selection import FileSelection

_TABLE_SCHEMA_TEMPLATE = (
    "file_id bigint, file_path string, uploaded_at timestamp_ntz, file_body {}"
)
CSV_UPLOAD_SCHEMA = _TABLE_SCHEMA_TEMPLATE.format("string")
WORKBOOK_UPLOAD_SCHEMA = _TABLE_SCHEMA_TEMPLATE.format("binary")


@dataclass(frozen=True)
class FileScan:
    """A scan of the files in one source folder or table.

    Attributes:
        source: The ``file_source`` value of these files.
        bodies: The ``IDENTITY_COLUMNS``, ``file_size``, ``file_body`` and ``file_format``. The
            format is the file extension, or a ``Status`` explaining why the file is skipped.
        tasks: The number of tasks that scan ``bodies``.
        formats: The file extensions to read.
    """

    source: str
    bodies: DataFrame
    tasks: int
    formats: Sequence[str] = SUPPORTED_FORMATS


@dataclass(frozen=True)
class Uploads:
    """A set of uploaded files and their read options.

    Attributes:
        scans: One scan per source. Each is rebalanced separately, so a small source never limits
            the parallelism of a large one.
        sheet: The workbook sheet to read: its exact name, its zero-based index, or ``ALL_SHEETS``.
        long_csv: Additional CSV files that are too large to load into ``file_body``.
    """

    scans: Sequence[FileScan]
    sheet: str | int = 0
    long_csv: Sequence[LargeCsvFiles] = ()

    @property
    def spark(self) -> SparkSession:
        return self.scans[0].bodies.sparkSession

    @property
    def formats(self) -> list[str]:
        return sorted({extension for scan in self.scans for extension in scan.formats})

    def files(self) -> DataFrame:
        """Return one row per upload with its status and header; see ``layout``."""
        dfs = [large_csv.files() for large_csv in self.long_csv]
        dfs += [
            workbooks.read_files(*scan_args, self.sheet)
            for scan_args in self._of_format(XLSX)
        ]
        dfs += [csv_text.read_files(bodies_df) for bodies_df, _ in self._of_format(CSV)]
        return union_all([*dfs, self._unread()])

    def records(self) -> DataFrame:
        """Return one row per upload plus one per record after its header; see ``layout``."""
        dfs = [large_csv.records() for large_csv in self.long_csv]
        dfs += [
            workbooks.read_records(*scan_args, self.sheet)
            for scan_args in self._of_format(XLSX)
        ]
        dfs += [csv_text.read_records(*scan_args) for scan_args in self._of_format(CSV)]
        skipped_df = self._unread().selectExpr(
            "*",
            "0L AS record_no",
            "string(NULL) AS record",
            "CAST(NULL AS array<timestamp_ntz>) AS times",
        )
        row_kind = (
            F.when(F.expr("record_no = 0"), RowKind.FILE)
            .when(F.expr("fields IS NULL"), RowKind.RUNAWAY_QUOTE)
            .when(F.expr("size(fields) > column_count"), RowKind.TOO_MANY_FIELDS)
            .otherwise(RowKind.DATA)
        )
        return union_all([*dfs, skipped_df]).select(
            "*", with_pushdown_barrier(row_kind).alias("kind")
        )

    def keys(self) -> DataFrame:
        """Return the ``FILE_KEY`` of every upload without opening any files."""
        dfs = [
            *(scan.bodies for scan in self.scans),
            *(large_csv.listing for large_csv in self.long_csv),
        ]
        return union_all(df.select(*FILE_KEY) for df in dfs)

    def where(self, condition: str) -> "Uploads":
        """Filter uploads by a SQL condition on the ``IDENTITY_COLUMNS``."""
        return self._narrowed(lambda df: df.where(condition))

    def only(self, keys_df: DataFrame) -> "Uploads":
        """Keep uploads whose ``FILE_KEY`` is in ``keys_df``. Triggers Spark jobs."""
        selection = FileSelection(keys_df)
        return self._narrowed(lambda df: selection.match(selection.prune(df)))

    def other_than(self, excluded_keys_df: DataFrame) -> "Uploads":
        """Drop uploads whose ``FILE_KEY`` is in ``excluded_keys_df``. Triggers Spark jobs."""
        return self.only(
            self.keys().join(excluded_keys_df, list(FILE_KEY), "left_anti")
        )

    def union(self, other: "Uploads") -> "Uploads":
        """Combine the uploads of two sources so they can be read in one pass."""
        if {scan.source for scan in self.scans} & {scan.source for scan in other.scans}:
            raise ValueError(
                "Sources need different names, because their file ids may overlap"
            )
        if self.sheet != other.sheet:
            raise ValueError("Uploads that are read together must name the same sheet")
        return Uploads(
            [*self.scans, *other.scans], self.sheet, [*self.long_csv, *other.long_csv]
        )

    def _narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Uploads":
        scans = [replace(scan, bodies=filter_fn(scan.bodies)) for scan in self.scans]
        large_csvs = [
            replace(large_csv, listing=filter_fn(large_csv.listing))
            for large_csv in self.long_csv
        ]
        return replace(self, scans=scans, long_csv=large_csvs)

    def _of_format(self, extension: str) -> list[tuple[DataFrame, int]]:
        """Return the matching files and scan task count of each source that reads this format."""
        scans = [scan for scan in self.scans if extension in scan.formats]
        return [
            (scan.bodies.where(F.col("file_format") == extension), scan.tasks)
            for scan in scans
        ]

    def _unread(self) -> DataFrame:
        file_format = F.col("file_format")
        skipped_dfs = (
            scan.bodies.where(~file_format.isin(*scan.formats)) for scan in self.scans
        )
        null_sheet_exprs = ("int(NULL) AS sheet_position", "string(NULL) AS sheet_name")
        return union_all(
            df.selectExpr(*IDENTITY_COLUMNS, "file_format AS status", *null_sheet_exprs)
            for df in skipped_dfs
        )


def uploads_in_table(
    table: DataFrame,
    source: str = "table",
    formats: Sequence[str] | None = None,
    sheet: str | int = 0,
) -> Uploads:
    """Read a batch or streaming table with ``CSV_UPLOAD_SCHEMA`` or ``WORKBOOK_UPLOAD_SCHEMA``.

    ``formats`` defaults to CSV for a string ``file_body`` and to XLSX for a binary one. In a very
    large table, finding oversized files requires a second scan, most of which Parquet can skip if
    the table also has a ``file_size`` column.
    """
    if formats is None:
        formats = (
            [XLSX]
            if isinstance(table.schema["file_body"].dataType, BinaryType)
            else [CSV]
        )
    if not formats or not set(formats) <= set(SUPPORTED_FORMATS):
        raise ValueError(f"formats must be among {SUPPORTED_FORMATS}, not {formats}")
    path = F.col("file_path")
    file_format = detect_format(formats, path)
    if len(formats) > 1 and not table.isStreaming:
        # Check the paths first to avoid scanning the file bodies for formats that are not present.
        (present_formats,) = table.agg(F.collect_set(file_format)).first()
        file_format = detect_format(
            [extension for extension in formats if extension in present_formats], path
        )
    size_expr = (
        "file_size" if "file_size" in table.columns else "octet_length(file_body)"
    )
    bodies_df = table.select(
        F.lit(source).alias("file_source"),
        F.expr("bigint(file_id) AS file_id"),
        path,
        F.expr("CAST(uploaded_at AS timestamp_ntz) AS uploaded_at"),
        F.expr(f"{size_expr} AS file_size"),
        file_format.alias("file_format"),
        "file_body",
    )
    return Uploads(
        [FileScan(source, bodies_df, count_scan_tasks(table), tuple(formats))], sheet
    )
