"""Discover uploads in a drop folder.

Everything except the file body is derived from Spark's ``_metadata`` column. Filters on it are
pushed down to the file listing, so each reader opens only its own files.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.frames import union_all
from tillroll.functions.parsing import epoch_to_timestamp
from tillroll.sources.balancing import count_scan_tasks
from tillroll.sources.csv_lines import LargeCsvFiles
from tillroll.sources.layout import (
    CSV,
    IDENTITY_COLUMNS,
    SUPPORTED_FORMATS,
    Status,
    detect_format,
)
from tillroll.sources.uploads import FileScan, Uploads
from tillroll.storage import checkpoint, list_hidden_paths, get_scan_files, require_path

FOLDER_SOURCE = "folder"

# Larger CSV files are read in blocks rather than as a single value.
MAX_UNSPLIT_CSV_BYTES = 64 * 2**20
# Larger workbooks are not loaded as a single value either. Executors open them by URL with pyarrow.
WHOLE_WORKBOOK_BYTES = 2**30

_FILE_ID_EXPR = """
    xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)
    AS file_id"""


def uploads_in_folder(
    spark: SparkSession,
    path: str,
    source: str = FOLDER_SOURCE,
    sheet: str | int = 0,
    whole_csv_bytes: int = MAX_UNSPLIT_CSV_BYTES,
) -> Uploads:
    """Read uploads from a file, a glob pattern, or a folder and its subfolders.

    A file's ``file_id`` is a hash of its path, size and modification time, so an overwritten file
    becomes a new upload. Spark cannot read files whose names start with ``_`` or ``.``, so these
    get the status ``hidden``. Raises ``FileNotFoundError`` if the path matches nothing.
    """
    require_path(spark, path)
    scan = spark.read.load(str(path), format="binaryFile", recursiveFileLookup=True)
    content_cols = map(
        F.expr, ["content AS file_body", "_metadata.file_path AS file_url"]
    )
    files = scan.select(*_file_metadata_columns(source), *content_cols)
    is_csv = F.col("file_format") == CSV
    size = F.col("file_size")
    is_large_csv = is_csv & (size > whole_csv_bytes)
    is_large_workbook = ~is_csv & (size > WHOLE_WORKBOOK_BYTES)
    scanned_count, large_csv_count, large_workbook_count = files.agg(
        F.count("*"), F.count_if(is_large_csv), F.count_if(is_large_workbook)
    ).first()

    upload_dfs = [files.where(~is_large_csv & ~is_large_workbook).drop("file_url")]
    if large_workbook_count:
        upload_dfs.append(files.where(is_large_workbook).drop("file_body"))
    urls, listed_count = get_scan_files(scan)
    if listed_count > scanned_count:
        # Spark lists zero-byte files but never scans them. They still belong in the load log.
        empty_files = _metadata_only_uploads(urls, source).join(
            files, "file_path", "left_anti"
        )
        upload_dfs.append(checkpoint(empty_files))
    if hidden_paths := list_hidden_paths(spark, path):
        hidden_files = _metadata_only_uploads(
            spark.createDataFrame(pa.table({"url": hidden_paths})), source
        )
        upload_dfs.append(hidden_files.withColumn("file_format", F.lit(Status.HIDDEN)))
    large_csvs = []
    if large_csv_count:
        lines = _read_lines(spark, path, longer_than=whole_csv_bytes)
        large_csvs.append(
            LargeCsvFiles(files.where(is_large_csv).select(*IDENTITY_COLUMNS), lines)
        )
    return Uploads(
        [FileScan(source, union_all(upload_dfs), count_scan_tasks(scan))],
        sheet,
        large_csvs,
    )


def _read_lines(spark: SparkSession, path: str, longer_than: int) -> DataFrame:
    lines = spark.read.text(
        str(path),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]",
    )
    return lines.where(f"_metadata.file_size > {longer_than}").selectExpr(
        _FILE_ID_EXPR, "_metadata.file_block_start AS block", "value AS line"
    )


def _file_metadata_columns(source: str) -> list[Column]:
    url = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    # Escape plus signs: they are literal in a path, but form decoding turns them into spaces.
    path = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    return [
        F.lit(source).alias("file_source"),
        F.expr(_FILE_ID_EXPR),
        path.alias("file_path"),
        epoch_to_timestamp(F.unix_micros(modified_at), "us").alias("uploaded_at"),
        F.col("_metadata.file_size"),
        detect_format(SUPPORTED_FORMATS, url).alias("file_format"),
    ]


def _metadata_only_uploads(urls: DataFrame, source: str) -> DataFrame:
    """Build upload rows with an empty body, for files where only the ``url`` is known."""
    listing = urls.selectExpr(
        """struct(regexp_replace(url, '^file:/+', 'file:/') AS file_path, 0L AS file_size,
                  timestamp(NULL) AS file_modification_time) AS _metadata"""
    )
    return listing.select(
        *_file_metadata_columns(source), F.lit(b"").alias("file_body")
    )
