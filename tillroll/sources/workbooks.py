"""Read one sheet, or all sheets, from each workbook in a set of uploads.

Zip entries are not splittable, so a single task must decompress a large workbook. That task only
splits the sheet into chunks of rows; decoding, which is most of the work, is distributed across the
cluster. A small workbook is processed as a single unit.
"""

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources import layout, xlsx
from tillroll.sources.balancing import rebalance_files, rebalance_chunks
from tillroll.sources.layout import (
    ALL_SHEETS,
    FILE_COLUMNS,
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    SHEET_COLUMNS,
    Status,
    with_column_names,
)

# Size thresholds for splitting a file into chunks and for treating it as a straggler.
CUT_BYTES = 16 * 2**10
STRAGGLER_BYTES = 2 * 2**20

_CHUNKS_PER_BATCH = 64
_FILE_ROW = {"record_no": 0}
_FILE_SCHEMA = f"""
    {IDENTITY_SCHEMA}, sheet_position int, sheet_name string, status string, header array<string>"""
_CHUNK_SCHEMA = f"""{_FILE_SCHEMA}, file_body binary, chunk_no int, chunk struct<
    xml binary, previous_row bigint, strings map<string, string>, date_styles array<string>,
    from_1904 boolean>"""
_DECODED_SCHEMA = f"""{_FILE_SCHEMA}, rows array<struct<
    record_no bigint, fields array<string>, times array<timestamp_ntz>>>"""

# Pickle these modules by value so executors do not need the package installed.
for _module in (sys.modules[__name__], layout, xlsx):
    cloudpickle.register_pickle_by_value(_module)


def read_files(uploads: DataFrame, scan_tasks: int, sheet: str | int) -> DataFrame:
    """Return the files DataFrame for workbook uploads."""
    balanced_df = rebalance_files(uploads, scan_tasks)
    return with_column_names(
        _flat_map(balanced_df, partial(_read_sheet_metadata, sheet=sheet), _FILE_SCHEMA)
    )


def read_records(uploads: DataFrame, scan_tasks: int, sheet: str | int) -> DataFrame:
    """Return the records DataFrame for workbook uploads, dropping cells beyond the header width."""
    split_fn = partial(_flat_map, expand=partial(_cut, sheet=sheet), ddl=_CHUNK_SCHEMA)
    chunks_df = rebalance_chunks(uploads, scan_tasks, split_fn, _whole, STRAGGLER_BYTES)
    decoded_df = _flat_map(
        chunks_df, partial(_decode_chunk, sheet=sheet), _DECODED_SCHEMA
    )
    return with_column_names(decoded_df).select(
        *FILE_COLUMNS, *SHEET_COLUMNS, F.inline("rows")
    )


def _whole(uploads: DataFrame) -> DataFrame:
    return uploads.drop("file_size", "file_format").withColumn("chunk_no", F.lit(0))


def _read_sheet_metadata(upload: dict, sheet: str | int) -> Iterator[dict]:
    return (
        metadata for metadata, _ in _read_sheets(upload, sheet, _read_validated_chunks)
    )


def _cut(upload: dict, sheet: str | int) -> Iterator[dict]:
    """Split a large workbook into chunks. Pass a small one through unopened, with no status."""
    if not upload.get("file_url") and len(upload["file_body"] or b"") <= CUT_BYTES:
        yield {**upload, "chunk_no": 0}
        return
    for metadata, chunks in _read_sheets(upload, sheet, _read_validated_chunks):
        for chunk_no, chunk in enumerate(chunks or [None]):
            yield {**metadata, "chunk_no": chunk_no, "chunk": chunk}


def _decode_chunk(chunk_row: dict, sheet: str | int) -> Iterator[dict]:
    """Decode a chunk or an unsplit workbook, replacing the header row with the file-level row."""
    if chunk_row["status"] is None:
        for metadata, decoded_chunks in _read_sheets(
            chunk_row, sheet, _read_decoded_chunks
        ):
            first, *rest = decoded_chunks or [[]]
            yield from (
                {**metadata, "rows": rows} for rows in [[_FILE_ROW, *first[1:]], *rest]
            )
        return
    rows = (
        list(xlsx.decode_rows(chunk_row["chunk"], len(chunk_row["header"])))
        if chunk_row["chunk"]
        else []
    )
    yield {
        **chunk_row,
        "rows": [_FILE_ROW, *rows[1:]] if chunk_row["chunk_no"] == 0 else rows,
    }


def _read_sheets(
    upload: dict, sheet: str | int, read_fn: Callable
) -> Iterator[tuple[dict, Iterable]]:
    """Yield the metadata of each selected sheet together with its chunks from ``read_fn``.

    If the workbook is unreadable or no sheet matches, yield a single failure status instead.
    """
    file_metadata = {name: upload[name] for name in IDENTITY_COLUMNS}
    with _content(upload) as content:
        book = _try_read(xlsx.Workbook, content)
        all_sheets = enumerate(book.sheet_names if book else [])
        selected_sheets = [
            (index, name)
            for index, name in all_sheets
            if sheet in (ALL_SHEETS, index, name)
        ]
        if not selected_sheets:
            yield {
                **file_metadata,
                "status": Status.MISSING_SHEET if book else Status.UNREADABLE,
            }, []
        for position, name in selected_sheets:
            result = _try_read(read_fn, book, position)
            header, chunks = result or (None, [])
            status = (
                Status.LOADED
                if header
                else Status.EMPTY if result else Status.UNREADABLE
            )
            sheet_metadata = {"sheet_position": position, "sheet_name": name}
            yield {
                **file_metadata,
                **sheet_metadata,
                "status": status,
                "header": header,
            }, chunks


def _content(upload: dict) -> io.BytesIO | pa.NativeFile:
    """Open ``file_url`` if set (for large files from a folder source), otherwise ``file_body``."""
    if url := upload.get("file_url"):
        file_system, path = fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))
        return file_system.open_input_file(path)
    return io.BytesIO(upload["file_body"])


def _read_decoded_chunks(
    book: xlsx.Workbook, position: int
) -> tuple[list | None, list[list[dict]]]:
    """Return the header of a small sheet and the decoded rows of each non-empty chunk."""
    header, decoded_chunks = None, []
    for chunk in book.chunks(position):
        if rows := list(xlsx.decode_rows(chunk, header and len(header))):
            header = header or rows[0]["fields"]
            decoded_chunks.append(rows)
    return header, decoded_chunks


def _read_validated_chunks(
    book: xlsx.Workbook, position: int
) -> tuple[list | None, Iterable[xlsx.Chunk]]:
    """Return a sheet's header and its chunks, starting with the chunk that contains the header.

    The whole sheet is validated up front, without decoding, so a corrupt sheet yields no rows.
    """
    for xml in islice(book.fragments(position), 1, None):
        expat.ParserCreate(namespace_separator=" ").Parse(xml, True)
    chunks = book.chunks(position)
    for chunk in chunks:
        if header := next(xlsx.decode_rows(chunk), None):
            return header["fields"], chain([chunk], chunks)
    return None, []


def _try_read(read_fn: Callable, *args: object) -> object | None:
    # Decoding depends only on the file's bytes, so any error other than MemoryError indicates a bad
    # file. The zip, zlib and XML libraries raise too many exception types to list.
    try:
        return read_fn(*args)
    except MemoryError:
        raise
    except Exception:
        return None


def _flat_map(
    df: DataFrame, expand: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Flat-map ``expand`` over each file or chunk in Python, using small batches to limit memory."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        outputs = (output for row in inputs for output in expand(row))
        for output_batch in batched(outputs, _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return df.mapInArrow(expand_batches, schema)
