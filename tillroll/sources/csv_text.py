"""Parse the text of many CSV files, each with its own header, into records and fields.

Spark's CSV source applies one schema by position to all files and does not number records, so it
cannot handle files from independent senders. Parsing here uses built-in expressions in the JVM.

Dialect: comma-delimited, LF or CRLF line endings, and no backslash escapes. A field that starts
with a quote extends to its closing quote and may contain commas, line breaks and doubled quotes.
Quotes anywhere else are literal. A byte-order mark and empty lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import with_pushdown_barrier
from tillroll.sources.balancing import rebalance_chunks
from tillroll.sources.layout import (
    FILE_COLUMNS,
    IDENTITY_COLUMNS,
    Status,
    with_column_names,
)

# Size thresholds above which a file is worth chunking, and becomes a straggler on a busy cluster.
CUT_BYTES = 64 * 2**10
STRAGGLER_BYTES = 16 * 2**20
RECORDS_PER_CHUNK = 500

# Repeated groups are possessive, so that Java matches in linear time and without recursion. The
# character classes inside them stay greedy, for which Java has a much faster loop.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_AT_FIELD_START = r"(?<![^,\n])"
_RECORD = rf'(?:[^"\r\n]+|{_AT_FIELD_START}"{_INSIDE_QUOTES}"?|"|\r(?!\n))++'
_CHUNK = rf"(?:{_RECORD}(?:\r?\n)*+){{1,{RECORDS_PER_CHUNK}}}+"
_COMMA_AND_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?+[^,]*)'
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'
_ALL_QUOTES_CLOSED = rf'^(?:[^"]+|{_AT_FIELD_START}"{_INSIDE_QUOTES}"|(?<=[^,\n])")*+\z'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_fields(record_col: str) -> Column:
    """Split the CSV record in ``record_col`` into an array of unquoted, untrimmed fields."""
    return F.expr(f"""CASE WHEN contains({record_col}, '"') THEN transform(
            regexp_extract_all(',' || {record_col}, r'{_COMMA_AND_FIELD}'),
            field -> CASE WHEN startswith(field, '"')
                THEN replace(regexp_extract(field, r'{_QUOTED_FIELD}', 1), '""', '"')
                     || regexp_extract(field, r'{_QUOTED_FIELD}', 2)
                ELSE field END)
        ELSE split({record_col}, ',') END""")


def ends_inside_quotes(text: Column) -> Column:
    """Return whether ``text``, which must start at a record boundary, ends in a quoted field."""
    return text.contains('"') & ~text.rlike(_ALL_QUOTES_CLOSED)


def parse_header(files: DataFrame) -> DataFrame:
    """Replace ``header_record`` (null for unreadable text) with the status and header columns."""
    record = F.col("header_record")
    status = (
        F.when(record.isNull(), Status.UNREADABLE)
        .when(record == "", Status.EMPTY)
        .otherwise(Status.LOADED)
    )
    header = F.when(record != "", split_fields("header_record"))
    parsed_files = files.withColumns({"status": status, "header": header}).drop(
        "header_record"
    )
    return with_column_names(parsed_files)


def read_files(uploads: DataFrame) -> DataFrame:
    """Return the files DataFrame for CSV uploads, parsing only the first record of each."""
    return parse_header(_decode_uploads(uploads).drop("text"))


def read_records(uploads: DataFrame, scan_tasks: int) -> DataFrame:
    """Return the records DataFrame for CSV uploads.

    The task that reads a large file only splits it at record boundaries. Every chunk but the last
    has the same record count, so downstream tasks can number records without a window function.
    """
    chunks = parse_header(
        rebalance_chunks(uploads, scan_tasks, _cut, _whole, STRAGGLER_BYTES)
    )
    records = F.posexplode_outer(F.regexp_extract_all("text", F.lit(_RECORD), 0))
    return chunks.select(
        *FILE_COLUMNS, "chunk_no", records.alias("index", "record")
    ).select(
        *FILE_COLUMNS,
        F.expr(f"coalesce(chunk_no * {RECORDS_PER_CHUNK}L + index, 0)").alias(
            "record_no"
        ),
        "record",
        split_fields("record").alias("fields"),
    )


def _cut(uploads: DataFrame) -> DataFrame:
    split_text = F.regexp_extract_all("text", F.lit(_CHUNK), 0)
    chunks = F.when(F.octet_length("text") > CUT_BYTES, split_text).otherwise(
        F.array("text")
    )
    numbered_chunks = F.posexplode_outer(chunks).alias("chunk_no", "text")
    return _decode_uploads(uploads).select(
        *IDENTITY_COLUMNS, "header_record", numbered_chunks
    )


def _whole(uploads: DataFrame) -> DataFrame:
    return _decode_uploads(uploads).withColumn("chunk_no", F.lit(0))


def _decode_uploads(uploads: DataFrame) -> DataFrame:
    decoded = uploads.selectExpr(
        *IDENTITY_COLUMNS, "try_validate_utf8(string(file_body)) AS text"
    )
    text = F.col("text")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.expr("substr(text, 2)")
    ).otherwise(text)
    first_record = with_pushdown_barrier(F.regexp_extract(text, _RECORD, 0))
    return decoded.withColumn("text", without_bom).select(
        "*", first_record.alias("header_record")
    )
