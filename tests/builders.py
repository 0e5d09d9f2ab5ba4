"""Builders for small test DataFrames, uploads and workbooks. All data is synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import Uploads, uploads_in_table
from tillroll.sources.uploads import CSV_UPLOAD_SCHEMA, WORKBOOK_UPLOAD_SCHEMA

ROW_SCHEMA = (
    "date timestamp_ntz, product string, region string, quantity double, revenue double"
)

parse_ts = datetime.fromisoformat


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def build_edge_case_df(spark: SparkSession, missing: float | None = None) -> DataFrame:
    """Build rows with nulls in every column, empty months, a tie, a refund and a month boundary."""
    rows = [
        (parse_ts("2025-01-31 23:59:59"), "A", "North", 1.5, 100.0),
        (parse_ts("2025-01-10"), "B", None, 1.2, 50.0),
        (parse_ts("2025-04-01"), "B", "South", missing, 50.0),
        (parse_ts("2025-04-15"), "C", "West", 2.0, missing),
        (parse_ts("2025-05-02"), None, "North", 1.0, -25.0),
        (None, "D", "South", 1.0, 10.0),
    ]
    return table(spark, ROW_SCHEMA, rows)


def build_upload_table(
    spark: SparkSession, files: Mapping[str, str | bytes], first_id: int = 1
) -> DataFrame:
    """Build an upload table with sequential IDs in the order of ``files``."""
    is_binary = any(isinstance(body, bytes) for body in files.values())
    rows = [
        (file_id, path, parse_ts("2025-06-01"), body)
        for file_id, (path, body) in enumerate(files.items(), start=first_id)
    ]
    return table(
        spark, WORKBOOK_UPLOAD_SCHEMA if is_binary else CSV_UPLOAD_SCHEMA, rows
    )


def uploads(
    spark: SparkSession, files: Mapping[str, str | bytes], **options
) -> Uploads:
    return uploads_in_table(build_upload_table(spark, files), **options)


def force_large_input_mode(source: Uploads) -> Uploads:
    """Inflate scan task counts to force the read path used for inputs that saturate a cluster."""
    return replace(
        source, scans=[replace(scan, tasks=1_000_000) for scan in source.scans]
    )


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    for name, body in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body if isinstance(body, bytes) else body.encode())
    return str(directory)


@dataclass(frozen=True)
class XmlCell:
    """A workbook cell specified as raw XML."""

    attributes: str = ""
    content: str = ""


DATE_STYLE = 1
CUSTOM_DATE_STYLE = 2
MONEY_STYLE = 3

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = rf"""<styleSheet xmlns="{_SPREADSHEET_NS}">
    <numFmts>
        <numFmt numFmtId="170" formatCode="[$-409]d\-mmm\-yy"/>
        <numFmt numFmtId="171" formatCode="0.00&quot; days&quot;;[Red]\-0.00\h"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>
</styleSheet>"""


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared: bool = True,
    from_1904: bool = False,
) -> bytes:
    """Build an ``.xlsx`` file. None omits a cell; sheet files are numbered in reverse tab order."""
    shared_strings: dict[str, int] = {}
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def to_cell(value: object) -> XmlCell:
        if isinstance(value, XmlCell):
            return value
        if isinstance(value, datetime):
            return XmlCell(
                f's="{DATE_STYLE}"', f"<v>{(value - epoch).total_seconds() / 86400}</v>"
            )
        if isinstance(value, bool):
            return XmlCell('t="b"', f"<v>{int(value)}</v>")
        if not isinstance(value, str):
            return XmlCell("", f"<v>{value}</v>")
        if shared:
            return XmlCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        return XmlCell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = {
            _column_letters(i): to_cell(value)
            for i, value in enumerate(values)
            if value is not None
        }
        tags = (
            f'<c r="{col}{row_number}" {c.attributes}>{c.content}</c>'
            for col, c in cells.items()
        )
        return f'<row r="{row_number}">{"".join(tags)}</row>' if cells else ""

    members = {}
    sheet_tags = []
    rels = {"styles": ("styles", "/xl/styles.xml")}
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        data = "".join(
            build_row_xml(*numbered_row) for numbered_row in enumerate(rows, start=1)
        )
        sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{data}</sheetData><rowBreaks/></worksheet>'
        members[f"xl/worksheets/sheet{sheet_id}.xml"] = sheet
        sheet_tags.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="tab{sheet_id}"/>'
        )
        rels[f"tab{sheet_id}"] = ("worksheet", f"worksheets/sheet{sheet_id}.xml")
    if shared_strings:
        items = "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        )
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>'
        )
        rels["strings"] = ("sharedStrings", "sharedStrings.xml")
    members["xl/styles.xml"] = _STYLES_XML
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{''.join(sheet_tags)}</sheets></workbook>"
    )
    members["xl/_rels/workbook.xml.rels"] = _relationships_xml(rels)
    members["_rels/.rels"] = _relationships_xml(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )
    return build_zip(members)


def build_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_zip_members(body: bytes) -> dict[str, str]:
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        return {name: archive.read(name).decode() for name in archive.namelist()}


def _column_letters(index: int) -> str:
    return ("" if index < 26 else _column_letters(index // 26 - 1)) + chr(
        ord("A") + index % 26
    )


def _relationships_xml(rels: Mapping[str, tuple[str, str]]) -> str:
    tags = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{tags}</Relationships>'
