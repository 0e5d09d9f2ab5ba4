"""Extract raw cell values from an ``.xlsx`` archive, which Spark cannot unzip natively.

This runs in Python on the executors and returns values as text. Column names, null tokens, numbers
and dates are handled downstream by the same Spark expressions used for CSV files.
"""

import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import BinaryIO, TypedDict
from xml.etree.ElementTree import Element, fromstring

CHUNK_BYTES = 128 * 1024

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATA_START = re.compile(rb"<((?:\w+:)?)sheetData\s*>")
_ROW_START = rb"""<%brow\b(?:[^>]*?\sr\s*=\s*["']([1-9]\d{0,8})["'])?"""
_ROW_NUMBER = re.compile("[1-9][0-9]{0,8}")
_SMALL_STRING_TABLE_SIZE = 500
_MAX_COLUMNS = 16_384


class Chunk(TypedDict):
    """Consecutive rows as a standalone XML document, with the metadata needed to decode them."""

    xml: bytes
    previous_row: int
    strings: list[tuple[str, str]]
    date_styles: list[str]
    from_1904: bool


class Workbook:
    """An open workbook. Sheets are addressed by their position in ``sheet_names``."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        book_part = self._linked_parts("")["officeDocument"]
        book = self._parse(book_part)
        parts = self._linked_parts(book_part)
        sheets = book.findall("{*}sheets/*")
        self.sheet_names = [sheet.get("name") for sheet in sheets]
        self._sheet_parts = [
            next(
                (
                    parts.get(rel_id)
                    for key, rel_id in sheet.items()
                    if key.endswith("}id")
                ),
                None,
            )
            for sheet in sheets
        ]

        def parse_optional_part(rel_type: str) -> Element:
            exists = parts.get(rel_type) in self._archive.namelist()
            return self._parse(parts[rel_type]) if exists else Element(rel_type)

        self._strings = {
            str(i): _extract_text(item)
            for i, item in enumerate(parse_optional_part("sharedStrings"))
        }
        self._date_styles = _date_styles(parse_optional_part("styles"))
        properties = book.findall("{*}workbookPr")
        self._from_1904 = any(
            element.get("date1904") in ("1", "true") for element in properties
        )

    def fragments(self, position: int) -> Iterator[bytes]:
        """Stream a sheet as XML documents of about ``CHUNK_BYTES``, split on row boundaries."""
        sheet = self._archive.open(self._sheet_parts[position])
        buffer = sheet.read(CHUNK_BYTES)
        if data_start := _DATA_START.search(buffer):
            opening_xml = buffer[: data_start.end()]
            prefix = data_start[1]
            row_end = b"</%brow>" % prefix
            closing_xml = row_end + b"</%bsheetData></%bworksheet>" % (prefix, prefix)
            while block := sheet.read(CHUNK_BYTES):
                rows, separator, remainder = buffer.rpartition(row_end)
                if separator:
                    yield rows + closing_xml
                    buffer = opening_xml + remainder
                buffer += block
        yield buffer + sheet.read()

    def chunks(self, position: int) -> Iterator[Chunk]:
        """Stream the ``fragments`` as self-contained chunks that any executor can decode."""
        row_no, previous_xml = 0, b""
        for xml in self.fragments(position):
            row_no = _last_row_number(previous_xml, row_no)
            yield Chunk(
                xml=xml,
                previous_row=row_no,
                strings=self._strings_for(xml),
                date_styles=self._date_styles,
                from_1904=self._from_1904,
            )
            previous_xml = xml

    def _strings_for(self, xml: bytes) -> list[tuple[str, str]]:
        """Return the shared strings, pruning a large table to the indices found in the fragment."""
        if len(self._strings) <= _SMALL_STRING_TABLE_SIZE or not _DATA_START.search(
            xml
        ):
            return list(self._strings.items())
        indices = map(bytes.decode, set(re.findall(rb"v>(\d+)<", xml)))
        return [
            (index, self._strings[index]) for index in indices if index in self._strings
        ]

    def _linked_parts(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", name + ".rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _parse(self, part: str) -> Element:
        return fromstring(self._archive.read(part))


def decode_rows(chunk: Chunk, width: int | None = None) -> Iterator[dict]:
    """Yield ``record_no``, ``fields`` and ``times`` for each non-empty row.

    Rows are truncated to ``width`` cells. If ``width`` is omitted, the first non-empty row is
    treated as the header and sets the width.
    """
    root = fromstring(chunk["xml"])
    namespace = root.tag[: root.tag.find("}") + 1]
    cell_tag = namespace + "c"
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    strings = dict(chunk["strings"])
    date_styles = set(chunk["date_styles"])
    row_no = chunk["previous_row"]
    for row in root.iterfind("{*}sheetData/*"):
        row_ref = row.get("r", "")
        row_no = int(row_ref) if _ROW_NUMBER.fullmatch(row_ref) else row_no + 1
        fields, times, index = {}, {}, -1
        for cell in row.findall(cell_tag):
            explicit_index = _column_index(cell.get("r", "").rstrip("0123456789"))
            index = index + 1 if explicit_index is None else explicit_index
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if not raw_value:
                if (inline := cell.find(inline_tag)) is not None:
                    fields[index] = _extract_text(inline)
            elif cell_type == "s":
                fields[index] = strings.get(raw_value)
            elif cell_type == "b":
                fields[index] = str(raw_value in ("1", "true"))
            else:
                fields[index] = None if cell_type == "e" else raw_value
                if cell_type == "n" and cell.get("s", "0") in date_styles:
                    times[index] = _serial_to_datetime(raw_value, chunk["from_1904"])
        if fields:
            width = width or max(fields) + 1
            cells = {
                "fields": _to_dense_row(fields, width),
                "times": _to_dense_row(times, width),
            }
            yield {"record_no": row_no, **cells}


def _last_row_number(xml: bytes, row_no: int) -> int:
    """Return the last row number in ``xml``, given the ``row_no`` that precedes the fragment.

    A row without an explicit number gets the previous row's number plus one.
    """
    if data_start := _DATA_START.search(xml):
        for row_ref in re.findall(_ROW_START % data_start[1], xml):
            row_no = int(row_ref or row_no + 1)
    return row_no


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich-text runs, excluding phonetic runs."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join([run.findtext(namespace + "t", "") for run in runs])


def _date_styles(styles: Element) -> list[str]:
    is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/*"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date[custom_format.get("numFmtId")] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return [
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    ]


def _serial_to_datetime(serial: str, from_1904: bool) -> datetime | None:
    try:
        days = float(serial)
        # Excel's 1900 date system wrongly treats 1900 as a leap year, with 29 February as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
    except (ValueError, OverflowError):
        return None


def _column_index(letters: str) -> int | None:
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1 if 0 < column_no <= _MAX_COLUMNS else None


def _to_dense_row(cells: dict, width: int) -> list:
    return [cells.get(index) for index in range(min(max(cells, default=-1) + 1, width))]
