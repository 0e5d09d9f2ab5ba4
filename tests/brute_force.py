"""Loading and reporting in plain Python with exact fractions, sharing no logic with the library."""

import calendar
import csv
import io
import itertools
import math
import re
import statistics
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from xml.dom import minidom

import pyarrow.parquet as pq
from pandas.io.parsers.readers import STR_NA_VALUES

DEFAULT_COLUMNS = ("date", "product", "region", "channel", "quantity", "revenue")


class DateSerialCell(str):
    """The stored digits of a cell that is formatted as a date."""

    time: datetime


@dataclass
class File:
    source: str
    file_id: int
    suffix: str
    status: str
    names: list[str]
    records: list[tuple[int, list]]

    @property
    def accepted(self) -> bool:
        return "revenue" in self.names

    @property
    def rows(self) -> list[dict]:
        """The typed rows, each with its ``record_no``."""
        parsers = {"date": timestamp, "quantity": number, "revenue": number}
        rows = []
        for record_no, fields in self.records:
            if len(fields) <= len(self.names):
                texts = dict(zip(self.names, fields))
                typed = {
                    name: parsers.get(name, label)(texts.get(name))
                    for name in DEFAULT_COLUMNS
                }
                rows.append({"record_no": record_no, **typed})
        return rows


def read_table(sf_dir: str, source: str, sheet: str | int = 0) -> list[File]:
    files = []
    for upload in pq.read_table(f"{sf_dir}/{source}_uploads.parquet").to_pylist():
        _, dot, ending = upload["file_path"].split("/")[-1].rpartition(".")
        suffix = (dot + ending).lower() if dot else ""
        status = "unsupported"
        records = []
        try:
            if suffix in (".csv", ".xlsx"):
                body = upload["file_body"]
                records = (
                    parse_csv_records(body)
                    if suffix == ".csv"
                    else parse_sheet_records(body, sheet)
                )
                status = "loaded" if records else "empty"
        except zipfile.BadZipFile:
            status = "unreadable"
        header = names(records[0][1]) if records else []
        files.append(
            File(source, upload["file_id"], suffix, status, header, records[1:])
        )
    return files


def read_sheets(sf_dir: str) -> list[tuple[int, str, File]]:
    """The position, name and content of every sheet of every readable workbook."""
    sheets = []
    for upload in pq.read_table(f"{sf_dir}/workbook_uploads.parquet").to_pylist():
        body = upload["file_body"]
        if upload["file_path"].lower().endswith(".xlsx") and zipfile.is_zipfile(
            io.BytesIO(body)
        ):
            book = minidom.parse(
                zipfile.ZipFile(io.BytesIO(body)).open("xl/workbook.xml")
            )
            for position, tab in enumerate(book.getElementsByTagName("sheet")):
                records = parse_sheet_records(body, position)
                header = names(records[0][1]) if records else []
                file = File(
                    "workbook",
                    upload["file_id"],
                    ".xlsx",
                    "loaded",
                    header,
                    records[1:],
                )
                sheets.append((position, tab.getAttribute("name"), file))
    return sheets


def parse_csv_records(text: str) -> list[tuple[int, list[str]]]:
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return list(enumerate(fields for fields in reader if fields))


def parse_sheet_records(body: bytes, sheet: str | int) -> list[tuple[int, list]]:
    archive = zipfile.ZipFile(io.BytesIO(body))

    def tags(member: str, name: str) -> list:
        member = member[1:] if member.startswith("/") else f"xl/{member}"
        present = member in archive.namelist()
        return (
            minidom.parse(archive.open(member)).getElementsByTagName(name)
            if present
            else []
        )

    def text(node, name: str) -> str:
        found = node.getElementsByTagName(name)
        return "".join(part.data for tag in found for part in tag.childNodes)

    all_tabs = enumerate(tags("workbook.xml", "sheet"))
    tabs = [
        tab
        for position, tab in all_tabs
        if sheet in (position, tab.getAttribute("name"))
    ]
    if not tabs:
        return []
    links = {
        t.getAttribute("Id"): t for t in tags("_rels/workbook.xml.rels", "Relationship")
    }
    strings = [text(item, "t") for item in tags("sharedStrings.xml", "si")]
    custom = [
        t for t in tags("styles.xml", "numFmt") if "yy" in t.getAttribute("formatCode")
    ]
    date_formats = {
        *map(str, range(14, 23)),
        *(t.getAttribute("numFmtId") for t in custom),
    }
    styles = tags("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    from_1904 = tags("workbook.xml", "workbookPr")[0].getAttribute("date1904") in (
        "1",
        "true",
    )
    origin = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def value(cell) -> str | None:
        kind = cell.getAttribute("t")
        stored = text(cell, "v")
        if kind == "s":
            return strings[int(stored)]
        if kind:
            by_kind = {"inlineStr": text(cell, "t"), "e": None, "b": str(stored == "1")}
            return by_kind.get(kind, stored)
        if (
            styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
            in date_formats
        ):
            stored = DateSerialCell(stored)
            stored.time = origin + timedelta(seconds=round(Fraction(stored) * 86400))
        return stored

    records = []
    for row in tags(links[tabs[0].getAttribute("r:id")].getAttribute("Target"), "row"):
        filled = [cell for cell in row.getElementsByTagName("c") if cell.childNodes]
        if cells := {
            ord(cell.getAttribute("r")[0]) - ord("A"): value(cell) for cell in filled
        }:
            width = len(records[0][1]) if records else max(cells) + 1
            records.append(
                (int(row.getAttribute("r")), [cells.get(i) for i in range(width)])
            )
    return records


def names(header: list[str | None]) -> list[str]:
    result = []
    for position, raw in enumerate(header, start=1):
        runs = itertools.groupby((raw or "").lower(), lambda c: c.isalnum() or c == "_")
        stem = "".join("".join(run) if is_word else "_" for is_word, run in runs).strip(
            "_"
        )
        stem = stem or f"column_{position}"
        candidates = [stem, *(f"{stem}_{n}" for n in range(2, position + 1))]
        result.append(next(name for name in candidates if name not in result))
    return result


def label(text: str | None) -> str | None:
    return None if text in STR_NA_VALUES else text


def number(text: str | None) -> Fraction | None:
    text = (text or "").strip(" ")
    try:
        return Fraction(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def timestamp(text: str | None) -> datetime | None:
    if isinstance(text, DateSerialCell):
        return text.time
    text = (text or "").strip(" ")
    shape = re.sub("[0-9]", "9", text)
    try:
        if re.fullmatch(
            r"9999-99-99([ T]99:99(:99(\.9{1,6})?)?(Z|[+-]99:99)?)?", shape
        ):
            return datetime.fromisoformat(text).replace(tzinfo=None)
        if re.fullmatch(r"99?/99?/99(99)?( 99?:99(:99)?)?", shape):
            month, day, year, *clock = re.split("[/ :]", text)
            return datetime(*map(int, [("20" + year)[-4:], month, day, *clock]))
    except ValueError:
        pass
    return None


def round_to_cents(amount: Fraction | float | None) -> float | None:
    if amount is None:
        return None
    return (
        math.copysign(math.floor(abs(Fraction(amount)) * 100 + Fraction(1, 2)), amount)
        / 100
    )


def fractions_to_floats(row: tuple) -> tuple:
    return tuple(
        float(value) if isinstance(value, Fraction) else value for value in row
    )


class Figures:
    """The statistics of some rows."""

    def __init__(self, rows: list[dict]):
        self.rows = rows
        amounts = [row["revenue"] for row in rows if row["revenue"] is not None]
        self.total = sum(amounts, Fraction(0))
        self.orders = len(amounts)
        self.mean = statistics.mean(amounts) if amounts else None
        self.median = statistics.median(amounts) if amounts else None
        self.std = statistics.stdev(amounts) if len(amounts) > 1 else None
        self.units = math.trunc(sum(row["quantity"] or 0 for row in rows))
        self.days = sorted(row["date"].date() for row in rows if row["date"])
        self.period = (
            f"{self.days[0]} to {self.days[-1]}" if self.days else "N/A to N/A"
        )

    def ranked(self, key: str) -> list[tuple[str, "Figures"]]:
        groups = defaultdict(list)
        for row in self.rows:
            groups[row[key]].append(row)
        figures = [
            (value, Figures(rows))
            for value, rows in groups.items()
            if value is not None
        ]
        return sorted(
            figures, key=lambda group: (-round_to_cents(group[1].total), group[0])
        )

    def months(self) -> list[tuple[str, "Figures"]]:
        groups = defaultdict(list)
        for row in self.rows:
            if row["date"]:
                groups[row["date"].year * 12 + row["date"].month - 1].append(row)
        result = []
        for index in range(min(groups, default=0), max(groups, default=-1) + 1):
            year, month = index // 12, index % 12 + 1
            month_end = f"{year:04}-{month:02}-{calendar.monthrange(year, month)[1]}"
            result.append((month_end, Figures(groups[index])))
        return result

    def report(self, segments: tuple[str, ...] = ("region", "channel")) -> list[tuple]:
        """The rows of ``report_records``."""
        money = (
            round_to_cents(self.total),
            self.orders,
            round_to_cents(self.mean),
            round_to_cents(self.std),
        )
        records = [
            (
                "summary",
                1,
                self.period,
                *money,
                None,
                self.units,
                round_to_cents(self.median),
            )
        ]
        plain = {
            "top_products": self.ranked("product")[:10],
            "monthly_trend": self.months(),
        }
        for section, groups in plain.items():
            for position, (key, group) in enumerate(groups, start=1):
                measures = group.total, group.orders, group.mean
                records.append(
                    (section, position, key, *measures, None, None, None, None)
                )
        for segment in segments:
            groups = self.ranked(segment)
            whole = sum(group.total for _, group in groups)
            for position, (key, group) in enumerate(groups, start=1):
                share = 100 * group.total / whole if whole else None
                measures = group.total, group.orders, group.mean, group.std, share
                records.append(
                    (f"segment_{segment}", position, key, *measures, None, None)
                )
        return [fractions_to_floats(record) for record in records]
