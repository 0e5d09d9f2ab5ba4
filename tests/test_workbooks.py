"""Tests for ingesting generated XLSX workbooks."""

import io
import re
from datetime import timedelta

import pytest

from tests.builders import (
    CUSTOM_DATE_STYLE,
    DATE_STYLE,
    MONEY_STYLE,
    XmlCell,
    build_zip,
    force_large_input_mode,
    parse_ts,
    read_zip_members,
    uploads,
    build_workbook,
)
from tests.compare import assert_rows_equal, collect_rows
from tillroll import Roles
from tillroll.plans.ingest import extract_transactions
from tillroll.sources import workbooks, xlsx

HEADER = ["Date", "Product", "Quantity", "Revenue"]
SHEET_PATH = "xl/worksheets/sheet1.xml"


@pytest.fixture(params=["whole", "chunks"], autouse=True)
def both_paths(request, monkeypatch):
    monkeypatch.setattr(
        workbooks, "CUT_BYTES", 0 if request.param == "chunks" else 2**24
    )


def load(spark, *bodies: bytes, sheet: str | int = 0) -> list[tuple]:
    """Return (row number, date, product, quantity, revenue) tuples ordered by file and row."""
    source = uploads(
        spark, {f"{n}.xlsx": body for n, body in enumerate(bodies)}, sheet=sheet
    )
    transactions_df = extract_transactions(source, Roles()).orderBy(
        "file_id", "record_no"
    )
    return collect_rows(transactions_df.drop("file_source", "file_id"))


def edit_sheet_xml(body: bytes, edit) -> bytes:
    members = read_zip_members(body)
    return build_zip(members | {SHEET_PATH: edit(members[SHEET_PATH])})


def generate_rows(count: int) -> list[list]:
    start = parse_ts("2024-01-01")
    return [
        [start + timedelta(seconds=997 * n), f" item <{n}> ", n, n / 4]
        for n in range(count)
    ]


def test_round_trip_across_chunks_string_storage_and_date_systems(spark):
    rows = generate_rows(3000)
    shared_body = build_workbook({"S": [HEADER, *rows]})
    inline_body = build_workbook({"S": [HEADER, *rows]}, shared=False, from_1904=True)
    assert len(list(xlsx.Workbook(io.BytesIO(shared_body)).chunks(0))) > 2
    assert (
        load(spark, shared_body, inline_body)
        == [(n, *row) for n, row in enumerate(rows, start=2)] * 2
    )


@pytest.mark.parametrize(
    "edit",
    [
        lambda xml: re.sub(r' r="\w+"', "", xml),
        lambda xml: re.sub(r"<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x="),
        lambda xml: xml.replace("><", ">\n  <"),
        lambda xml: xml.encode("utf-16"),
    ],
    ids=["no cell addresses", "prefixed tags", "indented", "utf-16"],
)
def test_equivalent_sheet_xml_yields_same_rows(spark, edit):
    rows = generate_rows(3000)
    body = edit_sheet_xml(build_workbook({"S": [HEADER, *rows]}), edit)
    assert load(spark, body) == [(n, *row) for n, row in enumerate(rows, start=2)]


def test_large_input_mode_yields_same_rows(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "STRAGGLER_BYTES", 10_000)
    files = {
        f"{count}.xlsx": build_workbook({"S": [HEADER, *generate_rows(count)]})
        for count in (3, 3000)
    }
    source = uploads(spark, files)
    expected = collect_rows(extract_transactions(source, Roles()))
    assert len(expected) == 3003
    assert_rows_equal(
        extract_transactions(force_large_input_mode(source), Roles()), expected
    )


def test_parses_cell_types(spark):
    def make_styled_cell(style: int, number: object) -> XmlCell:
        return XmlCell(f's="{style}"', f"<v>{number}</v>")

    error_cell, blank_cell = XmlCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>"), XmlCell(
        f's="{MONEY_STYLE}"'
    )
    rich_text = '<is><r><t xml:space="preserve">oak </t></r><r><t>pan</t></r><rPh><t>x</t></rPh></is>'
    rows = [
        [blank_cell],
        [*HEADER, blank_cell],
        [
            make_styled_cell(CUSTOM_DATE_STYLE, 45658.999999),
            XmlCell('t="inlineStr"', rich_text),
            None,
            " 2.50",
        ],
        [],
        [
            make_styled_cell(MONEY_STYLE, 45658),
            1200,
            "3 pcs",
            XmlCell("", "<f>A1*2</f><v>8</v>"),
            "ignored",
        ],
        [
            "1/2/25 9:05",
            make_styled_cell(DATE_STYLE, "45658.0"),
            True,
            make_styled_cell(DATE_STYLE, 7),
        ],
        [blank_cell, blank_cell],
        [error_cell, error_cell],
        [make_styled_cell(DATE_STYLE, 59), XmlCell('t="str"', "<f>B1</f><v>N/A</v>")],
        [make_styled_cell(DATE_STYLE, "1e300"), XmlCell('t="s"', "<v>999</v>")],
        [None, None, None, None, "only beyond the header"],
    ]
    assert load(spark, build_workbook({"S": rows})) == [
        (3, parse_ts("2025-01-02"), "oak pan", None, 2.5),
        (5, None, "1200", None, 8.0),
        (6, parse_ts("2025-01-02 09:05"), "45658.0", None, 7.0),
        (8, None, None, None, None),
        (9, parse_ts("1900-02-28"), None, None, None),
        (10, None, None, None, None),
        (11, None, None, None, None),
    ]


def test_detects_sparse_header_after_many_blank_rows(spark):
    blank_rows = [[XmlCell(f's="{MONEY_STYLE}"')]] * 8000
    body = build_workbook(
        {"S": [*blank_rows, [None] * 27 + ["Revenue"], [1] * 27 + [5]]}
    )
    assert load(spark, body) == [(8002, None, None, None, 5.0)]


def test_invalid_row_number_falls_back_to_previous_plus_one(spark):
    body = build_workbook({"S": [["Revenue"], [1], [2]]})
    body = edit_sheet_xml(
        body, lambda xml: xml.replace('r="2"', 'r="0"').replace('r="3"', f'r="{2**70}"')
    )
    assert load(spark, body) == [(2, None, None, None, 1.0), (3, None, None, None, 2.0)]


def test_selects_sheet_by_tab_order_or_exact_name(spark):
    amounts = {"Orders": 1, "returns": 2, "Returns ": 3, "Returns": 4}
    body = build_workbook(
        {name: [["Revenue"], [amount]] for name, amount in amounts.items()}
    )
    assert load(spark, body)[0][-1] == 1
    assert load(spark, body, sheet="Returns")[0][-1] == 4


def test_selects_sheet_by_index(spark):
    one_sheet = build_workbook({"S": [HEADER]})
    two_sheets = build_workbook({"1": [["Note"]], "S": [["Revenue"], [7]]})
    assert load(spark, one_sheet, two_sheets, sheet=1) == [(2, None, None, None, 7.0)]
    files_df = uploads(
        spark, {"one.xlsx": one_sheet, "two.xlsx": two_sheets}, sheet=1
    ).files()
    assert_rows_equal(
        files_df.select("sheet_name", "status"),
        [(None, "missing_sheet"), ("S", "loaded")],
    )


def test_decoding_drops_cell_beyond_header_width():
    body = build_workbook(
        {"S": [["Revenue"], [1, *[None] * 16_382, parse_ts("2025-01-02")]]}
    )
    (chunk,) = xlsx.Workbook(io.BytesIO(body)).chunks(0)
    _, row = xlsx.decode_rows(chunk)
    assert row == {"record_no": 2, "fields": ["1"], "times": [None]}


def test_invalid_workbook_yields_status_and_no_data_rows(spark):
    # The corruption in these files is synthetic.
    valid_body = build_workbook({"S": [HEADER, *generate_rows(3000)]})
    cases = {
        "cut_off.xlsx": (valid_body[: len(valid_body) // 2], "unreadable"),
        "not_a_workbook.xlsx": (build_zip({"readme.txt": "hello"}), "unreadable"),
        "broken_late.xlsx": (
            edit_sheet_xml(valid_body, lambda x: x.replace('r="2900"', "<")),
            "unreadable",
        ),
        "blank.XLSX": (build_workbook({"S": []}), "empty"),
        "other_sheet.xlsx": (build_workbook({"T": [HEADER]}), "missing_sheet"),
        "header_only.xlsx": (build_workbook({"S": [HEADER]}), "loaded"),
        "legacy.xls": (valid_body, "unsupported"),
    }
    source = uploads(
        spark, {name: body for name, (body, _) in cases.items()}, sheet="S"
    )
    expected = [(name, status) for name, (_, status) in cases.items()]
    assert_rows_equal(source.files().select("file_path", "status"), expected)
    assert_rows_equal(source.records().select("file_path", "status"), expected)
