"""Tests for ingesting typed transactions and loading a mixed-format folder into a wide table."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import parse_ts, uploads, build_workbook, write_files
from tests.compare import assert_rows_equal, collect_rows
from tillroll import (
    ALL_SHEETS,
    Roles,
    ingest,
    latest_run,
    load_folder,
    uploads_in_folder,
)
from tillroll.plans.folder_load import summarize_loaded_files
from tillroll.plans.ingest import write_load
from tillroll.sources.layout import SUPPORTED_FORMATS


def test_ingest_writes_transactions_quarantine_and_log(spark, tmp_path):
    files = {
        "a.csv": "Revenue,Product,Date\n5, pan ,1/2/25\n5, pan ,1/2/25\nfree\n1,2,3,4\n",
        "b.CSV": "region,quantity,revenue,revenue\nNA,1.5,2,99\n",
        "c.csv": "date;revenue\n1;2,3\n",
        "d.csv": "\n",
        "e.txt": "revenue\n1\n",
    }
    for _ in range(2):
        result = ingest(uploads(spark, files, source="shops"), str(tmp_path))
    assert_rows_equal(
        result.transactions,
        [
            ("shops", 1, 1, parse_ts("2025-01-02"), " pan ", None, None, None, 5.0),
            ("shops", 1, 2, parse_ts("2025-01-02"), " pan ", None, None, None, 5.0),
            ("shops", 1, 3, None, None, None, None, None, None),
            ("shops", 2, 1, None, None, None, None, 1.5, 2.0),
        ],
    )
    assert collect_rows(result.quarantine) == [
        ("shops", 1, 4, "a.csv", "too_many_fields", "1,2,3,4")
    ]
    assert_rows_equal(
        result.accepted.select("file_path", "reason"),
        [("a.csv", None), ("b.CSV", None)],
    )
    assert dict(collect_rows(result.rejected.select("status", "reason"))) == {
        "missing_revenue": "Missing required columns: revenue. Available columns: date_revenue",
        "empty": "The file has no header",
        "unsupported": "Unsupported file format '.txt'. Supported formats: .csv",
    }


def test_unmanaged_folder_is_never_overwritten(spark, tmp_path):
    input_dir = write_files(tmp_path / "load", {"a.csv": "revenue\n1\n"})
    with pytest.raises(FileExistsError, match="Refusing to replace"):
        write_load(uploads_in_folder(spark, input_dir), str(tmp_path), Roles())
    assert (
        ingest(uploads_in_folder(spark, input_dir), str(tmp_path)).transactions.count()
        == 1
    )
    assert (tmp_path / "load/a.csv").exists()


def test_loads_files_exceeding_binary_file_max_length(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.sources.binaryFile.maxLength", 5)
    monkeypatch.setattr("tillroll.sources.folders.WHOLE_WORKBOOK_BYTES", 5)
    files = {
        "a.csv": "revenue\n1\n",
        "b 100%.xlsx": build_workbook({"S": [["revenue"], [2]]}),
    }
    source = uploads_in_folder(
        spark, write_files(tmp_path / "in", files), whole_csv_bytes=5
    )
    assert_rows_equal(
        ingest(source, str(tmp_path)).transactions.select("revenue"), [(1.0,), (2.0,)]
    )


def test_union_rejects_duplicate_source_names(spark):
    with pytest.raises(ValueError, match="different names"):
        uploads(spark, {}).union(uploads(spark, {}))


def test_empty_input_produces_empty_tables(spark, tmp_path):
    result = ingest(uploads(spark, {}), str(tmp_path))
    assert (
        result.transactions.isEmpty()
        and result.quarantine.isEmpty()
        and result.uploads.isEmpty()
    )


def test_roles_may_reuse_metadata_column_names_unless_reserved(spark, tmp_path):
    source = uploads(spark, {"a.csv": "Status,Kind,Fields,Revenue\npaid,gift,3,1\n"})
    result = ingest(
        source, str(tmp_path), Roles(quantity="fields", segments=["status", "kind"])
    )
    assert collect_rows(result.transactions.select("status", "kind", "fields")) == [
        ("paid", "gift", 3)
    ]
    assert result.accepted.count() == 1
    with pytest.raises(ValueError, match="reserved"):
        ingest(source, str(tmp_path), Roles(segments=["File ID"]))


@pytest.fixture
def drop_folder(spark, tmp_path):
    files = {
        "a.csv": "Date,Revenue,Updated By\n1/2/25,5,kim\n1,2,3,4\nNA\n",
        "deep/b.XLSX": build_workbook(
            {"S": [["Date", "Status"], [parse_ts("2025-03-04"), "paid"]]}
        ),
        "c.csv": "Date\n",
        "d.xls": b"legacy",
        "e.xlsx": b"not a workbook",
    }
    return uploads_in_folder(spark, write_files(tmp_path / "in", files))


def test_folder_load_keeps_every_column_and_logs_every_file(drop_folder, tmp_path):
    for _ in range(2):
        result = load_folder(
            drop_folder, str(tmp_path / "out"), not_dates=["updated_by"]
        )
    basename_expr = "substring_index({}, '/', -1)"
    assert_rows_equal(
        result.records.selectExpr(
            basename_expr.format("_file_path"),
            "date",
            "revenue",
            "status",
            "updated_by",
        ),
        [
            ("a.csv", parse_ts("2025-01-02"), 5.0, None, "kim"),
            ("a.csv", None, None, None, None),
            ("b.XLSX", parse_ts("2025-03-04"), None, "paid", None),
        ],
    )
    assert_rows_equal(
        result.log.selectExpr(
            basename_expr.format("file_path"),
            "suffix",
            "status",
            "row_count",
            "column_count",
        ),
        [
            ("a.csv", ".csv", "loaded", 2, 3),
            ("b.XLSX", ".xlsx", "loaded", 1, 2),
            ("c.csv", ".csv", "loaded", 0, 1),
            ("d.xls", ".xls", "unsupported", None, None),
            ("e.xlsx", ".xlsx", "unreadable", None, None),
        ],
    )
    assert ".csv, .xlsx" in result.log.where("status = 'unsupported'").first().reason


def test_merged_schema_has_a_typed_column_for_every_header_name(spark, tmp_path):
    wide_csv = ",".join(f"c{i}" for i in range(148)) + "\nx\n"
    workbook = build_workbook(
        {"S": [["Ship Date", "Revenue"], [parse_ts("2025-03-04"), 5]]}, from_1904=True
    )
    input_dir = write_files(
        tmp_path / "in", {"a.csv": wide_csv, "b.csv": wide_csv, "c.xlsx": workbook}
    )
    records_df = load_folder(uploads_in_folder(spark, input_dir), str(tmp_path)).records
    assert len([name for name in records_df.columns if not name.startswith("_")]) == 150
    assert_rows_equal(
        records_df.select("c0", "ship_date", "revenue"),
        [("x", None, None), ("x", None, None), (None, parse_ts("2025-03-04"), 5.0)],
    )


def test_sparse_columns_do_not_inflate_storage_for_other_files(spark, tmp_path):
    files = {
        f"plain{n}.csv": "Date,Revenue\n" + "2025-01-02,5\n" * 500 for n in range(10)
    }
    files |= {f"odd{n}.csv": f"Revenue,Note {n:03}\n{n},text {n}\n" for n in range(300)}
    files["both.csv"] = "Note 000,Zero Date\nfirst,3/4/2025\n"
    files["header.csv"] = "Unfilled\n"
    files = {path: text.encode() for path, text in files.items()}
    files["book.xlsx"] = build_workbook(
        {"S": [["Ship Date", "Quantity"], [parse_ts("2025-05-06"), 7]]}
    )
    result = load_folder(
        uploads(spark, files, formats=SUPPORTED_FORMATS), str(tmp_path)
    )

    expected = [{"date": parse_ts("2025-01-02"), "revenue": 5.0}] * 5000
    expected += [{"revenue": float(n), f"note_{n:03}": f"text {n}"} for n in range(300)]
    expected += [{"note_000": "first", "zero_date": parse_ts("2025-03-04")}]
    expected += [{"ship_date": parse_ts("2025-05-06"), "quantity": 7.0}]

    def count_rows_by_non_null_cells(rows):
        return Counter(
            frozenset(
                cell
                for cell in row.items()
                if cell[0][0] != "_" and cell[1] is not None
            )
            for row in rows
        )

    records_dir = Path(latest_run(spark, str(tmp_path)), "records")
    for table in (result.records.toArrow(), pq.read_table(records_dir)):
        assert table.num_columns == 5 + 306
        assert count_rows_by_non_null_cells(
            table.to_pylist()
        ) == count_rows_by_non_null_cells(expected)
    assert spark.read.parquet(str(records_dir)).schema == result.records.schema
    assert sum(file.row_count for file in result.log.collect()) == len(expected)

    footers = map(pq.read_metadata, records_dir.glob("*.parquet"))
    assert sum(footer.num_rows * footer.num_columns for footer in footers) < 20 * len(
        expected
    )


def test_all_sheets_are_loaded_and_summarized(spark, tmp_path):
    data = [["Date", "Revenue"], [parse_ts("2025-03-04"), 1.5], ["1/2/25", "NA"]]
    workbook = build_workbook(
        {"Cover": [["Note"], ["hello"]], " Blank": [], "Data": data}
    )
    source = uploads(
        spark, {"a.xlsx": workbook, "b.xls": b"", "c.xlsx": b"PK"}, sheet=ALL_SHEETS
    )
    result = load_folder(source, str(tmp_path))
    summary_columns = "sheet_position sheet_name columns row_count num_orders total_revenue first_date"
    assert_rows_equal(
        summarize_loaded_files(result).select(summary_columns.split()),
        [
            (0, "Cover", "note", 1, 0, 0.0, None),
            (1, " Blank", None, 0, 0, 0.0, None),
            (2, "Data", "date,revenue", 2, 1, 1.5, parse_ts("2025-01-02")),
        ],
    )
    rejected_df = result.log.where("sheet_position IS NULL").select(
        "file_path", "status"
    )
    assert_rows_equal(rejected_df, [("b.xls", "unsupported"), ("c.xlsx", "unreadable")])


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        uploads_in_folder(spark, str(tmp_path / "absent"))
