"""Tests for loading a file or directory into a single typed DataFrame."""

import pytest

from tests.builders import parse_ts, table, build_workbook, write_files
from tests.compare import assert_rows_equal, collect_rows
from tillroll import load_csv, load_data

EXPORT_CSV = (
    "Sale Date,Item Name,Units,Net ($),Gift?,Lifetime Value,Updated By,,net\n"
    '2025-03-01,"pan, 12""",2,19.5,true,300,kim,,x\n'
    "\n"
    "3/2/2025,NA,N/A,7,FALSE,1e3,sam\n"
)
EXPECTED_TYPES = [
    ("sale_date", "timestamp_ntz"),
    ("item_name", "string"),
    ("units", "bigint"),
    ("net", "double"),
    ("gift", "boolean"),
    ("lifetime_value", "double"),
    ("updated_by", "string"),
    ("column_8", "string"),
    ("net_2", "string"),
]
EXPECTED_ROWS = [
    (parse_ts("2025-03-01"), 'pan, 12"', 2, 19.5, True, 300.0, "kim", None, "x"),
    (parse_ts("2025-03-02"), None, None, 7.0, False, 1000.0, "sam", None, None),
]


@pytest.mark.parametrize("load", [load_data, load_csv])
def test_csv_load_normalizes_headers_and_infers_types(spark, tmp_path, load):
    write_files(tmp_path, {"export.CSV": EXPORT_CSV})
    df = load(spark, tmp_path / "export.CSV", not_dates=["updated_by"])
    assert df.dtypes == EXPECTED_TYPES
    assert_rows_equal(df, EXPECTED_ROWS)


@pytest.mark.parametrize("load", [load_data, load_csv])
def test_declared_types_override_inference(spark, tmp_path, load):
    input_dir = write_files(tmp_path, {"a.csv": "Zip,Day,Revenue\n007,1/2/25,free\n"})
    df = load(
        spark,
        input_dir,
        types={"zip": "string", "day": "timestamp", "revenue": "double"},
    )
    assert collect_rows(df) == [("007", parse_ts("2025-01-02"), None)]


def test_reader_options_are_forwarded(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": 'Note;Revenue\n"café\nnoir";2\n'.encode("latin-1")}
    )
    options = {"sep": ";", "encoding": "ISO-8859-1", "multiLine": True}
    df = load_data(spark, input_dir, csv_options=options)
    assert collect_rows(df) == [("café\nnoir", 2)]


def test_files_with_mismatched_headers_are_not_read_by_position(spark, tmp_path):
    files = {
        "a.csv": "\N{BYTE ORDER MARK}Units,Net.Sales\n1,2\n",
        "b.csv": "units,net.sales\n3,4\n",
    }
    assert_rows_equal(
        load_csv(spark, write_files(tmp_path, files)).select("net_sales"), [(2,), (4,)]
    )
    write_files(tmp_path, {"c.csv": "Net.Sales,Units\n5,6\n"})
    with pytest.raises(Exception, match="header does not conform"):
        load_csv(spark, tmp_path).collect()


@pytest.mark.parametrize("load", [load_data, load_csv])
def test_empty_file_raises(spark, tmp_path, load):
    with pytest.raises(ValueError, match="no file with a header"):
        load(spark, write_files(tmp_path, {"a.csv": ""}))


def test_workbook_sheet_selection(spark, tmp_path):
    returns_sheet = [
        ["Sold On", "Revenue", "Gift"],
        [parse_ts("2025-01-02 03:04:05"), -2.5, True],
    ]
    write_files(
        tmp_path,
        {
            "a.xlsx": build_workbook(
                {"Orders": [["Revenue"], [1]], "Returns": returns_sheet}
            )
        },
    )
    assert collect_rows(load_data(spark, tmp_path / "a.xlsx")) == [(1,)]
    assert collect_rows(load_data(spark, tmp_path / "a.xlsx", sheet="Returns")) == [
        tuple(returns_sheet[1])
    ]
    with pytest.raises(ValueError, match="missing_sheet"):
        load_data(spark, tmp_path / "a.xlsx", sheet="Stock")


def test_directory_files_are_unioned_by_column_name(spark, tmp_path):
    files = {
        "a.csv": "Product,Revenue\npan,1\n",
        "year=2025/b.csv": "REVENUE,product\n2.5,pot\n",
        "c.xlsx": build_workbook(
            {"S": [["Product #", "Revenue", "Region"], ["lid", 3, "West"]]}
        ),
        "notes.txt": "passed over",
    }
    input_dir = write_files(tmp_path, files)
    df = load_data(spark, input_dir)
    assert df.columns == ["product", "revenue", "region"]
    assert_rows_equal(
        df, [("pan", 1.0, None), ("pot", 2.5, None), ("lid", 3.0, "West")]
    )
    assert collect_rows(load_data(spark, f"{input_dir}/*.csv")) == [("pan", 1)]


def test_loads_partitioned_parquet_directory(spark, tmp_path):
    source_df = table(
        spark, "`Order Date` string, Region string, shop int", [("1/2/25", "NA", 7)]
    )
    source_df.write.partitionBy("shop").parquet(str(tmp_path / "orders"))
    df = load_data(spark, tmp_path / "orders")
    assert df.columns == ["order_date", "region", "shop"]
    assert collect_rows(df) == [(parse_ts("2025-01-02"), "NA", 7)]


@pytest.mark.parametrize("load", [load_data, load_csv])
@pytest.mark.parametrize("name", ["absent.csv", "*.csv"])
def test_missing_path_raises(spark, tmp_path, load, name):
    with pytest.raises(FileNotFoundError):
        load(spark, tmp_path / name)


@pytest.mark.parametrize("name", ["orders.txt", "orders.xls", "orders"])
def test_unsupported_format_error_lists_supported_formats(spark, tmp_path, name):
    write_files(tmp_path, {name: "revenue\n1\n"})
    with pytest.raises(
        ValueError, match=r"Unsupported file format.*\.csv, \.xlsx, \.parquet"
    ):
        load_data(spark, tmp_path / name)


def test_unreadable_file_raises(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "revenue\n1\n", "b.xlsx": "not a workbook"}
    )
    with pytest.raises(ValueError, match=r"b\.xlsx: unreadable"):
        load_data(spark, input_dir)


@pytest.mark.parametrize("load", [load_data, load_csv])
@pytest.mark.parametrize("name", ["A", "two\nlines"])
def test_malformed_records_are_quarantined_without_corrupting_amounts(
    spark, tmp_path, caplog, load, name
):
    csv_text = (
        f'product,quantity,revenue\n"{name}",1,5\nB,2,1,204.50\nC,3\nD,4,,9\nE,5,6,\n'
    )
    input_dir = write_files(tmp_path / "in", {"a.csv": csv_text})
    df = load(spark, input_dir, quarantine_dir=str(tmp_path))
    assert_rows_equal(df, [(name, 1, 5), ("C", 3, None)])
    assert df.count() == 2 and df.selectExpr("sum(revenue)").first()[0] == 5
    assert "Left out 3 records" in caplog.text
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "run-000001/quarantine")
    ).collect()
    assert {row.record.strip() for row in quarantined_rows} == {
        "B,2,1,204.50",
        "D,4,,9",
        "E,5,6,",
    }


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_skipped_files_are_logged(spark, tmp_path, caplog, pattern):
    files = {
        "a.csv": "a\n1\n",
        "_jan.csv": "a\n2\n",
        "old.xls": "legacy",
        "_SUCCESS": "",
    }
    assert collect_rows(load_data(spark, write_files(tmp_path, files) + pattern)) == [
        (1,)
    ]
    assert f"1 hidden files, such as file:{tmp_path}/_jan.csv" in caplog.text
    assert f"1 unsupported files, such as file:{tmp_path}/old.xls" in caplog.text


def test_loads_csv_with_many_columns(spark, tmp_path):
    indices = range(1001)
    csv_text = ",".join(f"c{n}" for n in indices) + "\n" + ",".join(map(str, indices))
    assert collect_rows(
        load_data(spark, write_files(tmp_path, {"a.csv": csv_text}))
    ) == [tuple(indices)]
