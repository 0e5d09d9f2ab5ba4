"""Tests for the report jobs and their output files."""

import json
import math
import random
from datetime import date, timedelta
from fractions import Fraction
from pathlib import Path

import pytest

from tests.brute_force import Figures, fractions_to_floats
from tests.builders import (
    ROW_SCHEMA,
    parse_ts,
    build_edge_case_df,
    table,
    uploads,
    build_workbook,
    write_files,
)
from tests.compare import assert_rows_equal, collect_rows
from tillroll import Roles, chart_each_upload, report_each_upload, run_report
from tillroll.operators import ranking
from tillroll.operators.charts import build_revenue_line


def read_saved_reports(output_dir: Path) -> list[dict]:
    def reject_non_finite(constant: str) -> None:
        raise AssertionError(f"{constant} is not JSON")

    latest_run_dir = max(output_dir.glob("run-*/_FINISHED")).parent
    lines = [
        line
        for part_file in latest_run_dir.glob("sales_report/*.json")
        for line in part_file.open("rb")
    ]
    return [json.loads(line, parse_constant=reject_non_finite) for line in lines]


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    report_dir = tmp_path_factory.mktemp("report")
    orders_df = build_edge_case_df(spark).withColumnRenamed("region", "Home Region")
    run_report(
        spark, orders_df, str(report_dir), Roles(segments=["home region", "Channel"])
    )
    return report_dir


def test_report_document(output_dir):
    (report,) = read_saved_reports(output_dir)
    sections = [
        "summary",
        "top_products",
        "monthly_trend",
        "segment_home_region",
        "charts",
    ]
    assert list(report) == sections
    assert report["summary"] == {
        "total_revenue": 185.0,
        "total_units": 6,
        "avg_order_value": 37.0,
        "median_order_value": 50.0,
        "num_transactions": 5,
        "revenue_std": 47.12,
        "period": "2025-01-10 to 2025-05-02",
    }
    zero_totals = {"total_revenue": 0.0, "num_orders": 0}
    assert [record["product"] for record in report["top_products"]] == [
        "A",
        "B",
        "D",
        "C",
    ]
    assert report["monthly_trend"][1] == {
        "date": "2025-02-28",
        **zero_totals,
        "avg_revenue": None,
    }
    assert report["segment_home_region"][2] == {
        "home_region": "West",
        **zero_totals,
        "avg_order_value": None,
        "revenue_std": None,
        "revenue_share_pct": 0.0,
    }
    chart_names = [
        "revenue_trend",
        "growth_rates",
        "top_products",
        "segment_home_region",
    ]
    assert report["charts"] == [
        str(output_dir / "run-000001" / name) for name in chart_names
    ]


def test_chart_tables(spark, output_dir):
    def read_chart(name: str, *columns: str) -> list[tuple]:
        chart_df = spark.read.parquet(str(output_dir / "run-000001" / name))
        return collect_rows(
            chart_df.select(*columns) if columns else chart_df.drop(*caption_cols)
        )

    caption_cols = ("title", "x_axis", "y_axis")
    expected_captions = {
        "revenue_trend": ("Monthly Revenue Trend", "Month", "Revenue ($)"),
        "growth_rates": ("Month-over-Month Revenue Growth (%)", "Month", "Growth (%)"),
        "top_products": ("Top Products by Revenue", "Revenue ($)", None),
    }
    assert {
        name: read_chart(name, *caption_cols)[0] for name in expected_captions
    } == expected_captions
    assert read_chart("revenue_trend")[-2:] == [
        (date(2025, 4, 30), 50, "$50"),
        (date(2025, 5, 31), -25, "$-25"),
    ]
    assert read_chart("growth_rates") == [
        ("2025-02", -100, "down"),
        ("2025-04", math.inf, "up"),
        ("2025-05", -150, "down"),
    ]
    assert read_chart("top_products", "position", "product") == [
        (1, "C"),
        (2, "D"),
        (3, "B"),
        (4, "A"),
    ]
    assert read_chart("segment_home_region", "segment", "share_label", "title") == [
        ("North", "55.6%", "Revenue by Home Region"),
        ("South", "44.4%", "Revenue by Home Region"),
        ("West", "0.0%", "Revenue by Home Region"),
    ]


def test_revenue_labels_use_thousands_separators(spark):
    trend_df = table(
        spark, "date int, total_revenue double", [(1, 1234567.89), (2, -1234.4)]
    )
    assert [row.revenue_label for row in build_revenue_line(trend_df).collect()] == [
        "$1,234,568",
        "$-1,234",
    ]


def test_directory_input_with_custom_roles_and_charts_disabled(spark, tmp_path, caplog):
    files = {
        "a.csv": "Day,Item,Net Sales,Area\n1/31/25,pan,10,North\n1,2,3,4,5\n",
        "b.xlsx": build_workbook(
            {"S": [["NET SALES", "day"], [30, parse_ts("2025-03-01")]]}
        ),
        "c.csv": "Revenue\n99\n",
    }
    roles = Roles("Net Sales", date="Day", product="Item", segments=["Area", "Tier"])
    (tmp_path / "keep.txt").write_text("not the job's")
    input_dir = write_files(tmp_path / "in", files)
    result = run_report(spark, input_dir, str(tmp_path), roles, charts=False)

    (report,) = read_saved_reports(tmp_path)
    assert result.as_dict() == report and report["summary"]["total_revenue"] == 40
    months = [month["day"] for month in report["monthly_trend"]]
    assert months == ["2025-01-31", "2025-02-28", "2025-03-31"]
    assert report["top_products"][0]["item"] == "pan"
    assert "segment_area" in report and "segment_tier" not in report
    assert report["charts"] == []
    assert {path.name for path in tmp_path.iterdir()} == {
        "in",
        "keep.txt",
        "run-000001",
    }
    assert {path.name for path in tmp_path.glob("run-*/[!._]*")} == {
        "load",
        "sales_report",
    }
    assert result.load.quarantine.count() == result.load.rejected.count() == 1
    assert "Skipping segments that the input lacks: tier" in caplog.text
    assert "Skipped 1 of 3 uploads" in caplog.text


def test_null_tokens_apply_only_to_exported_text_and_rerun_replaces_report(
    spark, tmp_path
):
    rows = [(" 5 ", "NA", 2), ("free", "EU", 2)]
    export_df = table(spark, "revenue string, area string, tier int", rows)
    for exported_text, expected_areas in [(False, ["NA", "EU"]), (True, ["EU"])]:
        roles = Roles(segments=["area", "tier"])
        result = run_report(
            spark, export_df, str(tmp_path), roles, exported_text=exported_text
        )
        (report,) = read_saved_reports(tmp_path)
        assert [record["area"] for record in report["segment_area"]] == expected_areas
    assert report["segment_tier"][0]["tier"] == 2
    assert report["top_products"] == report["monthly_trend"] == []
    assert [Path(path).name for path in result.charts] == [
        "segment_area",
        "segment_tier",
    ]


def test_infinite_metrics_are_serialized_as_null(spark, tmp_path):
    rows = [("a", 5.0), ("b", -5.0), (None, math.inf)]
    orders_df = table(spark, "area string, revenue double", rows)
    run_report(spark, orders_df, str(tmp_path), Roles(segments=["area"]), charts=False)
    (report,) = read_saved_reports(tmp_path)
    assert (
        report["summary"]["total_revenue"] is report["summary"]["revenue_std"] is None
    )
    assert [record["revenue_share_pct"] for record in report["segment_area"]] == [
        None,
        None,
    ]


def test_run_report_validates_paths_and_revenue_column(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": "Takings\n1\n"})
    output_path = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        run_report(spark, f"{input_dir}/absent.csv", output_path)
    with pytest.raises(ValueError, match="lies inside the input"):
        run_report(spark, input_dir, f"{input_dir}/out")
    for source in (input_dir, table(spark, "Takings double", [])):
        with pytest.raises(
            ValueError, match="columns: revenue. Available columns: takings"
        ):
            run_report(spark, source, output_path)
    empty_result = run_report(spark, input_dir, output_path, allow_empty=True)
    assert_rows_equal(empty_result.records(), Figures([]).report())
    assert empty_result.charts == []


def test_segment_can_be_written_as_parquet_table(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 50)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(6)
    rows = [
        {
            "date": rng.choice(
                [None, parse_ts("2023-11-30") + timedelta(days=rng.choice([0, 1, 200]))]
            ),
            "product": rng.choice([None, "best seller", f"p{rng.randrange(40)}"]),
            "region": rng.choice([None, "capital", f"r{rng.randrange(300)}"]),
            "quantity": rng.choice([None, Fraction(rng.randrange(-5, 50), 10)]),
            "revenue": rng.choice(
                [None, Fraction(5), Fraction(rng.randrange(-900, 90000), 100)]
            ),
        }
        for _ in range(2000)
    ]
    orders_df = table(
        spark, ROW_SCHEMA, [fractions_to_floats(tuple(row.values())) for row in rows]
    )
    result = run_report(
        spark, orders_df, str(tmp_path), charts=False, segment_tables=["Region"]
    )

    assert_rows_equal(result.records(), Figures(rows).report(("region",)))
    (report,) = read_saved_reports(tmp_path)
    assert result.as_dict() == report
    regions_df = spark.read.parquet(report["segment_region"])
    assert regions_df.count() == len(Figures(rows).ranked("region"))


def test_large_reports_are_not_split_or_truncated(spark, tmp_path):
    many_regions_csv = "region,revenue\n" + "".join(f"r{n},1\n" for n in range(10_050))
    mistyped_year_csv = "date,revenue\n0202-01-05,1\n2024-01-05,1\n"
    report_each_upload(
        uploads(spark, {"a.csv": many_regions_csv, "b.csv": mistyped_year_csv}),
        str(tmp_path),
    )
    region_report, trend_report = sorted(
        read_saved_reports(tmp_path), key=lambda report: report["file_path"]
    )
    assert (
        len(region_report["segment_region"]) == 10_050
        and len(trend_report["monthly_trend"]) == 21_865
    )
    assert set(region_report) == {*trend_report, "segment_region"}

    roles = Roles(segments=["region"])
    result = run_report(
        spark,
        uploads(spark, {"a.csv": many_regions_csv}),
        str(tmp_path),
        roles,
        charts=False,
    )
    shares = [
        record["revenue_share_pct"] for record in result.as_dict()["segment_region"]
    ]
    assert len(shares) == 10_050 and sum(shares) == pytest.approx(100)


def test_per_upload_charts_depend_on_available_columns(spark, tmp_path):
    files = {
        "full.csv": "date,product,region,revenue\n2025-01-05,b,N,4\n2025-04-05,a,N,-2.005\n",
        "bare.csv": "revenue\n1\n",
        "other.csv": "takings\n1\n",
    }
    chart_each_upload(
        uploads(spark, {"earlier.csv": "channel,revenue\nweb,1\n"}), str(tmp_path)
    )
    charts = chart_each_upload(uploads(spark, files), str(tmp_path))
    assert_rows_equal(
        charts.points.select("chart", "position", "label", "value"),
        [
            ("revenue_trend", 1, "2025-01", 4.0),
            ("revenue_trend", 2, "2025-02", 0.0),
            ("revenue_trend", 3, "2025-03", 0.0),
            ("revenue_trend", 4, "2025-04", -2.01),
            ("growth_rates", 1, "2025-02", -100.0),
            ("growth_rates", 2, "2025-04", -math.inf),
            ("top_products", 1, "a", -2.01),
            ("top_products", 2, "b", 4.0),
            ("segment_region", 1, "N", 2.0),
        ],
    )
    assert dict(collect_rows(charts.index.select("file_path", "charts"))) == {
        "full.csv": ["revenue_trend", "growth_rates", "top_products", "segment_region"],
        "bare.csv": [],
    }
    assert collect_rows(charts.skipped.select("file_path")) == [("other.csv",)]


def test_writes_exactly_one_report_per_accepted_upload(spark, tmp_path):
    csv_files = {
        "full.csv": "date,product,region,revenue\n2025-01-05,b,N,4\n2025-03-05,a,N,4\nx,c,N,\n",
        "header_only.csv": "revenue,channel\n",
        "no_revenue.csv": "takings\n1\n",
    }
    workbooks = {
        "bare.xlsx": build_workbook({"S": [["Revenue", "Quantity"], [1.005, 2.9]]}),
        "cut.xlsx": b"PK",
    }
    uploads_df = uploads(spark, csv_files, source="csv").union(
        uploads(spark, workbooks, source="workbook")
    )
    for _ in range(2):
        reports = report_each_upload(uploads_df, str(tmp_path))

    assert_rows_equal(
        reports.index,
        [
            ("csv", 1, 8.0, 0, 4.0, 4.0, 2, 0.0, "2025-01-05 to 2025-03-05", 3, "a"),
            ("csv", 2, 0.0, 0, None, None, 0, None, "N/A to N/A", 0, None),
            ("workbook", 1, 1.01, 2, 1.005, 1.005, 1, None, "N/A to N/A", 0, None),
        ],
    )
    assert_rows_equal(
        reports.skipped.select("file_path", "status"),
        [("no_revenue.csv", "missing_revenue"), ("cut.xlsx", "unreadable")],
    )
    minimal_report, full_report, header_only_report = sorted(
        read_saved_reports(tmp_path), key=lambda report: report["file_path"]
    )
    assert minimal_report["top_products"] == minimal_report["monthly_trend"] == []
    assert minimal_report["summary"]["revenue_std"] is None
    assert not any(key.startswith("segment") for key in minimal_report)
    assert full_report["monthly_trend"][1]["avg_revenue"] is None
    assert (
        full_report["segment_region"][0]["revenue_share_pct"] == 100
        and "segment_channel" not in full_report
    )
    assert (
        header_only_report["segment_channel"] == []
        and "segment_region" not in header_only_report
    )
    assert reports.documents.count() == 3
