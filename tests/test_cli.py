"""End-to-end tests that run each job through the CLI."""

import json

import pytest

from tests.builders import write_files
from tillroll.cli import main

EXPECTED_UPLOAD_COUNTS = {"uploads": {"loaded": 1, "unsupported": 1}}


@pytest.fixture
def run(spark, tmp_path, capsys):
    files = {
        "a.csv": "Day,Net,Area\n1/2/25,5,North\n1/3/25,free,South\n",
        "b.txt": "hello",
    }
    input_dir = write_files(tmp_path / "in", files)

    def invoke(job, *options):
        main([job, input_dir, "-o", str(tmp_path / "out"), *options])
        return json.loads(capsys.readouterr().out)

    return invoke


def test_report(run, tmp_path):
    role_args = "--revenue Net --date Day --segments Area".split()
    result = run("report", *role_args, "--no-charts")
    assert result["report"] == str(tmp_path / "out/run-000001/sales_report")
    assert result["summary"]["period"] == "2025-01-02 to 2025-01-03"
    assert result["charts"] == []
    day_first_result = run("report", *role_args, "--date-formats", "d/M/yy")
    assert day_first_result["summary"]["period"] == "2025-02-01 to 2025-03-01"
    chart_names = ["revenue_trend", "growth_rates", "segment_area"]
    assert day_first_result["charts"] == [
        str(tmp_path / "out/run-000002" / name) for name in chart_names
    ]


@pytest.mark.parametrize(
    ("arguments", "outcome"),
    [
        ("ingest --revenue Net --sheet-position 1", EXPECTED_UPLOAD_COUNTS),
        ("stream --revenue Net", EXPECTED_UPLOAD_COUNTS),
        ("load-folder --all-sheets", EXPECTED_UPLOAD_COUNTS),
        ("sync --revenue Net --compact", {"new_uploads": 2, "retired_data_files": 0}),
        ("chart-each --revenue Net", {"charted": 1, "skipped": {"unsupported": 1}}),
        ("audit --revenue Net", {"problems": {"bad_revenue": 1}}),
        ("report-each --revenue Net", {"reports": 1, "skipped": {"unsupported": 1}}),
    ],
)
def test_other_jobs(run, arguments, outcome):
    assert run(*arguments.split()) == outcome


def test_restate(spark, sf_dir, tmp_path, capsys):
    table_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("sales_ledger", "ledger_corrections")
    ]
    main(["restate", *table_paths, "--date", "Order Date", "-o", str(tmp_path)])
    ledger_df = spark.read.parquet(str(tmp_path / "run-000001/ledger"))
    assert json.loads(capsys.readouterr().out)["transactions"] == ledger_df.count() > 0


def test_invalid_input_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("report")
    assert exc_info.value.code == 1
    assert "Missing required columns: revenue" in capsys.readouterr().err
