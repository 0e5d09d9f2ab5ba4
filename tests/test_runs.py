"""Tests that reruns supersede earlier output atomically and that no rerun or failure deletes files."""

import pytest

from tests.builders import table, uploads
from tests.compare import assert_rows_equal
from tillroll import Load, ingest, latest_run, run_report
from tillroll.plans.ingest import ingest_incremental
from tillroll.sinks.runs import new_run


def snapshot_folder(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def fail(*_):
    raise OSError("failure made up for this test")


def test_rerun_becomes_latest_and_preserves_existing_files(spark, tmp_path):
    first_load = ingest(uploads(spark, {"a.csv": "revenue\n1\n"}), str(tmp_path))
    before = snapshot_folder(tmp_path)
    ingest(uploads(spark, {"a.csv": "revenue\n2\n"}), str(tmp_path))
    assert before.items() <= snapshot_folder(tmp_path).items()
    assert_rows_equal(
        Load(spark, latest_run(spark, tmp_path)).transactions.select("revenue"),
        [(2.0,)],
    )
    assert_rows_equal(first_load.transactions.select("revenue"), [(1.0,)])


def test_failed_rerun_keeps_previous_report_as_latest(spark, tmp_path, monkeypatch):
    report = run_report(spark, table(spark, "revenue double", [(5.0,)]), str(tmp_path))
    monkeypatch.setattr("tillroll.plans.report_job.write_report", fail)
    with pytest.raises(OSError):
        run_report(spark, table(spark, "revenue double", [(7.0,)]), str(tmp_path))
    assert report.path == f"{latest_run(spark, tmp_path)}/sales_report"
    assert report.as_dict()["summary"]["total_revenue"] == 5


def test_run_numbering_skips_incomplete_runs_and_unrelated_folders(spark, tmp_path):
    output_dir = tmp_path / "out [1] {a,b}"
    for name in ("run-000009", "run-old"):
        (output_dir / name).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="No run has finished"):
        latest_run(spark, output_dir)
    with new_run(spark, output_dir) as run_dir:
        assert run_dir == str(output_dir / "run-000010")
    assert latest_run(spark, output_dir) == run_dir


def test_uncommitted_batch_is_kept_on_disk_but_not_read(spark, tmp_path, monkeypatch):
    source = uploads(spark, {"a.csv": "revenue\n1\n"})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tillroll.sinks.batches.create_marker", fail)
        ingest_incremental(source, str(tmp_path))
    before = snapshot_folder(tmp_path)
    assert ingest_incremental(source, str(tmp_path)) == 1
    assert before.items() <= snapshot_folder(tmp_path).items()
    assert Load(spark, str(tmp_path)).transactions.count() == 1
