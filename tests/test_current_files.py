"""Tests for upserting re-uploaded files across batches, arrival orders and write failures."""

from dataclasses import replace

import pytest

from tests.builders import force_large_input_mode, parse_ts, table, write_files
from tests.compare import assert_rows_equal, collect_rows
from tillroll import CurrentFilesTable, Uploads, uploads_in_folder, uploads_in_table
from tillroll.plans import current_files
from tillroll.sinks.tables import write_table
from tillroll.sources.uploads import CSV_UPLOAD_SCHEMA

FILE_VERSIONS = {
    1: ("revised.csv", "2025-01-01", "revenue\n1\n1\n"),
    2: ("late.csv", "2025-01-09", "revenue\n2\nNA\n2,over-long\n"),
    3: ("tied.csv", "2025-01-01", "revenue\n3\n"),
    4: ("emptied.csv", "2025-01-01", "revenue\n4\n"),
    5: ("revised.csv", "2025-01-02", "revenue\n5\n"),
    6: ("late.csv", "2025-01-08", "revenue\n6\n"),
    7: ("tied.csv", "2025-01-01", "revenue\n7\n"),
    8: ("emptied.csv", "2025-01-02", "revenue\n"),
    9: ("revised.csv", "2025-01-03", "takings\n9\n"),
    10: ("Revised.csv", "2025-01-01", "revenue\n10\n"),
}
EXPECTED_SUMMARY = [
    ("revised.csv", 5, 2, 1, 1, 5.0),
    ("late.csv", 2, 2, 2, 1, 2.0),
    ("tied.csv", 7, 2, 1, 1, 7.0),
    ("emptied.csv", 8, 2, 0, 0, 0.0),
    ("Revised.csv", 10, 1, 1, 1, 10.0),
]


@pytest.fixture
def delivery(spark):
    def build_uploads(file_ids):
        rows = [
            (n, FILE_VERSIONS[n][0], parse_ts(FILE_VERSIONS[n][1]), FILE_VERSIONS[n][2])
            for n in file_ids
        ]
        return uploads_in_table(table(spark, CSV_UPLOAD_SCHEMA, rows))

    return build_uploads


def assert_complete(spark, table_dir):
    reopened_table = CurrentFilesTable(spark, str(table_dir))
    assert_rows_equal(reopened_table.summary(), EXPECTED_SUMMARY)
    assert_rows_equal(
        reopened_table.register.select("file_id"),
        [(file_id,) for file_id in FILE_VERSIONS],
    )
    transactions_df = reopened_table.transactions.select("file_id", "revenue")
    assert_rows_equal(
        transactions_df, [(5, 5.0), (2, 2.0), (2, None), (7, 7.0), (10, 10.0)]
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_batched_load_is_idempotent(spark, tmp_path, delivery, batches):
    files_table = CurrentFilesTable(spark, str(tmp_path))
    assert files_table.summary().isEmpty()
    assert files_table.load(delivery(FILE_VERSIONS), batches) == len(FILE_VERSIONS)
    assert files_table.load(delivery(FILE_VERSIONS)) == 0
    assert_complete(spark, tmp_path)


@pytest.mark.parametrize(
    "deliveries",
    [[[10, 9, 8, 7, 6, 5], [4, 3, 2, 1]], [[1, 3, 4, 6], [2, 5, 7, 8], [8, 9, 10]]],
    ids=["newest first", "a whole batch is superseded"],
)
def test_result_is_independent_of_arrival_order(
    spark, tmp_path, delivery, deliveries, monkeypatch
):
    # Simulate batches too large to filter by an ID list or to broadcast.
    monkeypatch.setattr("tillroll.sources.selection.LISTED_IDS", 0)
    monkeypatch.setattr("tillroll.frames.BROADCAST_ROWS", 0)
    for file_ids in deliveries:
        CurrentFilesTable(spark, str(tmp_path)).load(delivery(file_ids))
    assert_complete(spark, tmp_path)


def test_failure_after_any_write_causes_no_data_loss(
    spark, tmp_path, delivery, monkeypatch
):
    files_table = CurrentFilesTable(spark, str(tmp_path))
    files_table.load(delivery([1, 2, 3, 4]))
    rows_before = collect_rows(files_table.transactions)
    for table_name in ("register", "obsolete", "transactions"):

        def write_then_fail(df, folder, name, fail_after=table_name):
            written = write_table(df, folder, name)
            if folder.endswith(fail_after):
                raise OSError("failure made up for this test")
            return written

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(current_files, "write_table", write_then_fail)
            files_table.load(delivery([5, 6, 7]))
        assert_rows_equal(files_table.transactions, rows_before)
    assert files_table.register.count() == 4
    assert files_table.load(delivery(FILE_VERSIONS)) == 6
    assert_complete(spark, tmp_path)


def test_data_files_are_never_rewritten(spark, tmp_path, delivery):
    def get_data_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("transactions/*/*.parquet")
        }

    files_table = CurrentFilesTable(spark, str(tmp_path))
    files_table.load(delivery([10]))
    unrelated_files = get_data_file_mtimes()
    (scan,) = force_large_input_mode(delivery([1, 2, 3, 4])).scans
    files_table.load(Uploads([replace(scan, bodies=scan.bodies.coalesce(1))]))
    mtimes_before = get_data_file_mtimes()
    files_table.load(delivery(FILE_VERSIONS))
    retired_files = [
        tmp_path / "transactions" / row.path for row in files_table.compact().collect()
    ]
    assert mtimes_before.items() <= get_data_file_mtimes().items()
    assert len(retired_files) == 1 and retired_files[0] not in unrelated_files
    assert_complete(spark, tmp_path)
    retired_files[0].unlink()
    assert files_table.transactions.count() == 5


@pytest.mark.parametrize("whole_csv_bytes", [1000, 0], ids=["whole", "blocks"])
def test_overwritten_input_file_replaces_its_rows(spark, tmp_path, whole_csv_bytes):
    files_table = CurrentFilesTable(spark, str(tmp_path / "table"))
    for files in (
        {"a.csv": "revenue\n1\n", "b.csv": "revenue\n2\n"},
        {"a.csv": "revenue\n3\n"},
    ):
        input_dir = write_files(tmp_path / "inbox", files)
        source = uploads_in_folder(spark, input_dir, whole_csv_bytes=whole_csv_bytes)
        assert files_table.load(source) == len(files)
    assert_rows_equal(files_table.transactions.select("revenue"), [(2.0,), (3.0,)])
