"""Tests for parsing CSV text as whole files, in chunks and in blocks of lines."""

import random

import pytest

from tests import brute_force
from tests.builders import force_large_input_mode, uploads, write_files
from tests.compare import assert_rows_equal
from tillroll import Roles, Uploads, ingest, uploads_in_folder
from tillroll.sources import csv_text
from tillroll.sources.layout import RowKind


def read(source: Uploads) -> dict[str, list[tuple[int, list[str]]]]:
    """Return the numbered records for each file name, with the header as record 0."""
    records_by_file = {}
    for row in source.records().orderBy("record_no").collect():
        records = records_by_file.setdefault(row.file_path.split("/")[-1], [])
        if row.header is not None:
            records.append(
                (row.record_no, row.header if row.kind == RowKind.FILE else row.fields)
            )
    return records_by_file


def generate_fuzzed_files(count: int, max_tokens: int) -> dict[str, str]:
    """Generate synthetic files from random sequences of characters significant to CSV parsing."""
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "é", " ", "\\"]
    return {
        f"{n}.csv": "".join(rng.choices(tokens, k=rng.randrange(max_tokens))) + "z"
        for n in range(count)
    }


def configure_input_splits(set_conf, files: dict[str, str], block_bytes: int) -> None:
    """Set a minimum split count, since a tiny split size would also over-partition staged tables."""
    set_conf("spark.sql.files.openCostInBytes", 0)
    set_conf(
        "spark.sql.files.minPartitionNum", len("".join(files.values())) // block_bytes
    )


def test_dialect(spark):
    text = (
        '\N{BYTE ORDER MARK}\r\n"a\nb",c\r\n\n'
        '"x, y","say ""hi"""\n'
        ' back\\slash ,12" pan\n'
        ',\n""\n \n'
        'lone\rreturn,"kept\r\n\r\nbreaks"\r\n'
        '"closed"early,"never closed\n1,2\n'
    )
    assert read(uploads(spark, {"a.csv": text}))["a.csv"] == [
        (0, ["a\nb", "c"]),
        (1, ["x, y", 'say "hi"']),
        (2, [" back\\slash ", '12" pan']),
        (3, ["", ""]),
        (4, [""]),
        (5, [" "]),
        (6, ["lone\rreturn", "kept\r\n\r\nbreaks"]),
        (7, ["closedearly", "never closed\n1,2\n"]),
    ]


@pytest.mark.parametrize("cut_bytes", [2**30, 30, 0], ids=["whole", "mixed", "chunks"])
def test_fuzzed_input_matches_reference_parser(spark, monkeypatch, cut_bytes):
    monkeypatch.setattr(csv_text, "CUT_BYTES", cut_bytes)
    monkeypatch.setattr(csv_text, "STRAGGLER_BYTES", cut_bytes)
    files = (
        generate_fuzzed_files(300, 60)
        | generate_fuzzed_files(3, 40_000)
        | {"blank.csv": "\n\r\n"}
    )
    expected = {
        name: brute_force.parse_csv_records(text) for name, text in files.items()
    }
    assert max(map(len, expected.values())) > 2 * csv_text.RECORDS_PER_CHUNK
    assert read(uploads(spark, files)) == expected
    assert read(force_large_input_mode(uploads(spark, files))) == expected


def test_large_files_parse_across_arbitrary_block_boundaries(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    files = generate_fuzzed_files(12, 1200) | {
        "spans_blocks.csv": 'a,"b\nc"\n1,"'
        + "no quotes, many lines\n\n" * 40
        + '"\n2,x\n',
        "late_header.csv": "\N{BYTE ORDER MARK}" + "\r\n" * 200 + "a,b\r\n1,2\r\n",
        "blank.csv": "\n" * 300,
    }
    configure_input_splits(set_conf, files, 97)
    source = uploads_in_folder(spark, write_files(tmp_path, files), whole_csv_bytes=0)
    assert source.scans[0].bodies.isEmpty()
    assert source.long_csv[0].lines.rdd.getNumPartitions() > 50
    assert read(source) == {
        name: brute_force.parse_csv_records(text) for name, text in files.items()
    }


def test_runaway_quote_quarantines_only_the_affected_record(
    spark, tmp_path, set_conf, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.csv_lines.MAX_RECORD_BYTES", 300)
    valid_lines = "1234\n" * 50
    runaway_lines = '"x\n' + "1234\n" * 200
    files = {
        "open.csv": f"a\n{valid_lines}{runaway_lines}",
        "closed.csv": f'a\n{runaway_lines}"\n"y\nz"\n{valid_lines}',
    }
    configure_input_splits(set_conf, files, 100)
    source = uploads_in_folder(
        spark, write_files(tmp_path / "in", files), whole_csv_bytes=0
    )
    result = ingest(source, str(tmp_path), Roles(revenue="a"))
    assert_rows_equal(
        result.transactions.groupBy("a").count(), [(1234.0, 100), (None, 1)]
    )
    assert_rows_equal(
        result.quarantine.select("record_no", "problem", "record"),
        [(51, "runaway_quote", '"x'), (1, "runaway_quote", '"x')],
    )


def test_huge_fields_and_wide_records_do_not_overflow_the_stack(spark):
    note = 'a "quoted" word,\n' * 50_000
    text = 'note\n"' + note.replace('"', '""') + '"\n' + '"x",' * 50_000 + "\n"
    records = dict(read(uploads(spark, {"a.csv": text}))["a.csv"])
    assert records == {0: ["note"], 1: [note], 2: ["x"] * 50_000 + [""]}


@pytest.mark.parametrize("whole_csv_bytes", [1000, 0], ids=["whole", "blocks"])
def test_folder_scan_assigns_file_statuses(spark, tmp_path, whole_csv_bytes):
    cases = {
        "a b+c/relevé 100%.CSV": (b"revenue\n", "loaded"),
        "zero bytes.csv": (b"", "empty"),
        "mark_only.csv": ("\N{BYTE ORDER MARK}\n".encode(), "empty"),
        "latin1.csv": ("revenue\n1\ncafé\n".encode("latin-1"), "unreadable"),
        "zero.xlsx": (b"", "unreadable"),
        "_jan.csv": (b"revenue\n1\n", "hidden"),
        "a b+c/.feb 100%.csv": (b"revenue\n1\n", "hidden"),
        "old.csv.bak": (b"revenue\n", "unsupported"),
        "folder.csv/plain": (b"revenue\n", "unsupported"),
    }
    input_dir = write_files(
        tmp_path, {name: content for name, (content, _) in cases.items()}
    )
    source = uploads_in_folder(spark, input_dir, whole_csv_bytes=whole_csv_bytes)
    expected = [
        (f"file:{input_dir}/{name}", status) for name, (_, status) in cases.items()
    ]
    assert_rows_equal(source.files().select("file_path", "status"), expected)
    assert_rows_equal(source.records().select("file_path", "status"), expected)
