"""Tests for upload audits: header mapping, role checks, type inference and invalid records."""

import pytest

from tests.builders import uploads
from tests.compare import assert_rows_equal
from tillroll import Roles
from tillroll.plans.audit import audit_uploads
from tillroll.sources.audits import find_record_problems

FILES = {
    "problems.csv": (
        'Date,Quantity,"Revenue ($)"\n'
        '"line\nbreak", two ,NA\n'
        "\n"
        "junk,junk,junk,junk\n"
        "2025-02-30\n"
        "2025-01-01,1,1\n"
        'Date,Quantity,"Revenue ($)"\n'
    ),
    "types.csv": (
        "a,b,c,d,e,Created,lifetime,Updated By,f\n"
        "NA,TRUE, +7 ,9223372036854775808,true,junk,1.5,kim,1\n"
        ",false,-9223372036854775808,1,1,junk,2,sam\n"
        "x,x,x,x,x,x,x,x,x,over-long\n"
    ),
    "header_only.csv": "Product,Revenue,Region",
    "empty.csv": "",
    "notes.txt": "Revenue\n1\n",
}


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("audit"))
    return audit_uploads(uploads(spark, FILES), output_dir, not_dates=["updated_by"])


def test_header_mapping(audit):
    assert_rows_equal(
        audit.headers.where("file_id IN (1, 4, 5)").drop("file_source", "file_id"),
        [
            (1, "Date", "date", True),
            (2, "Quantity", "quantity", False),
            (3, "Revenue ($)", "revenue", False),
        ],
    )


def test_role_checks(audit):
    checks = {row.file_path: tuple(row)[3:] for row in audit.role_checks.collect()}
    assert "notes.txt" not in checks
    available_columns = "product,revenue,region"
    assert checks["header_only.csv"] == (
        True,
        "quantity,date",
        "channel",
        available_columns,
        None,
    )
    assert checks["empty.csv"][:4] == (
        False,
        "revenue,quantity,date,product",
        "region,channel",
        "",
    )
    assert (
        "Missing required columns: revenue. Available columns: a, b,"
        in checks["types.csv"][-1]
    )


def test_problems_include_raw_records(audit):
    assert_rows_equal(
        audit.problems.select("record_no", "problem", "raw_value", "record"),
        [
            (1, "bad_date", "line\nbreak", '"line\nbreak", two ,NA'),
            (1, "bad_quantity", " two ", '"line\nbreak", two ,NA'),
            (2, "too_many_fields", None, "junk,junk,junk,junk"),
            (3, "too_few_fields", None, "2025-02-30"),
            (3, "bad_date", "2025-02-30", "2025-02-30"),
            (5, "bad_date", "Date", 'Date,Quantity,"Revenue ($)"'),
            (5, "bad_quantity", "Quantity", 'Date,Quantity,"Revenue ($)"'),
            (5, "bad_revenue", "Revenue ($)", 'Date,Quantity,"Revenue ($)"'),
        ],
    )


def test_valid_dates_in_configured_format_are_not_flagged(spark):
    records_df = uploads(
        spark, {"a.csv": "date,revenue\n31.1.2025,1\n32.1.2025,1\n"}
    ).records()
    problems_df = find_record_problems(records_df, Roles(date_formats=["d.M.yyyy"]))
    assert_rows_equal(problems_df.select("raw_value"), [("32.1.2025",)])


def test_column_types(audit):
    assert_rows_equal(
        audit.column_types.where("file_id = 2").drop(
            "file_source", "file_id", "position"
        ),
        [
            ("a", "empty", 0, 2),
            ("b", "boolean", 2, 0),
            ("c", "bigint", 2, 0),
            ("d", "double", 2, 0),
            ("e", "string", 2, 0),
            ("created", "timestamp", 2, 0),
            ("lifetime", "double", 2, 0),
            ("updated_by", "string", 2, 0),
            ("f", "bigint", 1, 1),
        ],
    )


def test_type_drift(audit):
    assert_rows_equal(
        audit.type_drift.where("column_name = 'revenue'").drop("column_name"),
        [("string", 1, 2, 2, 1), ("empty", 1, 0, 0, 3)],
    )
