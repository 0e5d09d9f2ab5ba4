"""Tests for applying corrections and voids to a ledger."""

import math

from tests.builders import parse_ts, table
from tests.compare import assert_rows_equal, collect_rows
from tillroll import restate_ledger
from tillroll.plans.restatement import apply_corrections

VALUES_SCHEMA = "date timestamp_ntz, product string, revenue double"
JANUARY = parse_ts("2025-01-31")
APRIL = parse_ts("2025-04-01")


def test_applies_latest_correction_per_transaction(spark, tmp_path):
    ledger_rows = [(n, JANUARY, "A", 10.0, f"note {n}") for n in (1, 1, 2, 3, 4)]
    ledger_rows.append((5, None, None, math.nan, None))
    correction_rows = [
        (2, 2, JANUARY, False, JANUARY, "early", 1.0),
        (1, 2, APRIL, True, None, None, None),
        (3, 3, APRIL, True, None, None, None),
        (4, 3, APRIL, False, APRIL, "B", 2.005),
        (5, 4, APRIL, False, None, None, None),
        (6, 99, APRIL, False, parse_ts("2030-01-01"), "unknown", 5.0),
    ]
    ledger_df = table(spark, f"txn_id long, {VALUES_SCHEMA}, note string", ledger_rows)
    schema = f"change_id long, txn_id long, changed_at timestamp_ntz, is_void boolean, {VALUES_SCHEMA}"
    corrections_df = table(spark, schema, correction_rows * 2)
    restated = restate_ledger(ledger_df, corrections_df, str(tmp_path))

    expected = [
        (1, JANUARY, "A", 10.0, "note 1"),
        (3, APRIL, "B", 2.005, "note 3"),
        (4, None, None, None, "note 4"),
        (5, None, None, None, None),
    ]
    assert_rows_equal(restated.ledger, expected)
    assert_rows_equal(apply_corrections(restated.ledger, corrections_df), expected)
    assert collect_rows(restated.unmatched.select("change_id")) == [(6,)]
    assert_rows_equal(
        restated.changes,
        [
            ("summary", "all", 4, 2, 40.0, 12.01),
            ("month", "2025-01", 4, 1, 40.0, 10.0),
            ("month", "2025-02", 0, 0, 0.0, 0.0),
            ("month", "2025-03", 0, 0, 0.0, 0.0),
            ("month", "2025-04", 0, 1, 0.0, 2.01),
            ("product", "A", 4, 1, 40.0, 10.0),
            ("product", "B", 0, 1, 0.0, 2.01),
        ],
    )
