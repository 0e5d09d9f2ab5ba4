"""Tests for row numbering in groups that are too large for a single Spark task."""

import random

import pytest

from tests.builders import table
from tests.compare import assert_rows_equal
from tillroll.operators.ranking import revenue_sort_order, with_row_number


@pytest.mark.parametrize("by", [[], ["shop"]])
@pytest.mark.parametrize("group_rows", [None, 3000], ids=["ranges", "window"])
def test_row_numbers_match_sort_order(spark, set_conf, by, group_rows):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(4)
    # Skew the data so that one shop spans several range partitions and most totals tie.
    rows = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(50)]),
            f"k{n}",
            rng.choice([9.99, 9.99, n / 4]),
        )
        for n in range(3000)
    ]
    expected, counts = [], {}
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        group_key = row[0] if by else None
        counts[group_key] = counts.get(group_key, 0) + 1
        expected.append((*row, counts[group_key]))
    df = table(spark, "shop long, label string, total_revenue double", rows)
    assert_rows_equal(
        with_row_number(df, revenue_sort_order("label"), by, group_rows), expected
    )
