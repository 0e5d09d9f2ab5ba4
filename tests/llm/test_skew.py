"""Tests that joins on hot keys stay correct and balanced across tasks when broadcasts are disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text, table
from tillroll.llm.decontamination import find_overlaps
from tillroll.llm.mixing import plan_mix
from tillroll.llm.outliers import apply_quality_rules
from tillroll.llm.queries import source_weights
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.skew import join_skewed
from tillroll.llm.substrings import remove_repeats


@pytest.fixture
def forbid_broadcasts(monkeypatch, set_conf):
    def disable_broadcasts():
        monkeypatch.setattr("tillroll.frames.BROADCAST_ROWS", -1)
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        set_conf("spark.sql.adaptive.enabled", "false")

    return disable_broadcasts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, forbid_broadcasts, how):
    keys = [7] * 40 + [None] * 9 + list(range(12))
    left_df = table(spark, enumerate(keys), salt="int64", key="int64")
    right_df = table(
        spark, [(7, 1), (7, 2), (None, 3), (4, 4), (99, 5)], key="int64", value="int64"
    )
    expected_df = left_df.join(
        right_df, left_df["key"].eqNullSafe(right_df["key"]), how
    ).drop(right_df["key"])
    forbid_broadcasts()
    salted_df = join_skewed(left_df, right_df, ["key"], ["salt"], how)
    assert salted_df.columns == expected_df.columns
    assert_rows_equal(salted_df, expected_df.collect())
    assert join_skewed(left_df.limit(0), right_df, ["key"], ["salt"], how).isEmpty()


def test_hot_key_is_distributed_evenly_across_partitions(
    spark, forbid_broadcasts, set_conf
):
    forbid_broadcasts()
    set_conf("spark.sql.shuffle.partitions", "30")
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = join_skewed(skewed_df, spark.range(90_000).toDF("key"), ["key"], ["id"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 1.2 * 90_000 / 30


OPERATORS = {
    "quality rules": lambda docs: apply_quality_rules(docs, max_steps=1),
    "near duplicates": near_duplicate_groups,
    "repeats": remove_repeats,
    "mix": lambda docs: plan_mix(docs, source_weights(docs)).sample(docs),
    "overlaps": lambda docs: find_overlaps(
        docs,
        table(
            docs.sparkSession,
            [(0, generate_text(-1, 20))],
            item_id="int64",
            text="string",
        ),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_same_rows_without_broadcasts(spark, forbid_broadcasts, name):
    rows = [(n, generate_text(n + 2)) for n in range(60)] + edge_case_rows()
    rows += [(100 + n, generate_text(-1, 600) + " an" * (n % 3)) for n in range(30)]
    docs = documents(spark, rows).coalesce(2)
    expected = OPERATORS[name](docs).collect()
    assert expected
    forbid_broadcasts()
    assert_rows_equal(OPERATORS[name](docs), expected)
