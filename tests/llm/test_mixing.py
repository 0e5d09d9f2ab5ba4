from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, table
from tillroll.llm.mixing import plan_mix


def build_weights_df(spark, weights):
    return table(spark, weights, source="string", weight="double")


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Splitting the 10,000-word budget evenly (2,500 each) exceeds only the cap of "tiny".
    # Redistributing its excess raises the share to 3,233, which exceeds the cap of "small".
    # The remaining two sources then get (10,000 - 300 - 3,000) / 2 each.
    documents_per_source = {
        "tiny": 10,
        "small": 100,
        None: 190,
        "large": 600,
        "unwanted": 100,
    }
    sources = list(Counter(documents_per_source).elements())
    docs = documents(
        spark, [(n, "word " * 10, "en", source) for n, source in enumerate(sources)]
    )
    weights = [
        ("tiny", 2),
        ("small", 2),
        (None, 2),
        ("large", 1),
        ("large", 1),
        ("absent", 5),
    ]
    mix = plan_mix(docs, build_weights_df(spark, weights + [("unwanted", None)]))

    quotas = mix.quotas(docs).collect()
    expected = {"tiny": 300, "small": 3000, None: 3350, "large": 3350, "unwanted": 0}
    assert {sources[row.doc_id]: row.target for row in quotas} == pytest.approx(
        expected
    )
    copies = {(sources[row.doc_id], row.copies) for row in quotas}
    assert copies == {
        *[("tiny", 3), ("small", 3), ("unwanted", 0)],
        *[(None, 1), (None, 2), ("large", 0), ("large", 1)],
    }
    sample = mix.sample(docs).collect()
    assert Counter(row.source for row in sample for _ in range(10)) == Counter(expected)
    assert Counter(row.doc_id for row in sample) == Counter(
        {r.doc_id: r.copies for r in quotas}
    )

    repartitioned_df = docs.repartition(3)
    assert_rows_equal(
        plan_mix(repartitioned_df, build_weights_df(spark, weights)).quotas(
            repartitioned_df
        ),
        quotas,
    )


def test_budget_above_all_caps_repeats_edge_case_rows_max_epochs_times(spark):
    docs = documents(spark, edge_case_rows() + [(1, "some words", "en", None)])
    weights = build_weights_df(spark, [("web", 1), (None, 3)])
    sample = plan_mix(docs, weights, budget_share=5, max_epochs=2).sample(docs)
    assert sample.columns == docs.columns
    assert_rows_equal(sample, docs.collect() * 2)
