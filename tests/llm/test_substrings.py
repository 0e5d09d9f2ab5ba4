import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tillroll.llm.fm_index import FMIndex
from tillroll.llm.substrings import remove_repeats
from tillroll.storage import get_shared_folder


def reference_substring_removal(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for row in rows for ngram in get_ngrams(split_words(row[1]))
    )
    for doc_id, text, *_ in rows:
        words = split_words(text)
        repeat_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            i + offset for i in repeat_starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text


@settings(deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.text("1235", min_size=1, max_size=12), st.booleans()), min_size=1
    )
)
def test_matching_statistics_match_brute_force(passages):
    substring_counts = Counter(
        passage[start:end]
        for passage, is_duplicated in passages
        for _ in range(1 + is_duplicated)
        for start in range(len(passage))
        for end in range(start + 1, len(passage) + 1)
    )
    expected = [
        sum(
            substring_counts[passage[start:end]] > 1
            for end in range(start + 1, len(passage) + 1)
        )
        for passage, _ in passages
        for start in range(len(passage) + 1)
    ]
    text = np.array(
        [int(symbol) for passage, _ in passages for symbol in passage + "0"], np.int32
    )
    index = FMIndex(text, np.array([is_duplicated for _, is_duplicated in passages]))
    assert index.matching_statistics(text).tolist() == expected


def test_removes_repeats_within_and_across_documents(spark):
    rows = [
        (1, f"{generate_text(1)} start1 {generate_text(100, 35)} end1"),
        (2, f"{generate_text(100, 35)}\tend2 {generate_text(2)}"),
        (3, f"start3 {generate_text(101, 34)} end3"),
        (4, f"start4 {generate_text(101, 34)} end4"),
        (5, f"{generate_text(102, 60)} between {generate_text(102, 60)}"),
        (6, "echo " * 36),
        (7, "once " * 35),
        (8, "tick tock " * 300),
        (9, " ".join(split_words(generate_text(9005, 30_000))[-40:])),
        *edge_case_rows(),
    ]
    expected = list(reference_substring_removal(rows, 35))
    assert [row[2] for row in expected[:9]] == [35, 35, 0, 0, 120, 36, 0, 600, 40]
    assert_rows_equal(remove_repeats(documents(spark, rows)), expected)


def test_hot_anchors_and_many_shards_do_not_affect_results(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 50)))) for n in range(60)]
    actual_df = remove_repeats(documents(spark, rows), window=8, shard_passages=12)
    assert_rows_equal(actual_df, reference_substring_removal(rows, 8))


def shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_unique_texts_are_not_shuffled_and_staged_passages_are_cleaned_up(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr("tillroll.frames.BROADCAST_ROWS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    rows = [(n, generate_text(n % 195)) for n in range(200)]
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(scratch_dir.rglob("*.parquet"))

    actual_df = remove_repeats(documents(spark, rows))
    assert sorted(map(tuple, actual_df.collect())) == list(
        reference_substring_removal(rows, 35)
    )
    assert 10 <= shuffled_rows(actual_df._jdf.queryExecution().executedPlan()) < 40
    new_files = set(scratch_dir.rglob("*.parquet")) - existing_files
    assert new_files and not any(
        {"text", "seen"} & set(pq.read_schema(file).names) for file in new_files
    )


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.bloom.MAX_CELLS", 1)
    rows = [(n, generate_text(n % 150)) for n in range(200)]
    assert_rows_equal(
        remove_repeats(documents(spark, rows)), reference_substring_removal(rows, 35)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
