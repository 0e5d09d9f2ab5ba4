from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tillroll.llm import statistics
from tillroll.llm.gaussian import chi2_quantile
from tillroll.llm.outliers import (
    OUTLIER_FEATURES,
    apply_quality_rules,
    fit_robust_estimates,
)
from tillroll.llm.quality import Gaussian, fit_quality_model, filter_by_quality_score


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_low_quality_text(seed):
    """Generate synthetic text with one of three kinds of noise, selected by the seed."""
    words = split_words(generate_text(seed, 60 + seed % 200))
    return ["### ".join(words), " | ".join(words), "!! ".join(words).upper()][seed % 3]


text_fragments = st.sampled_from(
    ["a ", "a ", "b ", "é", "😀", "\n", "\r\n", " ", "#", "\x0b", "\x1c"]
)


@settings(deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.none() | st.lists(text_fragments, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_python_reference(texts):
    counts = statistics.count(pa.array(texts + texts, pa.string()))
    actual = list(
        zip(*(counts[name].tolist() for name in statistics.COUNT_COLUMNS[:5]))
    )
    assert actual == [reference_counts(text) for text in texts + texts]


def test_chi2_quantiles_match_tabulated_values():
    assert chi2_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi2_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-3)


def test_robust_estimates_tolerate_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    mixing_matrix = np.tril(np.full((6, 6), 0.5))
    points = np.vstack(
        [rng.normal(size=(2000, 6)) @ mixing_matrix.T, rng.normal(9, 1, (500, 6))]
    )
    rows = [("all", *point) for point in points.tolist()]
    features_df = table(
        spark, rows, peers="string", **dict.fromkeys(OUTLIER_FEATURES, "double")
    )
    (estimate,) = fit_robust_estimates(features_df).collect()
    assert np.abs(estimate.center).max() < 0.15
    whitened = np.reshape(estimate.whitening, (6, 6)) @ mixing_matrix
    assert np.abs(whitened - np.eye(6)).max() < 0.25


def test_detects_outliers_per_peer_group(spark):
    clean = [(n, generate_text(n, 60 + 3 * n), "en", "web") for n in range(80)]
    duplicates = [(100 + n, generate_text(0, 60), "en", "web") for n in range(150)]
    tabular = [
        (300 + n, generate_low_quality_text(3 * n + 1), "en", "tables")
        for n in range(60)
    ]
    outliers = [
        (400 + n, generate_low_quality_text(1000 + n), "en", "web") for n in range(9)
    ]
    rule_failures = [(500, "too short", "en", "web"), (501, "again " * 50, "en", "web")]
    rows = clean + duplicates + tabular + outliers + rule_failures + edge_case_rows()
    rows.append((600, generate_low_quality_text(0), "xx", "alone"))
    results = apply_quality_rules(documents(spark, rows)).collect()

    assert_rows_equal(
        [row[:6] for row in results],
        [(row[0], *reference_counts(row[1])) for row in rows],
    )
    assert {row.doc_id for row in results if row.base_failed} == {
        500,
        501,
        9001,
        9002,
        9003,
        9004,
    }
    outlier_ids = {
        row.doc_id for row in results if not row.kept and not row.base_failed
    }
    assert outlier_ids == {*range(400, 409), 9005}
    assert [row.distance for row in results if row.doc_id == 600] == [None]


def test_quality_rules_handle_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_log_density_matches_closed_form():
    covariance = np.array([[2.0, 0.6], [0.6, 1.0]])
    point = np.array([1.0, -2.0])
    expected = (
        -(point @ np.linalg.inv(covariance) @ point + np.log(np.linalg.det(covariance)))
        / 2
    )
    gaussian = Gaussian(np.zeros(2), np.linalg.cholesky(covariance))
    assert gaussian.log_density(point[None]) == pytest.approx([expected])


def test_classifier_generalizes_to_held_out_texts(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (None, 0),
        (121, None),
        (7777, 0),
        (1, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs, table(spark, labels, doc_id="int64", quality="int32")
    )

    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.columns == docs.columns
    held_out_df = filtered_df.where("doc_id BETWEEN 120 AND 239").select("doc_id")
    assert_rows_equal(held_out_df, [(n,) for n in range(120, 240) if n % 4])
    scores = dict(docs.select("doc_id", model.score(docs["text"])).collect())
    assert scores[9001] == scores[9002]
    assert all(0 <= score <= 1 for score in scores.values())


def test_single_duplicate_line_is_not_classified_as_spam(spark):
    def generate_spam(seed):
        return "\n".join(
            [" ".join(split_words(generate_text(seed, 12)))] * (8 + seed % 20)
        )

    def generate_with_duplicate_line(seed):
        duplicate_line = " ".join(split_words(generate_text(seed, 12)))
        return "\n".join([duplicate_line, generate_text(seed + 1, 30), duplicate_line])

    rows = [
        (n, generate_spam(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(200)
    ]
    labels_df = table(
        spark,
        [(n, int(n % 4 > 0)) for n in range(200)],
        doc_id="int64",
        quality="int32",
    )
    model = fit_quality_model(documents(spark, rows), labels_df)

    held_out_rows = [
        (n, generate_spam(n) if n % 2 else generate_with_duplicate_line(n))
        for n in range(300, 340)
    ]
    filtered_df = filter_by_quality_score(documents(spark, held_out_rows), model)
    assert_rows_equal(filtered_df.select("doc_id"), [(n,) for n in range(300, 340, 2)])


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    docs = documents(spark, [(n, generate_text(n)) for n, _ in marks])
    model = fit_quality_model(
        docs, table(spark, marks, doc_id="int64", quality="int32")
    )
    assert model.probabilities(pa.array(["any", None])) == pytest.approx([expected] * 2)
    assert filter_by_quality_score(docs, model).count() == len(marks)
