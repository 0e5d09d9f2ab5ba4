"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows
from tillroll.llm.boosting import fit_trees
from tillroll.llm.pii import detect_pii, fit_span_model
from tillroll.llm.pii_examples import generate_annotated_examples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_annotated_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a@.. -+(😀_",
        "b@c.de",
        "1.",
        "25",
        "256",
        "007.",
        "4111 1111 1111 1111",
        "+49 30 12",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=30))) for n in range(400)
    ] + edge_case_rows()
    rows += [
        (500, "1.2.3.4.5.6.7.8 999.1.1.1 a@b.c_d@e.f"),
        (501, "x@y.zz 10.0.0.1 " * 3000),
    ]
    detections = (
        detect_pii(documents(spark, rows), model).select("doc_id", "spans").collect()
    )
    assert_rows_equal(
        [
            (doc_id, sorted(span[:3] for span in spans if span.certain))
            for doc_id, spans in detections
        ],
        [(row[0], sorted(reference_spans(row[1]))) for row in rows],
    )


def test_redacts_by_format_and_context(spark, model):
    non_pii_texts = [
        "Order 2025550143 shipped on 2024-03-15 at 12:30:45.",
        "We met at noon. ISBN 978-3-16-148410-1, 1 250 000 people, build 300.1.2.3",
        "a" * 200_000 + "@ " + "7" * 200_000,
        "",
    ]
    redactions = {text: text for text in non_pii_texts} | {
        "😀 ann@example.com, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "Please call 2025550143 or (202) 555-0143.": "Please call [PHONE] or [PHONE].",
        "Try +1 (202) 555-0143 now": "Try [PHONE] now",
        "Ask ann [at] example [dot] org today": "Ask [EMAIL] today",
        "from 2001:db8:85a3::7334 and 10[.]0[.]0[.]1": "from [IP] and [IP]",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        None: "",
    }
    result_df = detect_pii(documents(spark, enumerate(redactions)), model)
    assert_rows_equal(
        result_df.select("doc_id", "redacted"), enumerate(redactions.values())
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_annotated_examples(spark, 600, seed=1).collect()
    docs = documents(spark, enumerate(example.text for example in examples))
    detections = detect_pii(docs, model).select("doc_id", "spans").collect()
    predicted_spans = {
        (doc_id, *span[:3]) for doc_id, spans in detections for span in spans
    }
    true_spans = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted_spans & true_spans) > 0.95 * max(
        len(predicted_spans), len(true_spans)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_span_model(generate_annotated_examples(spark, 0))
    docs = documents(spark, [(1, "call 2025550143 or a@b.org")])
    assert (
        detect_pii(docs, untrained_model).first().redacted
        == "call 2025550143 or [EMAIL]"
    )
    assert detect_pii(documents(spark, []), untrained_model).collect() == []


def test_tree_sql_scores_match_numpy_scores(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 3) | (features[:, 1] > 1) & (features[:, 2] < 2)
    trees = fit_trees(features[:300], labels[:300], 5, 3).calibrated(
        features[300:], labels[300:]
    )
    assert ((trees.probabilities(features) > 0.5) == labels).all()
    score_exprs = [
        trees.probability_sql(f"array{tuple(row)}") for row in features[:5].tolist()
    ]
    assert list(spark.range(1).selectExpr(*score_exprs).first()) == pytest.approx(
        trees.probabilities(features[:5])
    )
