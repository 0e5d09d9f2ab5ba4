"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns match spans that are always redacted. Loose patterns generate additional, possibly
overlapping candidates, which boosted trees score on format and context features and which are then
filtered by a calibrated threshold per PII type. The trees are compiled to SQL, so detection runs
as a single projection in the JVM, without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.arrays import let, prefix_scan
from tillroll.llm.boosting import BoostedTrees, fit_trees
from tillroll.llm.pii_candidates import PII_TYPES, candidate_spans_sql

# Greater than any probability. Used for PII types that cannot be shown to meet the target precision.
_UNREACHABLE_THRESHOLD = 2.0

# The maximum end offset before each of the sorted ``spans``, followed by the overall maximum.
_RUNNING_MAX_END_SQL = prefix_scan("concat(array(0), spans.end)", "greatest({}, {})")
_SORTED_SPANS_SQL = """sort_array(transform(spans, span -> named_struct(
    'order', array(span.start, -span.end, -span.probability), 'span', span))).span"""
_OUTERMOST_SPANS_SQL = let(
    "reached",
    _RUNNING_MAX_END_SQL,
    "filter(spans, (span, at) -> span.certain OR span.end > reached[at])",
)
_REDACTED_TEXT_SQL = let(
    "reached",
    _RUNNING_MAX_END_SQL,
    """array_join(transform(spans, (span, at) -> IF(
        span.start < reached[at],
        '',
        substr(text, reached[at] + 1, span.start - reached[at]) || '[' || upper(span.kind) || ']'
    )), '') || substr(text, element_at(reached, -1) + 1)""",
)


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and the redaction probability threshold for each PII type."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated_df: DataFrame,
    target_precision: float = 0.98,
    n_trees: int = 30,
    depth: int = 4,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Fit a span classifier on ``text`` and its labelled ``spans``, an array of kind, start and end.

    At most ``max_candidates`` candidates are sampled by hash. Candidates from a quarter of the texts
    are held out to calibrate the trees and to select, per PII type, the lowest threshold of at least
    0.5 that meets ``target_precision``. For a type with no examples, only ``certain`` spans are
    detected.
    """
    candidates_df = annotated_df.where("text IS NOT NULL").selectExpr(
        "xxhash64(text) AS draw", "spans", f"inline({candidate_spans_sql('text')})"
    )
    label_sql = "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end)"
    sample = (
        candidates_df.where("NOT certain")
        .orderBy("draw", "start", "end", "kind")
        .limit(max_candidates)
        .selectExpr("features", f"coalesce({label_sql}, false)", "kind", "draw % 4 = 0")
        .collect()
    )
    if not sample:
        return SpanModel(
            BoostedTrees((0.0,)), dict.fromkeys(PII_TYPES, _UNREACHABLE_THRESHOLD)
        )

    features, labels, kinds, is_held_out = (np.array(values) for values in zip(*sample))
    trees = fit_trees(features[~is_held_out], labels[~is_held_out], n_trees, depth)
    trees = trees.calibrated(features[is_held_out], labels[is_held_out])
    scores = trees.probabilities(features)
    held_out_masks = {kind: is_held_out & (kinds == kind) for kind in PII_TYPES}
    return SpanModel(
        trees,
        {
            kind: _threshold_for_precision(scores[mask], labels[mask], target_precision)
            for kind, mask in held_out_masks.items()
        },
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` and the ``redacted`` text.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag and a
    ``probability``. Spans are sorted by start, longest first. Certain spans are always kept; other
    spans are dropped if an earlier span contains them. Redaction replaces each run of overlapping
    spans with a tag such as ``[EMAIL]``. Null text is treated as an empty string.

    Every row is processed without truncation, including rows with null or duplicate ids. Among spans
    with identical offsets, the most probable is kept. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    probability_sql = (
        f"IF(span.certain, 1d, {model.trees.probability_sql('span.features')})"
    )
    scored_sql = f"""transform(spans, span -> named_struct(
        'kind', span.kind, 'start', span.start, 'end', span.end, 'certain', span.certain,
        'probability', {probability_sql}))"""
    thresholds_sql = ", ".join(
        f"'{kind}', {threshold!r}d" for kind, threshold in model.thresholds.items()
    )
    accepted_sql = f"filter(spans, s -> s.certain OR s.probability >= map({thresholds_sql})[s.kind])"
    spans_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    for step_sql in (
        candidate_spans_sql("text"),
        scored_sql,
        accepted_sql,
        _SORTED_SPANS_SQL,
        _OUTERMOST_SPANS_SQL,
    ):
        spans_df = spans_df.selectExpr("doc_id", "text", f"{step_sql} AS spans")
    return spans_df.selectExpr("doc_id", "spans", f"{_REDACTED_TEXT_SQL} AS redacted")


def _threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in [0.5, *np.unique(scores[scores > 0.5].round(3)).tolist()]:
        accepted_labels = labels[scores >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= target_precision:
            return threshold
    return _UNREACHABLE_THRESHOLD
