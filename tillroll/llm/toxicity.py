"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

This follows Wang and Manning (2012). Hashed n-grams use sublinear term frequency, log2(1 + n), so
a few insults weigh as much in a long text as in a short one, and no single text dominates the
model. Each count is scaled by the n-gram's log-count ratio between toxic and clean texts. Only
n-grams that are more common in toxic texts are used, so the model has no features for clean text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.corpus import sample_labelled_texts
from tillroll.llm.text import lengths_to_offsets, score_texts, slice_batches
from tillroll.storage import stage_as_parquet

TOXICITY_THRESHOLD = 0.5
NGRAM_LENGTHS = (4, 5, 6)

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Bytes of text per slice when counting n-grams. Unlike in scoring, every n-gram has to be sorted.
_COUNTED_BYTES = 1 << 16
# Log-scaled counts are summed as integer multiples of this, so the sums are order-independent.
_COUNT_UNIT = 1 / 16
# An odd multiplier, 2**32 over the golden ratio, which mixes a hash into its high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hash buckets, each weighted by its log-count ratio times its coefficient."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using the full text and no other column.

        Identical texts get the same score. Null and empty texts are scored from the bias alone.
        """
        return score_texts(self.probabilities, text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score an Arrow array of texts inside a task."""
        row_indices, feature_indices, counts = _feature_counts(texts, self.buckets)
        log_odds = self.bias + np.bincount(
            row_indices, counts * self.weights[feature_indices], len(texts)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 50_000,
    max_features: int = 20_000,
    min_chi2: float = 30.0,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the distinct texts for up to ``max_examples`` labels (1: toxic, 0: clean).

    Selects the ``max_features`` n-grams most associated with toxicity, among those with a
    chi-squared statistic of at least ``min_chi2``. ``l2_penalty`` is the regularization strength
    relative to the summed loss. Null labels are ignored. If a class is missing or no n-gram
    qualifies, every text scores the smoothed fraction of toxic examples, which is below the
    threshold if there are none.
    """
    examples = stage_as_parquet(
        sample_labelled_texts(docs, labels, label_col, max_examples)
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    bucket_ratios = []
    if n_clean and n_toxic:
        significant_ngrams = _compute_ngram_stats(examples).where(
            F.col("evidence") >= min_chi2
        )
        ranked_ngrams = significant_ngrams.where("ratio > 0").orderBy(
            F.desc("evidence"), "bucket"
        )
        bucket_ratios = sorted(
            ranked_ngrams.limit(max_features).select("bucket", "ratio").collect()
        )
    if not bucket_ratios:
        return ToxicityModel(
            np.empty(0, int), np.empty(0), math.log((n_toxic + 1) / (n_clean + 2))
        )

    buckets, log_ratios = (np.array(values) for values in zip(*bucket_ratios))
    estimator = LogisticRegression(
        regParam=l2_penalty / (n_clean + n_toxic),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(
        stage_as_parquet(_scaled_features(examples, buckets, log_ratios))
    )
    return ToxicityModel(
        buckets, log_ratios * model.coefficients.toArray(), model.intercept
    )


def _compute_ngram_stats(examples: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its log-count ``ratio`` and chi-squared score (``evidence``)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_class = np.zeros((2, _BUCKETS), np.int32)
        for batch in slice_batches(batches, _COUNTED_BYTES):
            row_indices, bucket_ids, counts = _ngram_counts(batch["text"])
            flat_indices = (
                batch["label"].to_numpy()[row_indices] * _BUCKETS + bucket_ids
            )
            np.add.at(
                counts_by_class.reshape(-1),
                flat_indices,
                np.rint(counts / _COUNT_UNIT).astype(np.int32),
            )
        nonzero = np.flatnonzero(counts_by_class.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": counts_by_class[0, nonzero],
                "toxic": counts_by_class[1, nonzero],
            }
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "bucket long, clean int, toxic int"
    )
    sums = [(F.sum(name) * _COUNT_UNIT).alias(name) for name in ("clean", "toxic")]
    # Each task has already aggregated its counts, so another partial aggregation before the shuffle
    # would only waste memory.
    totals = stage_as_parquet(
        partial_counts.repartition("bucket").groupBy("bucket").agg(*sums)
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    toxic_prior = (
        totals.agg((F.sum(toxic) + 1) / (F.sum(clean + toxic) + 2)).first()[0] or 0.5
    )
    # Two pseudocounts, split by the class prior, shrink a rare n-gram's log ratio towards zero.
    log_ratio = F.log((toxic / toxic_prior + 2) / (clean / (1 - toxic_prior) + 2))
    expected = (clean + toxic) * toxic_prior
    chi2 = (toxic - expected) ** 2 / (expected * (1 - toxic_prior))
    return totals.select("bucket", log_ratio.alias("ratio"), chi2.alias("evidence"))


def _scaled_features(
    examples: DataFrame, buckets: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, feature_indices, counts = _feature_counts(
                batch["text"], buckets
            )
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            # These fields match Spark's VectorUDT layout for a sparse vector.
            fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(buckets), np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, feature_indices.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, counts * log_ratios[feature_indices]
                ),
            }
            vectors = pa.record_batch(fields).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def _feature_counts(texts: pa.Array, buckets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``_ngram_counts`` for ``buckets`` only, mapping each bucket to its feature index."""
    bucket_mask = np.zeros(_BUCKETS, bool)
    bucket_mask[buckets] = True
    row_indices, bucket_ids, counts = _ngram_counts(texts, bucket_mask)
    return row_indices, np.searchsorted(buckets, bucket_ids), counts


def _ngram_counts(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return row indices, n-gram buckets and log-scaled counts, sorted by row and bucket.

    Texts are lowercased and padded, and non-alphanumeric ASCII characters are replaced with spaces,
    so that a word yields the same n-grams wherever it appears.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    translation_table = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    )
    normalized = "".join(padded).encode().translate(translation_table).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)

    packed_keys = []
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            bucket_ids = hashes >> (32 - _BUCKET_BITS)
            starts = (
                np.arange(len(bucket_ids))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask[bucket_ids])
            )
            starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
            packed_keys.append(
                row_indices[starts].astype(np.int64) << _BUCKET_BITS
                | bucket_ids[starts]
            )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return (
        unique_keys >> _BUCKET_BITS,
        unique_keys & (_BUCKETS - 1),
        np.log2(1 + counts),
    )
