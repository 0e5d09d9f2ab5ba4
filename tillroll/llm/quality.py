"""Quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is modelled as a Gaussian over ``statistics.FEATURE_COLUMNS``, with covariance shrinkage
as in Friedman (1989). Fitting is a single aggregation, and scoring is a projection with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillroll.llm.corpus import sample_labelled_texts
from tillroll.llm.gaussian import mean_and_covariance, moment_sums
from tillroll.llm.statistics import (
    FEATURE_COLUMNS,
    count,
    compute_document_statistics,
    counts_to_features,
)
from tillroll.llm.text import score_texts

QUALITY_THRESHOLD = 0.7

# Minimum feature standard deviation, so a constant feature cannot make the covariance singular.
_RESOLUTION = 0.02


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density, stored as its mean and the Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, omitting the constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return (
            -0.5 * np.square(whitened).sum(axis=0) - np.log(np.diag(self.factor)).sum()
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of high quality, and the two class densities if both could be fitted."""

    prior_log_odds: float
    bad: Gaussian | None = None
    good: Gaussian | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null text is scored as empty."""
        return score_texts(self.probabilities, text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts on an executor."""
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.good and self.bad:
            features = counts_to_features(count(texts))
            log_odds += self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    max_examples: int = 50_000,
) -> QualityModel:
    """Fit the classifier on the distinct texts of up to ``max_examples`` labels (1: good, 0: bad).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its
    own diagonal by ``shrinkage``. Null labels are ignored. If either class has no examples, the
    model predicts the smoothed fraction of good examples, which is 0.5 for an empty training set.
    """
    training_df = compute_document_statistics(
        sample_labelled_texts(docs, labels, label_col, max_examples), ["label"]
    )
    moments = dict(
        training_df.groupBy("label").agg(moment_sums(FEATURE_COLUMNS)).collect()
    )
    class_counts = [moments[label][0] if label in moments else 0 for label in (0, 1)]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not all(class_counts):
        return QualityModel(prior_log_odds)

    class_stats = [
        mean_and_covariance(moments[label], len(FEATURE_COLUMNS)) for label in (0, 1)
    ]
    pooled_cov = np.average(
        [covariance for _, covariance in class_stats], axis=0, weights=class_counts
    )

    def build_regularised_gaussian(
        mean: np.ndarray, covariance: np.ndarray
    ) -> Gaussian:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(blended_cov) + _RESOLUTION**2)
        return Gaussian(
            mean, np.linalg.cholesky((1 - shrinkage) * blended_cov + diagonal)
        )

    return QualityModel(
        prior_log_odds, *(build_regularised_gaussian(*stats) for stats in class_stats)
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns.

    The score depends only on the full text, so duplicate rows are kept or dropped together. Null
    text is scored as an empty string. Empty input returns an empty DataFrame.
    """
    return docs.where(model.score(docs["text"]) >= threshold)
