"""Quality rules that reject documents whose statistics are outliers within their peer group.

A peer group shares a language and a source. Its location and scatter are minimum covariance
determinant (MCD) estimates, fitted over all documents with concentration steps (Rousseeuw and Van
Driessen, 1999). Each step is one aggregation: rows are binned by distance under the current
estimate, and the moments of the nearest bins give the next estimate. A task only ever holds a
group's bin aggregates in memory, never its rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import null_safe_join
from tillroll.llm.gaussian import (
    chi2_cdf,
    chi2_quantile,
    mean_and_covariance,
    moment_sums,
)
from tillroll.llm.skew import join_skewed
from tillroll.llm.statistics import COUNT_COLUMNS, compute_document_statistics
from tillroll.storage import stage_as_parquet

OUTLIER_FEATURES = (
    "length",
    "word_length",
    "symbols",
    "capitals",
    "repetition",
    "diversity",
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Smallest meaningful difference, added to every feature as a standard deviation. Most clean texts
# are identical in some features (e.g. no symbols), which would make the covariance singular.
RESOLUTION = 0.05

_N_FEATURES = len(OUTLIER_FEATURES)
_BINS_PER_LOG = 32
# Stop once no determinant shrinks by 5% in a step, which is under 0.5% of a standard deviation.
_CONVERGENCE_TOLERANCE = 0.05
_ESTIMATE_SCHEMA = (
    "peers string, start string, center array<double>, whitening array<double>, "
    "log_det double, gain double"
)
# Approximate size of an estimate row, measured in narrow rows.
_ESTIMATE_ROW_WEIGHT = 8


def apply_quality_rules(
    docs: DataFrame,
    support: float = 0.75,
    confidence: float = 0.9999,
    min_peers: int = 50,
    max_steps: int = 20,
) -> DataFrame:
    """Return each ``doc_id`` with its counts, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or if more than ``MAX_REPEAT_PERCENT`` of its words are in repeated windows. Other texts
    are kept unless their Mahalanobis distance exceeds the ``confidence`` quantile for a Gaussian.

    Estimates are fitted on the ``support`` fraction of the distinct feature vectors that pass the
    base rules, so duplicates count once. Sources with fewer than ``min_peers`` such vectors are
    pooled by language, and pools that are still too small are merged across languages. If that
    group is also too small, the distance is null and only the base rules apply.

    A null language or source is treated as a distinct value. Every row is evaluated on its full
    text, even if its id is null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"The support must be at least 0.5 and below 1: {support}")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    doc_stats = stage_as_parquet(
        compute_document_statistics(docs, ["doc_id", "lang", "source"]).withColumn(
            "base_failed", base_failed
        )
    )
    vectors = stage_as_parquet(
        doc_stats.select("lang", "source", "base_failed", *OUTLIER_FEATURES).distinct()
    )
    peer_groups = stage_as_parquet(_assign_peer_groups(vectors, min_peers))
    valid_vectors = join_skewed(
        vectors.where(~F.col("base_failed")),
        peer_groups,
        ["lang", "source"],
        OUTLIER_FEATURES,
    )
    estimates = fit_robust_estimates(
        valid_vectors.select("peers", *OUTLIER_FEATURES), support, min_peers, max_steps
    )

    salt_cols = ["doc_id", *OUTLIER_FEATURES]
    with_peers = join_skewed(doc_stats, peer_groups, ["lang", "source"], salt_cols)
    with_estimates = join_skewed(
        with_peers, estimates, ["peers"], salt_cols, "left", _ESTIMATE_ROW_WEIGHT
    )
    is_outlier = F.coalesce(
        _squared_mahalanobis_distance() > chi2_quantile(confidence, _N_FEATURES),
        F.lit(False),
    )
    return with_estimates.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
        F.sqrt(_squared_mahalanobis_distance()).alias("distance"),
    )


def fit_robust_estimates(
    vectors: DataFrame, support: float = 0.75, min_peers: int = 50, max_steps: int = 20
) -> DataFrame:
    """Fit the ``center`` and ``whitening`` matrix of ``OUTLIER_FEATURES`` per ``peers`` group.

    The whitening matrix is the inverse Cholesky factor of the covariance, in row-major order.
    Concentration steps run to convergence from two initial estimates, the mean and the median, and
    the result with the smaller determinant is selected.
    """
    consistency_factor = support / chi2_cdf(
        chi2_quantile(support, _N_FEATURES), _N_FEATURES + 2
    )

    def run_concentration_step(bins: pa.Table) -> pa.Table:
        return _update_estimate(bins, support, consistency_factor)

    estimates = stage_as_parquet(_initial_estimates(vectors, min_peers))
    distance_bin = F.floor(
        _BINS_PER_LOG * F.log1p(_squared_mahalanobis_distance())
    ).alias("bin")
    for _ in range(max_steps):
        bins = (
            join_skewed(
                vectors,
                estimates,
                ["peers"],
                OUTLIER_FEATURES,
                row_weight=_ESTIMATE_ROW_WEIGHT,
            )
            .groupBy("peers", "start", "log_det", distance_bin)
            .agg(moment_sums(OUTLIER_FEATURES).alias("moments"))
        )
        estimates = stage_as_parquet(
            bins.groupBy("peers", "start").applyInArrow(
                run_concentration_step, _ESTIMATE_SCHEMA
            )
        )
        if not estimates.where(F.col("gain") > _CONVERGENCE_TOLERANCE).count():
            break
    rank = F.row_number().over(Window.partitionBy("peers").orderBy("log_det", "start"))
    best_estimates = estimates.withColumn("rank", rank).where("rank = 1")
    return stage_as_parquet(
        best_estimates.select("peers", "center", "whitening", "log_det")
    )


def _assign_peer_groups(vectors: DataFrame, min_peers: int) -> DataFrame:
    source_sizes = vectors.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("size")
    )
    is_small = F.col("size") < min_peers
    pool_sizes = source_sizes.groupBy("lang").agg(
        F.sum(F.when(is_small, F.col("size"))).alias("pool_size")
    )
    group_key = (
        F.when(~is_small, F.array("lang", "source"))
        .when(F.col("pool_size") >= min_peers, F.array("lang"))
        .otherwise(F.array())
    )
    return null_safe_join(source_sizes, pool_sizes, ["lang"]).select(
        "lang", "source", F.to_json(group_key).alias("peers")
    )


def _initial_estimates(vectors: DataFrame, min_peers: int) -> DataFrame:
    def estimate_sql(name: str, center_template: str, scale_template: str) -> str:
        """Build the SQL for a diagonal-covariance estimate from per-feature templates."""
        centers = ", ".join(
            center_template.format(feature) for feature in OUTLIER_FEATURES
        )
        whitening = ", ".join(
            (
                f"1 / ({scale_template.format(row)} + {RESOLUTION})"
                if row == column
                else "0d"
            )
            for row in OUTLIER_FEATURES
            for column in OUTLIER_FEATURES
        )
        return f"struct('{name}' start, array({centers}) center, array({whitening}) whitening)"

    # Rounding bounds the number of distinct values the exact percentile must hold in memory.
    quartiles = "percentile(round({0}, 2), array(0.25, 0.5, 0.75))"
    mean_estimate = estimate_sql("mean", "avg({0})", "stddev_pop({0})")
    median_estimate = estimate_sql(
        "median", f"{quartiles}[1]", f"{quartiles}[2] - {quartiles}[0]"
    )
    estimates = vectors.groupBy("peers").agg(
        F.count("*").alias("size"),
        F.expr(f"array({mean_estimate}, {median_estimate})").alias("starts"),
    )
    return estimates.where(F.col("size") >= min_peers).select(
        "peers", F.inline("starts"), F.lit(float("inf")).alias("log_det")
    )


def _squared_mahalanobis_distance() -> Column:
    def whitened_sql(row: int) -> str:
        return " + ".join(
            f"whitening[{row * _N_FEATURES + index}] * ({feature} - center[{index}])"
            for index, feature in enumerate(OUTLIER_FEATURES[: row + 1])
        )

    return F.expr(
        " + ".join(f"pow({whitened_sql(row)}, 2)" for row in range(_N_FEATURES))
    )


def _update_estimate(
    bins: pa.Table, support: float, consistency_factor: float
) -> pa.Table:
    """Refit on the nearest rows. The boundary bin gets a fractional weight to avoid tie-breaking."""
    bins = bins.sort_by("bin")
    moments = (
        bins["moments"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
    )
    counts = moments[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    center, covariance = mean_and_covariance(weights @ moments, _N_FEATURES)
    cholesky = np.linalg.cholesky(
        consistency_factor * covariance + RESOLUTION**2 * np.eye(_N_FEATURES)
    )
    log_det = 2 * np.log(np.diag(cholesky)).sum()
    return pa.table(
        {
            "peers": bins["peers"][:1],
            "start": bins["start"][:1],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky).ravel()],
            "log_det": [log_det],
            "gain": [bins["log_det"][0].as_py() - log_det],
        }
    )
