"""Gradient-boosted trees trained on a bounded table of small counts and scored as Spark SQL."""

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows to ``low`` if the feature <= ``threshold``. Leaves are floats."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble whose ``slope`` and ``intercept`` map its margin to log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margin (the sum of all tree outputs) for each row."""
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability_sql(self, features_sql: str) -> str:
        """Return the probability of label 1 as a SQL expression over the array ``features_sql``."""
        margin = " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}d * ({margin}) + {self.intercept!r}d)))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Refit the slope and intercept on held-out rows using Platt scaling (Platt, 1999)."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        design = np.column_stack([self.margins(features), np.ones(len(features))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design @ coefs)
            hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
        return BoostedTrees(self.trees, *coefs.tolist())


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting. Features must be small non-negative integers."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = score(residual_sum, hessian_sum) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else []):
        low_sums = [
            np.cumsum(np.bincount(values, weights)) for weights in (residuals, hessians)
        ]
        scores = score(*low_sums) + score(
            residual_sum - low_sums[0], hessian_sum - low_sums[1]
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return round(
            float(_LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)), 4
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float, features_sql: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}d"
    low_sql = _tree_to_sql(tree.low, features_sql)
    high_sql = _tree_to_sql(tree.high, features_sql)
    return (
        f"IF({features_sql}[{tree.feature}] <= {tree.threshold}, {low_sql}, {high_sql})"
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
