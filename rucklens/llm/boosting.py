"""Gradient-boosted decision trees that are trained on a small sample and evaluated as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.1


class Split(NamedTuple):
    """A split node: rows with a feature value <= ``limit`` go to ``low``. Leaves are floats."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 30,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            grad_stats = np.column_stack([labels - probs, probs * (1 - probs)])
            trees.append(_grow_tree(features, grad_stats, depth, learning_rate))
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def as_sql(self, features: Sequence[str]) -> str:
        """Return a SQL expression for the log-odds, given one SQL expression per feature."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            condition = f"{features[tree.feature]} <= {tree.limit!r}D"
            return f"IF({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return " + ".join(map(tree_to_sql, self.trees))


def _grow_tree(
    features: np.ndarray, grad_stats: np.ndarray, depth: int, learning_rate: float
) -> Split | float:
    """Grow a tree greedily. ``grad_stats`` holds each row's negative gradient and Hessian."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + _L2_REGULARIZATION)

    total = grad_stats.sum(axis=0)
    best_gain = _MIN_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        low_sums = np.column_stack(
            [np.bincount(bins, stat) for stat in grad_stats.T]
        ).cumsum(axis=0)[:-1]
        gains = leaf_score(low_sums) + leaf_score(total - low_sums) - leaf_score(total)
        if gains.size and gains.max() > best_gain:
            idx = gains.argmax()
            best_gain = gains[idx]
            best_split = (feature, float(values[idx : idx + 2].mean()))
    if best_split is None:
        return float(learning_rate * total[0] / (total[1] + _L2_REGULARIZATION))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], grad_stats[mask], depth - 1, learning_rate)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
