"""Gradient-boosted trees for binary classification, fitted on a small sample and applied as one SQL expression."""

from dataclasses import dataclass

import numpy as np

from footfall.llm.ordinal import sigmoid


@dataclass(frozen=True)
class Split:
    """A tree node that routes to `low` if `feature` is at most `limit`, else to `high`. Float children are leaves."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit each tree as a damped Newton step on the logistic loss. Features must be small non-negative integers."""
        ensemble, margins = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(
                    features,
                    probs - labels,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(ensemble[-1], features)
        return cls(tuple(ensemble))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of `features`."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the log-odds from the array column `features_col`."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"IF({features_col}[{node.feature}] <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"

        return f"AGGREGATE(ARRAY({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_score = grad_sum**2 / (hess_sum + 1) + 0.1
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        low_grad = np.cumsum(np.bincount(values, gradients))
        low_hess = np.cumsum(np.bincount(values, hessians))
        scores = low_grad**2 / (low_hess + 1) + (grad_sum - low_grad) ** 2 / (
            hess_sum - low_hess + 1
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + 1))
    is_low = features[:, best_split[0]] <= best_split[1]
    low, high = (
        _grow_tree(
            features[mask],
            gradients[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, low, high)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    is_low = features[:, node.feature] <= node.limit
    return np.where(
        is_low, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
