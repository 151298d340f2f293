"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

An example's score is the weighted sum of its features, and P(grade <= k) = sigmoid(threshold k - score).
All thresholds share the same weights.
"""

from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 150
_NEW_FEATURES_PER_SWEEP = 8


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return class probabilities, with one row per score and one column per entry in `grades`."""
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), axis=1, prepend=0, append=1
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_ordinal(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    grades: np.ndarray,
    feature_count: int,
    penalty: float,
) -> OrdinalModel:
    """Fit `grades` from positive COO `entries` (example, feature, value) by coordinate descent with Newton steps.

    Weights are non-negative, so benign text never offsets harmful text. The L1 `penalty` keeps most weights
    at 0, so benign text doesn't accumulate a high score either. With no examples, the only grade is 0.
    """
    examples, features, values = entries
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights = np.zeros(feature_count)
    if len(unique_grades) < 2:
        return OrdinalModel(
            weights,
            np.zeros(0),
            unique_grades if len(unique_grades) else np.zeros(1, int),
        )
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    bounds = np.concatenate(
        [[-np.inf], np.log(cumulative_probs / (1 - cumulative_probs)), [np.inf]]
    )
    scores = np.zeros(len(levels))
    entries_by_feature = np.split(
        np.argsort(features, kind="stable"), np.cumsum(np.bincount(features))
    )

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = (
            sigmoid(bounds[levels[rows] + offset] - scores[rows]) for offset in (0, 1)
        )
        return 1 - upper - lower, upper * (1 - upper) + lower * (1 - lower)

    for _ in range(_MAX_SWEEPS):
        gradients, hessians = compute_derivatives(slice(None))
        gradients = np.bincount(features, gradients[examples] * values, feature_count)
        hessians = np.bincount(features, hessians[examples] * values**2, feature_count)
        gains = np.where(
            weights == 0, np.minimum(gradients + penalty, 0) ** 2 / (hessians + 1), 0
        )
        new_features = np.argsort(-gains, kind="stable")[
            : min(_NEW_FEATURES_PER_SWEEP, np.count_nonzero(gains))
        ]
        for feature in (*np.flatnonzero(weights), *new_features):
            rows, feature_values = (
                examples[entries_by_feature[feature]],
                values[entries_by_feature[feature]],
            )
            gradients, hessians = compute_derivatives(rows)
            newton_step = -((gradients * feature_values).sum() + penalty) / (
                (hessians * feature_values**2).sum() + 1e-9
            )
            step = max(-weights[feature], np.clip(newton_step, -1, 1))
            weights[feature] += step
            scores[rows] += step * feature_values
        _update_thresholds(bounds, scores, levels)
    return OrdinalModel(weights, bounds[1:-1], unique_grades)


def _update_thresholds(
    bounds: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> None:
    """Apply one Newton step to each threshold in place, clipped to keep the thresholds ordered."""
    for index in range(1, len(bounds) - 1):
        cdf_below, cdf_above = (
            sigmoid(bounds[index] - scores[levels == level])
            for level in (index - 1, index)
        )
        gaps = np.diff(bounds[index - 1 : index + 2])
        gap_terms = np.exp(-gaps) / -np.expm1(-gaps)
        gradient = (cdf_below - 1 - gap_terms[0]).sum() + (
            cdf_above + gap_terms[1]
        ).sum()
        hessian = sum(
            (cdf * (1 - cdf) + term * (1 + term)).sum()
            for cdf, term in zip((cdf_below, cdf_above), gap_terms)
        )
        bounds[index] += np.clip(
            -gradient / (hessian + 1e-9), -min(1, gaps[0] / 2), min(1, gaps[1] / 2)
        )
