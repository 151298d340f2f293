"""Isotonic calibration: the non-decreasing mapping from scores to probabilities that best fits the labels."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class Calibration:
    """A piecewise linear curve through (`scores`, `probabilities`), constant outside the fitted range."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
    ) -> "Calibration":
        """Fit with the pool adjacent violators algorithm, given the positive and total example counts per score.

        With no examples, every score maps to probability 0.5.
        """
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools: list[tuple] = []
        for score, pos_count, count in zip(
            unique_scores, np.bincount(inverse, positives), np.bincount(inverse, counts)
        ):
            min_score = score
            while pools and pools[-1][2] * count >= pos_count * pools[-1][3]:
                min_score, _, prev_pos_count, prev_count = pools.pop()
                pos_count, count = pos_count + prev_pos_count, count + prev_count
            pools.append((min_score, score, pos_count, count))
        points = {
            score: pos_count / count
            for *bounds, pos_count, count in pools
            for score in bounds
        } or {0.0: 0.5}
        return cls(np.array(list(points)), np.array(list(points.values())))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)

    def least_score_for(self, probability: float) -> float:
        """Return the lowest score at which the curve reaches `probability`: -inf if it always does, inf if never."""
        upper_index = int(np.searchsorted(self.probabilities, probability))
        if upper_index in (0, len(self.scores)):
            return np.inf if upper_index else -np.inf
        segment = slice(upper_index - 1, upper_index + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.scores[segment])
        )
