"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Each partition accumulates its part of the normal equations, so every labelled document
is used and only one small system is solved. Calibration needs out-of-sample scores; for
ridge regression, leave-one-out scores follow in closed form from the same matrix.
The model has no intercept, so out-of-distribution texts score towards 0 rather than the mean.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import doc_id
from footfall.llm.isotonic import Calibration
from footfall.llm.tasks import Batches, Columns, map_partitions, map_texts
from footfall.llm.text_statistics import STATISTICS, text_statistics
from footfall.runtime.scratch import materialize

# Ridge scores are binned in steps of 1/1000 from -1 to 2, which bounds the data collected for calibration.
_SCORE_DECIMALS, _SCORE_RANGE = 3, (-1, 2)

# Floor the scale so that near-constant statistics are not amplified into noise.
_MIN_SCALE = 0.02


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id and full-text statistics, materialized so fitting and scoring read texts only once.

    Null text is treated as empty. Duplicate rows and null doc_ids are kept. Other columns are ignored.
    """
    stats = map_texts(
        docs, text_statistics, ", ".join(f"{name} float" for name in STATISTICS)
    )
    return materialize(
        docs.select(doc_id(), stats.alias("measured")).select("doc_id", "measured.*")
    )


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """Random features whose inner products approximate exp(-|x - y|^2 / 2) for statistics divided by `scales`."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        return cls(
            np.random.default_rng(seed).standard_normal(
                (len(scales), feature_count // 2)
            )
            / scales[:, None]
        )

    def of(self, points: np.ndarray) -> np.ndarray:
        phases = points @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True, eq=False)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        feature_count: int = 256,
        bandwidth: float = 6.0,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit on all `document_statistics` rows that have `labels` (doc_id, label), where 1 is high quality and 0 low.

        `bandwidth` is the kernel width in standard deviations. Null doc_ids and other label values are
        ignored, and multiple labels for a doc_id are averaged. With no training examples, every score is 0.5.
        """
        mean_labels = (
            labels.filter("label IN (0, 1)")
            .groupBy(doc_id())
            .agg(F.avg("label").alias("label"))
        )
        examples = materialize(statistics.join(mean_labels, "doc_id"))
        stddevs = examples.agg(*[F.stddev_pop(name) for name in STATISTICS]).first()
        scales = bandwidth * np.array(
            [max(round(stddev or 0, 6), _MIN_SCALE) for stddev in stddevs]
        )
        features = FourierFeatures.draw(scales, feature_count, seed)

        gram, moments = _normal_equations(examples, features)
        inverse = _invert_matrix(gram + ridge * np.eye(len(gram)))
        weights = inverse @ moments

        def score_leave_one_out(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                design_matrix = features.of(_feature_matrix(batch))
                targets = batch["label"].to_numpy()
                leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
                loo_scores = targets + (design_matrix @ weights - targets) / (
                    1 - leverage
                )
                yield {
                    "score": np.clip(loo_scores, *_SCORE_RANGE).round(_SCORE_DECIMALS),
                    "label": targets,
                }

        scored = map_partitions(
            examples, score_leave_one_out, "score double, label double"
        )
        bins = scored.groupBy("score").agg(F.sum("label"), F.count("*")).toArrow()
        return cls(
            features,
            weights,
            Calibration.fit(*(column.to_numpy() for column in bins.columns)),
        )

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of high quality, which depends only on the text.

        Identical texts get the same score. Empty texts are scored like any other, and empty input returns no rows.
        """

        def score_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                ridge_scores = self.features.of(_feature_matrix(batch)) @ self.weights
                yield {
                    "doc_id": batch["doc_id"],
                    "score": self.calibration.probability(ridge_scores).round(6),
                }

        return map_partitions(statistics, score_batches, "doc_id long, score double")


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by appending y to Z. Each partition emits the upper triangle of the symmetric matrix."""
    size = 2 * features.frequencies.shape[1] + 1

    def accumulate_gram(batches: Batches) -> Iterator[Columns]:
        partial_gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [features.of(_feature_matrix(batch)), batch["label"].to_numpy()]
            )
            partial_gram += augmented.T @ augmented
        indices = np.flatnonzero(np.triu(partial_gram))
        yield {"cell": indices, "amount": partial_gram.ravel()[indices]}

    sums = (
        map_partitions(examples, accumulate_gram, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    gram = upper + np.triu(upper, 1).T
    return gram[:-1, :-1], gram[:-1, -1]


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    OpenBLAS's threaded solver can deadlock in a process that has forked, and PySpark forks to start the JVM.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for index in range(len(matrix)):
        pivot_row = augmented[index] / augmented[index, index]
        augmented -= np.outer(augmented[:, index], pivot_row)
        augmented[index] = pivot_row
    return augmented[:, len(matrix) :]


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS]).astype(
        np.float64
    )
