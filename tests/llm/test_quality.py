import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus_table
from footfall.llm.isotonic import Calibration
from footfall.llm.quality import FourierFeatures, QualityModel, document_statistics
from footfall.llm.queries import quality_scores
from footfall.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_rows

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately low-quality text: all caps, pipe-separated or repetitive."""
    words = generate_text(seed, 20 + seed % 90).split()
    return ("!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 30))[
        seed % 3
    ]


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array(["Go go, go far!\nGo go", ""]))
    byte_counts = np.array([2, 11, 0, 4, 1, 1, 1])
    word_counts = np.array([6, 3, 4, 2, 4])
    expected = [*byte_counts / 20, np.log(1 + 6), np.log(1 + 13 / 6), *word_counts / 6]
    assert [actual[name][0] for name in STATISTICS] == pytest.approx(expected)
    assert not any(actual[name][1] for name in STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1).of(points)
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.einsum("ik,jk", features, features) == pytest.approx(kernel, abs=0.03)


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(
        np.array([4.0, 1, 2, 3, 3]),
        np.array([5, 0, 3, 0, 1]),
        np.array([5, 2, 4, 2, 2]),
    )
    assert calibration.probability(np.array([0, 1.5, 2, 3, 9])).tolist() == [
        0,
        0.25,
        0.5,
        0.5,
        1,
    ]
    assert [
        calibration.least_score_for(probability) for probability in (0, 0.75, 1.1)
    ] == [-np.inf, 3.5, np.inf]


def test_distributed_fit_matches_ridge_solution_and_scores_edge_cases(spark):
    train_docs = [
        make_document(
            n,
            (
                generate_low_quality_text(n)
                if n % 4 == 0
                else generate_text(n, 20 + n % 200)
            ),
        )
        for n in range(5000, 5300)
    ]
    labels = [(row[0], int(row[0] % 4 > 0)) for row in train_docs]
    rows = [
        *train_docs,
        *make_edge_case_documents(),
        make_document(9000, generate_low_quality_text(9001)),
        make_document(9001, "12 345 " * 40),
    ]
    stats_df = document_statistics(
        with_conflicting_columns(make_documents_df(spark, rows, 6))
    )
    model = QualityModel.fit(
        stats_df,
        create_dataframe(
            spark, [*labels, *labels[:5], (None, 0), (3, None), (4, 7)], LABELS_SCHEMA
        ),
    )

    train_stats_df = (
        stats_df.filter("doc_id BETWEEN 5000 AND 5299").orderBy("doc_id").drop("doc_id")
    )
    features = model.features.of(np.array(train_stats_df.collect()))
    residuals = np.array([label for _, label in labels]) - (
        features * model.weights
    ).sum(axis=1)
    assert (features.T * residuals).sum(axis=1) == pytest.approx(
        0.1 * model.weights, abs=1e-8
    )

    scores = model.score(stats_df).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert (
        max(dict(scores)[doc_id] for doc_id in (1000, 9000, 9001)) < 0.3
        and dict(scores)[20] > 0.7
    )


def test_untrained_model_scores_one_half_and_handles_empty_input(spark):
    empty_stats_df = document_statistics(make_documents_df(spark, []))
    model = QualityModel.fit(empty_stats_df, create_dataframe(spark, [], LABELS_SCHEMA))
    assert model.score(empty_stats_df).count() == 0
    assert model.score(
        document_statistics(make_documents_df(spark, [make_document(1, None)]))
    ).first() == (1, 0.5)


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    held_out_labels = {
        doc_id: quality
        for doc_id, quality, _ in read_rows(sample_dir, "labels")
        if scores[doc_id].held_out
    }
    assert (
        np.mean(
            [
                scores[doc_id].predicted == quality
                for doc_id, quality in held_out_labels.items()
            ]
        )
        >= 0.97
    )

    flipped_quality = F.when(
        F.col("doc_id").isin(*held_out_labels), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-5)
