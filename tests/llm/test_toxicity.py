import random

import numpy as np
import pytest

from footfall.llm.corpus import read_corpus_table
from footfall.llm.ordinal import fit_ordinal
from footfall.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe

LABELS_SCHEMA = "doc_id long, grade int"

# Made-up insults.
INSULTS = ("gronker", "gronkish", "gronkface", "zwibbel", "zwibbeln")


def generate_toxic_text(seed: int, num_insults: int) -> str:
    return " ".join(
        [
            generate_text(seed, 30 + seed % 200),
            *random.Random(seed).choices(INSULTS, k=num_insults),
            generate_text(-seed, 9),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [(n, max(0, n % 8 - 5)) for n in range(600)]
    examples = [
        make_document(n, generate_toxic_text(n, (0, 1 + n % 3, 12)[grade]))
        for n, grade in grades
    ]
    docs_df = make_documents_df(spark, examples + make_edge_case_documents()[30:])
    labels_df = create_dataframe(
        spark,
        [
            *grades,
            *grades[:9],
            (None, 1),
            (1000, 0),
            (1001, None),
            (1007, 0),
            (9999, 2),
        ],
        LABELS_SCHEMA,
    )
    return ToxicityModel.fit(with_conflicting_columns(docs_df), labels_df)


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 3)) < 0.3
    grades = np.searchsorted(
        [1, 2.5, 4], features @ [3, 1.5, 0] + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        (*np.nonzero(features), np.ones(features.sum())), grades, 3, penalty=1
    )
    assert fitted.weights == pytest.approx([3, 1.5, 0], abs=0.12)
    assert fitted.thresholds == pytest.approx([1, 2.5, 4], abs=0.12)
    assert fitted.probabilities(np.array([-50.0, 2, 900])).sum(axis=1) == pytest.approx(
        1
    )


def test_severity_increases_with_insult_count_in_unseen_documents(spark, model):
    docs_df = make_documents_df(
        spark, [make_document(n, generate_toxic_text(7000 + n, n)) for n in (0, 2, 14)]
    )
    clean, mild, severe = model.score(docs_df).orderBy("doc_id").collect()
    assert [(row.grade, row.rejected) for row in (clean, mild, severe)] == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert 0 <= clean.severity < 0.1 < mild.severity < 1.5 < severe.severity <= 2


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    clean = make_edge_case_documents()
    toxic = [
        make_document(5000, generate_text(1, 200_000) + " “GRONKER”, gronkery!"),
        make_document(None, "zwibbel zwibbel"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, clean + toxic))
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted((row[:5] for row in filtered_df.collect()), key=repr) == sorted(
        clean, key=repr
    )
    assert (
        sorted(row.rejected for row in model.score(docs_df).collect())
        == [False] * len(clean) + [True] * 2
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        model.score(make_documents_df(spark, [])).count()
        == model.drop_toxic(make_documents_df(spark, [])).count()
        == 0
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None)], [(2, 1)]])
def test_all_documents_score_clean_with_fewer_than_two_training_classes(spark, labels):
    docs_df = make_documents_df(
        spark, [make_document(1, "one"), make_document(2, generate_toxic_text(2, 5))]
    )
    scores_df = ToxicityModel.fit(
        docs_df, create_dataframe(spark, labels, LABELS_SCHEMA), divide_into=3
    ).score(docs_df)
    assert {row[1:] for row in scores_df.collect()} == {(0.0, 0, 0.0, False)}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    labels_df = read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    fitted = ToxicityModel.fit(
        docs_df, labels_df.filter("doc_id % 4 != 0"), divide_into=3
    )
    held_out = (
        fitted.score(docs_df)
        .drop("grade")
        .join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert fitted.ordinal.grades.tolist() == [0, 1, 2, 3]
    assert np.mean([row.rejected for row in held_out if row.grade]) >= 0.75
    assert np.mean([row.rejected for row in held_out if not row.grade]) <= 0.02
