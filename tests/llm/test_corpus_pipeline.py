from collections import Counter

import pytest

import corpus_pipeline
from footfall.llm.corpus import read_corpus_table
from footfall.runtime.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_exact_dedup import expected_duplicate_groups
from tests.llm.test_simhash import brute_force_clusters
from tests.support import read_rows, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(collect_sorted_rows(docs_df))
    non_toxic, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    retained_ids = {row[0] for row in non_toxic}
    confusion_matrix = Counter(
        (toxic, doc_id in retained_ids)
        for doc_id, _, toxic in read_rows(sample_dir, "labels")
    )
    assert (
        confusion_matrix[1, True] <= 0.1 * confusion_matrix[1, False]
        and confusion_matrix[0, False] <= 0.01 * confusion_matrix[0, True]
    )
    assert [row[0] for row in exact_deduped] == sorted(
        ids[-1] for ids in expected_duplicate_groups(non_toxic)
    )
    assert [row[0] for row in near_deduped] == sorted(
        {component_id for *_, component_id in brute_force_clusters(exact_deduped)}
    )
    assert len(non_toxic) > len(exact_deduped) > len(near_deduped)

    def count_words(rows: list[tuple]) -> int:
        return sum(len(row[1].split()) for row in rows)

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.03
    )
    assert Counter(piece[0] for piece in pieces if piece[1] == 0) == Counter(
        row[0] for row in mixed
    )
    assert sum(
        row.length for row in corpus_pipeline.run(spark, sample_dir).collect()
    ) == sum(p[2] for p in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    docs_df = materialize(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents()))
    )
    result_df = materialize(stage(spark, docs_df, sample_dir))
    assert result_df.count() > 30
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert materialize(stage(spark, docs_df.limit(0), sample_dir)).count() == 0
