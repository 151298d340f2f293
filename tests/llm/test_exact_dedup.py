from collections import Counter, defaultdict

import pytest

from footfall.llm.exact_dedup import (
    MAX_LOCAL_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256_digest,
)
from footfall.llm.queries import exact_copies
from footfall.llm.sql import EXACT_DUPLICATES
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.statements import run_corpus_sql
from tests.support import assert_tables_equal, sort_rows, collect_sorted_rows


def expected_duplicate_groups(rows: list[tuple]) -> list[list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sort_rows(rows):
        groups[(text or "").encode().lower()].append(doc_id)
    return list(groups.values())


@pytest.mark.parametrize(
    "digest",
    [sha256_digest, lambda content: bytes([len(content) % 2])],
    ids=["sha", "colliding"],
)
def test_groups_by_full_content_despite_hash_collisions(spark, digest):
    rows = [
        *make_edge_case_documents(),
        *(
            make_document(n, ("Hot É", "hot É", "hot é")[n % 3])
            for n in range(5000, 5300)
        ),
    ]
    actual = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows, 9)),
        salts=3,
        digest=digest,
    ).collect()
    groups = expected_duplicate_groups(rows)
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, ids[-1], len(ids)) for ids in groups for doc_id in ids
    )
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        ids[-1] for ids in groups
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped = drop_exact_duplicates(docs_df)
    assert deduped.dtypes == docs_df.dtypes
    deduped = [row[:5] for row in deduped.collect()]
    assert set(deduped) <= set(rows)
    assert Counter(map(tuple, expected_duplicate_groups(deduped))) == Counter(
        (ids[-1],) for ids in expected_duplicate_groups(rows)
    )


def test_finds_duplicates_when_partition_exceeds_local_memory_limit(spark):
    num_distinct = MAX_LOCAL_BYTES // 100_000 + 20
    text_expr = f"CONCAT(id % {num_distinct}, REPEAT('x', 100000)) AS text"
    docs_df = spark.range(0, 2 * num_distinct, 1, 1).selectExpr(
        "id AS doc_id", text_expr
    )
    expected = [
        (n, num_distinct + n % num_distinct, 2) for n in range(2 * num_distinct)
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(docs_df).select("doc_id", "keep_id", "group_size")
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        exact_copies(spark, sample_dir), run_corpus_sql(EXACT_DUPLICATES, sample_dir)
    )
