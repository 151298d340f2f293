import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import mix_sources, plan_mix
from footfall.llm.prefix_sums import with_prefix_sums
from footfall.llm.queries import MIX_PARAMS, source_mix
from footfall.llm.sql import MIX_TARGETS
from footfall.runtime.sizing import SLICE_ROWS_KEY
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    make_plain_documents,
    with_conflicting_columns,
)
from tests.llm.statements import run_corpus_sql
from tests.support import assert_tables_equal, collect_sorted_rows


def assert_near_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        sampling_rate = rows[0].target / (rows[0].source_size or 1)
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def get_mix_targets(spark, source_sizes: dict, **overrides) -> dict:
    docs_df = make_documents_df(
        spark,
        [
            make_document(n, "w " * size, source)
            for n, (source, size) in enumerate(source_sizes.items())
        ],
    )
    return {
        row.source: row.target
        for row in plan_mix(docs_df, **MIX_PARAMS | overrides).collect()
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Split 1,500 words 5:2:1:5. Source B is capped first at 20, then the null source at 580, then source a at 400.
    expected = {"B": 20, "a": 400, "é": 500, None: 580}
    assert get_mix_targets(
        spark, {"a": 200, None: 290, "é": 500, "B": 10}
    ) == pytest.approx(expected)


def test_named_weights_exclude_unlisted_sources_and_respect_caps(spark):
    targets = get_mix_targets(
        spark, {"a": 10, "b": 100, None: 20}, weights={"a": 1, None: 3}
    )
    assert targets == pytest.approx({"a": 20, "b": 0, None: 40})


def test_plan_depends_on_seed_but_not_partitioning(spark, splitting_spark):
    rows = [
        *make_plain_documents(200),
        *(make_document(n, "same size", "hot") for n in range(1000, 9000)),
    ]
    plan = plan_mix(make_documents_df(spark, rows, 1), **MIX_PARAMS).collect()
    assert_near_targets(plan)
    assert sorted(
        plan_mix(
            make_documents_df(splitting_spark, rows[::-1], 7), **MIX_PARAMS
        ).collect()
    ) == sorted(plan)
    assert sorted(
        plan_mix(make_documents_df(spark, rows), **MIX_PARAMS, seed=1).collect()
    ) != sorted(plan)


def test_plan_covers_edge_case_rows_and_mix_matches_planned_copies(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    plan = plan_mix(docs_df, **MIX_PARAMS).collect()
    mixed_df = mix_sources(docs_df, **MIX_PARAMS)
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in rows
    ]
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(expected_sizes)
    assert_near_targets(plan)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


@pytest.mark.parametrize("rows", [[], [make_document(1, None), make_document(2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(make_documents_df(spark, rows), **MIX_PARAMS).count() == 0


def test_prefix_sums_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).withColumn("key", F.when(F.col("id") < 10, "small"))
    result_df = with_prefix_sums(df, ["key"], ["id"], before=F.col("id"))
    assert collect_sorted_rows(result_df.select("id", "before")) == [
        (n, sum(range(10 * (n >= 10), n))) for n in range(300)
    ]


def test_sample_corpus_targets_match_reference_sql(spark, sample_dir):
    plan_df = source_mix(spark, sample_dir)
    assert_tables_equal(
        plan_df.select("doc_id", "size", "source_size", "target"),
        run_corpus_sql(MIX_TARGETS, sample_dir),
    )
    assert_near_targets(plan_df.collect())


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "70")
    docs_df = make_documents_df(
        session,
        [make_document(None, "same words")] * 1500 + [make_document(1, "other words")],
    )
    mixed = (
        mix_sources(docs_df, (1,), volume=2, max_copies=2)
        .selectExpr("doc_id", "SPARK_PARTITION_ID()")
        .collect()
    )
    assert Counter(doc_id for doc_id, _ in mixed) == {None: 3000, 1: 2}
    assert max(Counter(partition_id for _, partition_id in mixed).values()) < 1500
