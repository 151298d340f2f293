from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_totals
from footfall.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    to_update_deltas,
)
from footfall.llm.tokenizing import tokenizer_file
from footfall.runtime.scratch import materialize
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    make_plain_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows


def expected_token_totals(
    rows: list[tuple], tokenizer_name: str = BYTE_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source, _ in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        totals[source, lang] += 1, len(tokens), len((text or "").encode())
    return sort_rows((*key, *sums.tolist()) for key, sums in totals.items())


def make_token_counts_df(
    spark, rows: list[tuple], tokenizer_name: str = BYTE_TOKENIZER
):
    return count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows, 2)),
        tokenizer_file(tokenizer_name),
    )


def collect_tokenizer_totals(
    totals_df, tokenizer_name: str = BYTE_TOKENIZER
) -> list[tuple]:
    return collect_sorted_rows(
        totals_df.filter(
            F.col("tokenizer_version").startswith(tokenizer_name[:-5])
        ).drop("tokenizer_version")
    )


def test_totals_match_full_recount_after_inserts_deletes_and_updates(spark):
    rows = make_edge_case_documents()
    rollup = TokenRollup(spark)
    rollup.commit("load", to_insert_deltas(make_token_counts_df(spark, rows)))
    assert collect_tokenizer_totals(rollup.totals()) == expected_token_totals(rows)

    deleted = [row for row in rows if row[3] == "s1"]
    before = [row for row in rows if row[3] is None]
    after = [make_document(row[0], "Now it has a text.", "s2", "fr") for row in before]
    deltas_df = to_delete_deltas(make_token_counts_df(spark, deleted)).union(
        to_update_deltas(
            make_token_counts_df(spark, before), make_token_counts_df(spark, after)
        )
    )
    rollup.commit("clean up", deltas_df)
    assert collect_tokenizer_totals(rollup.totals()) == expected_token_totals(
        [row for row in rows if row not in deleted + before] + after
    )


def test_totals_are_grouped_by_tokenizer_version(spark):
    rows = make_plain_documents(10)
    rollup = TokenRollup(spark)
    rollup.commit(
        "both",
        to_insert_deltas(
            make_token_counts_df(spark, rows).union(
                make_token_counts_df(spark, rows, WORD_TOKENIZER)
            )
        ),
    )
    for tokenizer_name in (BYTE_TOKENIZER, WORD_TOKENIZER):
        assert collect_tokenizer_totals(
            rollup.totals(), tokenizer_name
        ) == expected_token_totals(rows, tokenizer_name)


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    rows = make_plain_documents(10)
    root = str(tmp_path / "rollup")
    counts_df = materialize(make_token_counts_df(spark, rows))
    failing_col = F.raise_error("stopped midway").cast("long")
    with pytest.raises(Exception, match="stopped midway"):
        TokenRollup(spark, root).commit(
            "load", counts_df.withColumn("tokens", failing_col)
        )
    assert TokenRollup(spark, root).commit("load", to_insert_deltas(counts_df))
    assert TokenRollup(spark, root).commit(
        "nothing", to_insert_deltas(make_token_counts_df(spark, []))
    )
    assert not TokenRollup(spark, root).commit("load", to_insert_deltas(counts_df))
    with pytest.raises(ValueError, match="never inserted"):
        TokenRollup(spark, root).commit(
            "too much", to_delete_deltas(counts_df.union(counts_df))
        )
    assert collect_tokenizer_totals(
        TokenRollup(spark, root).totals()
    ) == expected_token_totals(rows)


def test_sample_corpus_totals_match_full_recount(spark, sample_dir):
    assert collect_tokenizer_totals(
        token_totals(spark, sample_dir)
    ) == expected_token_totals(read_rows(sample_dir, "documents"))
