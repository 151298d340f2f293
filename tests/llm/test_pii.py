"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from footfall.llm.boosting import BoostedTrees
from footfall.llm.pii import PiiModel
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.queries import personal_data
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "😀 Mail ann.b@example.org, or +44 20 7946 0958.": "😀 Mail [EMAIL], or [PHONE].",
    "﻿10.0.0.1﻿ paid with 4111 1111 1111 1111": "﻿[IP]﻿ paid with [CARD]",
    "+12025550123@example.org": "[EMAIL]",
    "You can reach jo.doe [at] example [dot] org today": "You can reach [EMAIL] today",
    "Write to josé.m@example.es": "Write to [EMAIL]",
    "Her number is (202) 555-0143 now": "Her number is [PHONE] now",
    "Call 555-0143 tonight": "Call [PHONE] tonight",
    "Seen at 192[.]0[.]2[.]44 and 2001:db8::8a2e:7334 twice": "Seen at [IP] and [IP] twice",
    "both +1 (202) 555-0143 4111111111111111 here": "both [PHONE] [CARD] here",
}

NON_PII_TEXTS = (
    "It rained from 2024-03-18 to 14.04.2024, at 10:30:15.",
    "See order 202-555-0143 and ISBN 978-3-16-148410-1.",
    "About 3 500 000 people paid 12345.67 in 1998-2004.",
    "Install left-pad@1 or look at example.com for 3 @ 4.50.",
    "Release 10.0.19045.3803 has id=2025550143 and 300.400.500.600 too.",
)


def expected_base_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.sub("[^0-9]", "", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def texts_to_df(spark, texts):
    return make_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_synthetic_examples(spark))


def test_base_spans_match_reference_patterns_on_fuzzed_text(spark, model):
    fragments = [
        *"@.+- ()_%a😀é\n07",
        "255",
        "256",
        "0001",
        "1.2.",
        "a@b.c",
        "4111111111111111",
        "+1 202 555",
        "0000",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 50))
        for seed in range(1500)
    ]
    for row in model.find(texts_to_df(spark, texts)).collect():
        assert sorted(span[:3] for span in row.spans if span.is_base) == sorted(
            expected_base_spans(texts[row.doc_id])
        )


def test_redacts_obfuscated_and_local_formats_without_false_positives(spark, model):
    redacted_df = model.redact(
        texts_to_df(spark, [*REDACTIONS, *NON_PII_TEXTS])
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(spark, 14_000).tail(2000)
    predicted_spans = {
        row.doc_id: row.spans
        for row in model.find(
            texts_to_df(spark, [row.text for row in held_out])
        ).collect()
    }
    assert (
        np.mean(
            [bool(predicted_spans[n]) for n, row in enumerate(held_out) if row.spans]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                bool(held_out[n].spans)
                for n, spans in predicted_spans.items()
                if any(not s.is_base for s in spans)
            ]
        )
        >= 0.95
    )


def test_scans_long_runs_and_many_spans_without_truncation(spark, model):
    texts = [
        "7" * 200_000,
        "1 " * 50_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "é a@b.cc" * 5000,
    ]
    results = model.find(texts_to_df(spark, texts)).orderBy("doc_id").collect()
    assert [sum(span.is_base for span in row.spans) for row in results] == [
        0,
        0,
        0,
        1,
        5000,
    ]
    assert results[4].spans[-1][:3] == ("email", 39_994, 40_000)


def test_edge_case_rows_and_empty_input_pass_through_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    assert [row.spans for row in model.find(docs_df).collect()] == [[]] * len(
        make_edge_case_documents()
    )
    assert sorted(model.redact(docs_df).collect(), key=repr) == sorted(
        docs_df.collect(), key=repr
    )
    assert model.find(make_documents_df(spark, [])).count() == 0


def test_untrained_model_finds_only_base_spans(spark):
    untrained_model = PiiModel.fit(generate_synthetic_examples(spark, 0))
    assert (
        untrained_model.redact(texts_to_df(spark, ["(202) 555-0143 a@b.cc"]))
        .first()
        .text
        == "(202) 555-0143 [EMAIL]"
    )


def test_boosted_trees_learn_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(6, size=(400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = BoostedTrees.fit(features, labels.astype(float), trees=8)
    features_df = create_dataframe(
        spark, list(enumerate(features.tolist())), "id long, f array<int>"
    ).orderBy("id")
    assert np.array_equal(trees.margins(features) > 0, labels)
    assert [
        row[0] for row in features_df.selectExpr(trees.sql("f")).collect()
    ] == pytest.approx(trees.margins(features))


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = personal_data(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    texts = {row[0]: row[1] for row in read_rows(sample_dir, "documents")}
    for row in result_df.collect():
        spans = expected_base_spans(texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
