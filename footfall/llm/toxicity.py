"""Score the toxicity severity of documents using ordinal regression on words and word stems.

Each feature is the square root of a term count. Features are not normalized by text length,
so toxic content is not diluted in long documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import doc_id, text_or_empty
from footfall.llm.ordinal import OrdinalModel, fit_ordinal
from footfall.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    sizes_to_offsets,
    slice_batches,
)
from footfall.llm.words import Words, mix64
from footfall.runtime.scratch import materialize

# Stems are fixed-length byte prefixes. They let the model generalize from a word to its inflections.
STEM_BYTES = (4, 5, 6, 7)

_FILTER_BITS = 18
_PREDICTION_SCHEMA = (
    "severity double, grade int, toxic_probability double, rejected boolean"
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Ordinal toxicity classifier. Grade 0 is clean, and higher grades are more severe.

    `terms` holds the sorted hashes of the terms that have weights.
    """

    terms: np.ndarray
    ordinal: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        divide_into: int | None = None,
        max_examples: int = 30_000,
        max_terms: int = 2048,
        penalty: float = 0.5,
    ) -> "ToxicityModel":
        """Train on a hash-based sample of at most `max_examples` documents that have `labels` (doc_id, grade).

        The `max_terms` terms most associated with toxic examples are the candidate features.
        For binary labels, `divide_into` bins the toxic examples into that many quantile grades by
        their scores from an initial fit, and the model is then refit.

        Null doc_ids and null or negative grades are ignored. Examples are deduplicated by doc_id, using the
        maximum grade and text. If no term separates toxic from clean examples, every document is predicted clean.
        """
        examples = materialize(_build_training_examples(docs, labels, max_examples))
        terms = _select_toxic_terms(examples, max_terms)

        def featurize(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                rows, cols, counts = _term_counts(batch["text"], terms)
                offsets = sizes_to_offsets(np.bincount(rows, minlength=batch.num_rows))
                doc_terms = pa.ListArray.from_arrays(offsets, cols)
                counts = pa.ListArray.from_arrays(offsets, counts)
                yield {
                    "doc_id": batch["doc_id"],
                    "grade": batch["grade"],
                    "terms": doc_terms,
                    "counts": counts,
                }

        features_df = map_partitions(
            examples,
            featurize,
            "doc_id long, grade int, terms array<int>, counts array<int>",
        )
        table = features_df.toArrow().sort_by("doc_id")
        grades = table["grade"].to_numpy()
        rows = pc.list_parent_indices(table["terms"]).to_numpy()
        cols, counts = (
            pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
        )
        features = rows, cols, np.sqrt(counts)

        model = fit_ordinal(features, grades, len(terms), penalty)
        if not model.weights.any():
            model = fit_ordinal(features, np.zeros_like(grades), len(terms), penalty)
        elif divide_into:
            scores = np.bincount(
                rows, model.weights[cols] * np.sqrt(counts), len(grades)
            )
            bin_edges = np.quantile(
                scores[grades > 0], np.arange(1, divide_into) / divide_into
            )
            model = fit_ordinal(
                features,
                (grades > 0) * (1 + np.searchsorted(bin_edges, scores)),
                len(terms),
                penalty,
            )
        has_weight = model.weights > 0
        return cls(terms[has_weight], replace(model, weights=model.weights[has_weight]))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's `doc_id`, expected `severity`, most likely `grade`, `toxic_probability` and `rejected`.

        A document is rejected if the probability of a grade above 0 is at least `threshold`.
        A null or empty text scores the same as any text without toxic terms. Long texts are not truncated.
        Duplicate rows and null doc_ids are scored normally. Ties go to the lowest grade.
        Other columns are ignored. Empty input returns no rows.
        """
        prediction = map_texts(
            docs, lambda texts: self._judge(texts, threshold), _PREDICTION_SCHEMA
        )
        return docs.select(doc_id(), prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that `score` rejects, keeping all columns. Requires no shuffle."""
        return docs.filter(
            ~map_texts(
                docs, lambda texts: self._judge(texts, threshold), _PREDICTION_SCHEMA
            )["rejected"]
        )

    def _judge(self, texts: pa.Array, threshold: float) -> Columns:
        rows, cols, counts = _term_counts(texts, self.terms)
        scores = np.bincount(
            rows, self.ordinal.weights[cols] * np.sqrt(counts), len(texts)
        )
        grades = self.ordinal.grades
        probabilities = self.ordinal.probabilities(scores)
        toxic_probability = probabilities[:, grades > 0].sum(axis=1)
        return {
            "severity": (probabilities * grades).sum(axis=1),
            "grade": grades[probabilities.argmax(axis=1)],
            "toxic_probability": toxic_probability,
            "rejected": toxic_probability >= threshold,
        }


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    max_grades = (
        labels.filter("grade >= 0")
        .groupBy(doc_id())
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled = (
        max_grades.join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select(doc_id(), text_or_empty()).join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def _select_toxic_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the top terms by log-likelihood ratio among those whose toxic rate exceeds the base rate."""
    (base_rate,) = examples.agg(F.avg((F.col("grade") > 0).cast("double"))).first()
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)

    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            is_toxic = batch["grade"].to_numpy() > 0
            for word_indices, hashes in _terms_by_kind(words):
                terms, term_indices = np.unique(
                    hashes.view(np.int64), return_inverse=True
                )
                rows, cols, _ = _count_pairs(words.owners[word_indices], term_indices)
                yield {
                    "term": terms,
                    "texts": np.bincount(cols),
                    "toxic": np.bincount(cols, is_toxic[rows]),
                }

    partial_counts = map_partitions(
        examples, count_doc_frequencies, "term long, texts long, toxic double"
    )
    counts = partial_counts.groupBy("term").sum("texts", "toxic")
    candidates = counts.toDF("term", "texts", "toxic").filter(
        f"toxic >= 2 AND toxic > texts * {base_rate}D"
    )
    clean_llr = (
        f"ZEROIFNULL((texts - toxic) * LN((1 - toxic / texts) / {1 - base_rate}D))"
    )
    llr = f"toxic * LN(toxic / texts / {base_rate}D) + {clean_llr}"
    return np.sort(
        candidates.orderBy(F.expr(llr).desc(), "term")
        .limit(limit)
        .toArrow()["term"]
        .to_numpy()
    )


def _terms_by_kind(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for whole words, then for each stem length, skipping shorter words."""
    yield np.arange(len(words.owners)), words.hashes()
    prefixes = words.heads()
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        yield word_indices, mix64(prefixes[word_indices] << (64 - 8 * stem_length))


def _term_counts(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse document-term matrix as (text index, index in `terms`, count) arrays.

    A small hash prefix filter rules out most words before the binary search.
    """
    words = Words.of(texts)
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[terms >> (64 - _FILTER_BITS)] = True
    matches = []
    for word_indices, hashes in _terms_by_kind(words):
        hashes = hashes.view(np.int64)
        candidates = np.flatnonzero(prefix_filter[hashes >> (64 - _FILTER_BITS)])
        cols = np.minimum(np.searchsorted(terms, hashes[candidates]), len(terms) - 1)
        matches.append(
            np.stack([words.owners[word_indices[candidates]], cols])[
                :, terms[cols] == hashes[candidates]
            ]
        )
    return _count_pairs(*np.hstack(matches))


def _count_pairs(
    rows: np.ndarray, cols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << 32 | cols, return_counts=True)
    return *np.divmod(pairs, 2**32), counts
