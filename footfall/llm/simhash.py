"""SimHash near-duplicate detection: find documents whose 64-bit fingerprints are within a small Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm.corpus import doc_id, filter_by_decisions, row_hash, text_or_empty
from footfall.llm.popcount_grid import find_hamming_edges
from footfall.llm.skew import join_salted
from footfall.llm.tasks import Batches, Columns, map_partitions, slice_batches
from footfall.operators.components import connected_components
from footfall.runtime.scratch import materialize

SHINGLE_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id`, `row_hash` and `fingerprint`, a 64-bit SimHash stored as a long.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. Text shorter than one
    shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = _majority_bits(
                [_shingle_hashes(text, shingle_words) for text in texts]
            )
            yield {
                "doc_id": batch["doc_id"],
                "row_hash": batch["row_hash"],
                "fingerprint": fingerprints,
            }

    texts = docs.select(doc_id(), text_or_empty(), row_hash())
    return map_partitions(
        texts, fingerprint_batches, "doc_id long, row_hash long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns each row's `doc_id`, `fingerprint`, `component_id` (the smallest doc_id in its component),
    `kept` (whether it is the row with that id) and `row_hash`.

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated. Null doc_ids sort last, so `component_id` is null only if the component has no other id.
    Ties on the smallest doc_id are broken by text hash; exact duplicates of a kept row are
    also marked `kept`. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(_first_doc_per_key(fingerprints, "fingerprint"))
    edges = find_hamming_edges(
        distinct_fingerprints, distinct_fingerprints.count(), max_distance
    )
    components = connected_components(edges, passes_by_value=3).toDF(
        "fingerprint", "component"
    )
    linked = materialize(distinct_fingerprints.join(components, "fingerprint"))
    canonical_by_component = materialize(_first_doc_per_key(linked, "component"))
    linked_canonical = join_salted(
        linked.select("fingerprint", "component"),
        canonical_by_component,
        "component",
        "fingerprint",
    ).drop("component")

    canonical_docs = linked_canonical.unionByName(
        distinct_fingerprints.join(linked, "fingerprint", "left_anti")
    )
    canonical_docs = materialize(
        canonical_docs.withColumnsRenamed(
            {"doc_id": "component_id", "row_hash": "first_hash"}
        )
    )
    is_canonical = F.expr("doc_id <=> component_id AND row_hash = first_hash").alias(
        "kept"
    )
    joined = join_salted(fingerprints, canonical_docs, "fingerprint", "row_hash")
    return joined.select(
        "doc_id", "fingerprint", "component_id", is_canonical, "row_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` component: the one with the smallest doc_id."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _first_doc_per_key(df: DataFrame, key: str) -> DataFrame:
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_hash")).alias("first")
    return df.groupBy(key).agg(first_doc).select(key, "first.doc_id", "first.row_hash")


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
    )


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of each document's hashes. Counting byte values is 8x less work than counting bits."""
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    byte_columns = np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(sizes)).reshape(-1, 256)
        for column in byte_columns
    )
    bit_counts = [histogram @ _BITS_OF_BYTE for histogram in histograms]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > sizes[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
