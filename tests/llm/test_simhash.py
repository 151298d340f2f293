import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from footfall.llm.popcount_grid import find_hamming_edges, unary_counts
from footfall.llm.queries import NEAR_DEDUP_PARAMS, near_copies
from footfall.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_rows, collect_sorted_rows
from tests.task_metrics import collect_task_row_counts


def expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def find_connected_groups(edges: list[tuple[int, int]]) -> dict[int, frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], expected_fingerprint(row[1])) for row in rows]
    components = find_connected_groups(
        find_close_pairs([fp for _, fp in doc_fingerprints], 4)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def make_signed_fingerprints_df(spark, fingerprints: list[int]):
    return create_dataframe(
        spark, [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )


def make_corpus_with_near_duplicates() -> list[tuple]:
    base_text = generate_text(77, 900)
    return [
        *make_edge_case_documents(),
        *(
            make_document(2000 + n, f"{base_text} {generate_text(n, n % 9)}")
            for n in range(60)
        ),
    ]


@pytest.mark.parametrize(
    ("planned_for", "distance", "segment_bits", "block_size"),
    [
        (1000, 4, 2, 256),
        (1000, 4, 2, 3),
        (10**10, 4, 2, 20),
        (1000, 3, 4, 5),
        (1000, 6, 8, 9),
        (1, 1, 16, 4),
    ],
)
def test_hamming_edges_match_brute_force_connected_components(
    spark, planned_for, distance, segment_bits, block_size
):
    rng = random.Random(distance)

    def flip_random_bits(fp: int, num_high_bits: int) -> int:
        return fp ^ sum(
            1 << bit
            for bit in rng.sample(
                range(64 - num_high_bits, 64), distance + (rng.random() < 0.2)
            )
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    fingerprints = list(
        {
            *centres,
            *(flip_random_bits(fp, 64) for fp in centres),
            *(flip_random_bits(centres[2], 24) for _ in range(80)),
        }
    )
    edges_df = find_hamming_edges(
        make_signed_fingerprints_df(spark, fingerprints),
        planned_for,
        distance,
        segment_bits,
        block_size,
        window=block_size,
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_connected_groups(edges) == find_connected_groups(
        [(a, b) for a, b in find_close_pairs(fingerprints, distance) if a != b]
    )


def test_single_edge_merges_clusters_in_cell_but_near_miss_does_not(spark):
    centres = (0, 0xF3C3 << 20, 0xF3C3 << 44)
    bridge = [0x3C3 << 20, 0x3 << 20]
    near_miss = [0x3C3 << 44, 0x1 << 44]
    fingerprints = [
        *(centre | bits << 2 for centre in centres for bits in range(16)),
        *bridge,
        *near_miss,
    ]
    components = find_connected_groups(
        find_hamming_edges(
            make_signed_fingerprints_df(spark, fingerprints),
            1000,
            4,
            block_size=4,
            window=4,
        ).collect()
    )
    assert components == find_connected_groups(
        [(a, b) for a, b in find_close_pairs(fingerprints, 4) if a != b]
    )
    assert components[centres[0]] == components[centres[1]] != components[centres[2]]


def test_connects_large_cluster_in_one_cell_without_pairwise_block_comparison(spark):
    varying_bits = [2, 3, 4, 5, 8, 9, 10, 11, 14, 15, 16, 17, 20]
    fingerprints = [
        sum((n >> i & 1) << bit for i, bit in enumerate(varying_bits))
        for n in range(2**13)
    ]
    edges = []
    tasks = collect_task_row_counts(
        spark,
        lambda: edges.extend(
            find_hamming_edges(
                make_signed_fingerprints_df(spark, fingerprints), 1000, 4, block_size=4
            ).collect()
        ),
    )
    assert {node for edge in edges for node in edge} == set(fingerprints) and len(
        {edge.b for edge in edges}
    ) == 1
    assert sum(task.shuffled_in for task in tasks) < 50 * len(fingerprints)


def test_unary_counts_encode_popcount_per_segment(spark):
    encoded_df = make_signed_fingerprints_df(spark, [0xF0A8_0000_0000_0E41]).select(
        unary_counts("fingerprint", 4)
    )
    assert encoded_df.first()[0] % 2**64 == 0xF031_0000_0000_0711


def test_edge_case_fingerprints_and_clusters_match_brute_force(either_spark):
    rows = make_corpus_with_near_duplicates()
    actual = find_near_duplicates(
        with_conflicting_columns(make_documents_df(either_spark, rows)),
        **NEAR_DEDUP_PARAMS,
    ).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(brute_force_clusters(rows))


def test_keeps_one_complete_row_per_cluster(spark):
    rows = make_corpus_with_near_duplicates()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df, **NEAR_DEDUP_PARAMS)
    assert deduped_df.dtypes == docs_df.dtypes
    representatives = {
        (doc_id, fp)
        for doc_id, fp, component_id in brute_force_clusters(rows)
        if doc_id == component_id
    }
    assert Counter(
        (row.doc_id, expected_fingerprint(row.text)) for row in deduped_df.collect()
    ) == Counter(representatives)


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(make_documents_df(spark, []), **NEAR_DEDUP_PARAMS).count()
        == 0
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_clusters(
            read_rows(sample_dir, "documents")
        )
    ]
    assert collect_sorted_rows(near_copies(spark, sample_dir)) == expected
