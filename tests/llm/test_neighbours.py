import numpy as np
import pytest

from footfall.llm.neighbours import PermutationIndex
from footfall.llm.queries import nearest_neighbours
from footfall.runtime.sizing import BROADCAST_BYTES_KEY
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_dataframe, read_rows, collect_sorted_rows
from tests.task_metrics import collect_task_row_counts

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def distances_from(rows: list[tuple], query_id: int) -> np.ndarray:
    """Return Euclidean distances from the query, with its self-distance set to infinity. IDs must equal row indices."""
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    return np.where(
        np.arange(len(rows)) == query_id,
        np.inf,
        np.sqrt(((matrix - matrix[query_id]) ** 2).sum(axis=1)),
    )


def brute_force_recall(rows: list[tuple], results: list[tuple]) -> float:
    hits = 0
    for query_id in range(0, len(rows), 100):
        distances, neighbours = distances_from(rows, query_id), [
            row for row in results if row[0] == query_id
        ]
        assert [row[1] for row in neighbours] == list(range(1, 11))
        assert [row[3] for row in neighbours] == pytest.approx(
            sorted(distances[[row[2] for row in neighbours]]), rel=1e-12
        )
        hits += len(
            {row[2] for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(results)


def test_recall_is_high_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((6000, 32))
    matrix[::3] = matrix[0] + 0.001 * matrix[::3]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_dataframe(spark, rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    recall = brute_force_recall(
        rows, collect_sorted_rows(index.search(queries_df, 10, block_rows=16))
    )
    assert index.shard_count > 1 and recall >= 0.9
    assert index.recall(queries_df, 10) == pytest.approx(recall)


def test_queries_above_broadcast_limit_return_same_neighbours(spark):
    session = spark.newSession()
    rows = list(enumerate(np.random.default_rng(1).standard_normal((600, 8)).tolist()))
    vectors_df = create_dataframe(session, rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, shard_rows=50)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    broadcast_results = collect_sorted_rows(index.search(queries_df, 10, block_rows=2))
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    assert (
        collect_sorted_rows(index.search(queries_df, 10, block_rows=2))
        == broadcast_results
    )
    assert brute_force_recall(rows, broadcast_results) == 1


def test_index_is_not_reshuffled_per_query_block(spark):
    vectors_df = create_dataframe(
        spark,
        list(enumerate(np.random.default_rng(2).standard_normal((1000, 4)).tolist())),
        VECTORS_SCHEMA,
    )
    index = PermutationIndex.build(vectors_df, shard_rows=10)
    queries_df = vectors_df.filter("vec_id % 100 = 0")

    def count_shuffled_rows(block_rows: int) -> int:
        tasks = collect_task_row_counts(
            spark, lambda: index.search(queries_df, 1, block_rows=block_rows).collect()
        )
        return sum(task.shuffled_in for task in tasks)

    assert (
        count_shuffled_rows(block_rows=1) - count_shuffled_rows(block_rows=10)
        < index.shard_count
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 0]),
        (3, [1, 1]),
        (3, [1, 1]),
        (4, [1, 0]),
        (6, [9, 9]),
        (6, [1, 2]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, -0.0],
        [None, 1],
        [float("nan"), 1],
        [float("-inf"), 1],
        [1, 0, 0],
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(
            spark,
            [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1, 0])],
            VECTORS_SCHEMA,
        )
    )
    neighbours_df = PermutationIndex.build(vectors_df, shard_rows=2).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 10
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 4, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, 6, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_dataframe(spark, rows, VECTORS_SCHEMA)
    assert PermutationIndex.build(vectors_df).search(vectors_df, 10).count() == 0


def test_recall_on_sample_embeddings(spark, sample_dir):
    results = collect_sorted_rows(nearest_neighbours(spark, sample_dir))
    assert brute_force_recall(read_rows(sample_dir, "embeddings"), results) >= 0.9
