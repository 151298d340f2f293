"""Approximate nearest neighbours with a permutation index (Amato and Savino, Infoscale 2008).

Nearby vectors rank a set of pivots similarly by distance. Each vector is therefore represented by
a permutation of its nearest pivots, and added to each pivot's posting list with that pivot's position.
A search reads the posting lists of the query's nearest pivots, ranks the vectors by Spearman's
footrule between the two permutations, and reranks the top candidates by exact distance.

The index is sharded by a hash of the id, and each shard has its own posting lists. This avoids
task skew when many vectors cluster around one pivot. A search never shuffles the shards:
queries are broadcast to them in batches that fit the broadcast limit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tasks import (
    LARGE_ROW_OPTIONS,
    Batches,
    Columns,
    map_partitions,
    sizes_to_offsets,
)
from footfall.runtime.scratch import materialize, create_scratch_dir
from footfall.runtime.sizing import get_broadcast_bytes

# Fraction of the median pivot distance, or of the maximum footrule, within which vectors count as indistinguishable.
_MIN_PIVOT_SEPARATION = 0.25

# Broadcast size of a query: bytes per component including its null flag, and bytes for its id and Spark's headers.
_COMPONENT_BYTES, _QUERY_BYTES = 9, 64

_SHARD_SCHEMA = (
    "ids binary, vectors binary, file_starts binary, members binary, positions binary"
)
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """An index over the `vec_id` and `embedding` columns, using double-precision Euclidean distance.

    Rows are excluded, as both candidates and queries, if their id is null or their vector is null, empty,
    all zeros, has a null or non-finite component, or differs from the most common dimension. Rows that
    share an id count as one neighbour (at the minimum distance) and one query (with the minimum vector).
    Ties go to the smaller id. Other columns are ignored. An empty index returns no results.
    """

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 1024,
        prefix: int = 128,
        shard_rows: int = 2048,
    ) -> "PermutationIndex":
        """Index each row by its `prefix` nearest pivots, out of up to `max_pivots` distinct vectors sampled by hash."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, row_count = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).filter(
            F.size("vector") == dimensions
        )
        sampled_hashes = (
            valid_vectors.select(F.xxhash64("vector").alias("draw"))
            .distinct()
            .orderBy("draw")
            .limit(max_pivots)
        )
        sampled_vectors = (
            valid_vectors.join(
                F.broadcast(sampled_hashes), F.xxhash64("vector") == F.col("draw")
            )
            .select("vector")
            .distinct()
        )
        pivot_matrix = _prune_close_pivots(
            np.array(sorted(row.vector for row in sampled_vectors.collect())).reshape(
                -1, dimensions
            )
        )
        prefix = min(prefix, len(pivot_matrix))

        def build_shards(batches: Batches) -> Iterator[Columns]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                ids, matrix = _unpack(row["rows"])
                permutations = _nearest_pivots(matrix, pivot_matrix, prefix).ravel()
                members, positions = np.divmod(
                    np.argsort(permutations, kind="stable"), prefix
                )
                shard_arrays = {
                    "ids": ids,
                    "vectors": matrix,
                    "file_starts": sizes_to_offsets(
                        np.bincount(permutations, minlength=len(pivot_matrix))
                    ),
                    "members": members.astype(np.int32),
                    "positions": positions.astype(np.int16),
                }
                yield {name: [array.tobytes()] for name, array in shard_arrays.items()}

        shard_count = max(1, math.ceil(row_count / shard_rows))
        path = f"{create_scratch_dir(vectors.sparkSession, 'index')}/shards"
        map_partitions(
            _bucket_vectors(valid_vectors, shard_count), build_shards, _SHARD_SCHEMA
        ).write.options(**LARGE_ROW_OPTIONS).parquet(path)
        return cls(
            pivot_matrix,
            prefix,
            vectors.sparkSession.read.schema(_SHARD_SCHEMA).parquet(path),
            shard_count,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.08,
        min_reranked: int = 100,
        block_rows: int = 1024,
    ) -> DataFrame:
        """Find `k` neighbours per query, excluding its own id. Returns `query_id`, `rank`, `vec_id` and `score`.

        Each shard reranks its top `rerank_share` by footrule (at least `min_reranked` more than `k`), plus any
        ties and any vectors too close to distinguish by permutation. A `rerank_share` of 1 makes the search
        exact. Queries are processed in blocks, and blocks beyond the broadcast limit require additional scans.
        """
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.pivots.shape[1]
        )
        block_count = max(1, math.ceil(valid_queries.count() / block_rows))
        blocks = materialize(
            _bucket_vectors(
                valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
                block_count,
            )
        )
        pivots, prefix = self.pivots, self.prefix

        def search_shards(batches: Batches) -> Iterator[Columns]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                shard = _Shard(row, prefix)
                rerank_count = max(
                    k + 1 + min_reranked, math.ceil(rerank_share * len(shard.ids))
                )
                query_ids, matrix = _unpack(row["rows"])
                permutations = _nearest_pivots(matrix, pivots, prefix)
                ids, scores = zip(
                    *(
                        shard.nearest(*query, rerank_count, k)
                        for query in zip(query_ids, matrix, permutations)
                    )
                )
                query_ids = np.repeat(
                    query_ids, [len(neighbour_ids) for neighbour_ids in ids]
                )
                yield {
                    "query_id": query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }

        path = f"{create_scratch_dir(queries.sparkSession, 'search')}/neighbours"
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        for shard_block_pairs in self._scans(blocks, block_count):
            candidates = map_partitions(
                shard_block_pairs,
                search_shards,
                "query_id long, vec_id long, score double",
            )
            candidates.withColumn("rank", rank).filter(F.col("rank") <= k).write.mode(
                "append"
            ).parquet(path)
        return queries.sparkSession.read.schema(_NEIGHBOUR_SCHEMA).parquet(path)

    def recall(self, queries: DataFrame, k: int, **search_options: float) -> float:
        """Return recall@k of `search` with the given options, measured against brute-force search."""
        exact = self.search(queries, k, rerank_share=1.0)
        missed = exact.join(
            self.search(queries, k, **search_options),
            ["query_id", "vec_id"],
            "left_anti",
        )
        return 1 - missed.count() / max(1, exact.count())

    def _scans(self, blocks: DataFrame, block_count: int) -> Iterator[DataFrame]:
        """Join every shard to every query block. Each scan broadcasts as many blocks as fit, and at least one."""
        (max_block_rows,) = blocks.agg(F.max(F.size("rows"))).first()
        block_bytes = (max_block_rows or 1) * (
            _QUERY_BYTES + _COMPONENT_BYTES * self.pivots.shape[1]
        )
        blocks_per_scan = max(
            1, get_broadcast_bytes(blocks.sparkSession) // block_bytes
        )
        for first in range(0, block_count, blocks_per_scan):
            last = min(first + blocks_per_scan, block_count) - 1
            replicated_shards = self.shards.withColumn(
                "group", F.expr(f"EXPLODE(SEQUENCE({first}L, {last}L))")
            )
            yield replicated_shards.join(
                F.broadcast(blocks.filter(F.col("group").between(first, last))), "group"
            )


class _Shard:
    def __init__(self, row: pa.StructScalar, prefix: int):
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(row[name].as_py(), dtype)

        self.ids = read_array("ids", np.int64)
        self._vectors = read_array("vectors", np.float64).reshape(len(self.ids), -1)
        split_offsets = read_array("file_starts", np.int64)[1:-1]
        self._members = np.split(read_array("members", np.int32), split_offsets)
        self._positions = np.split(read_array("positions", np.int16), split_offsets)
        self._prefix = prefix

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance from `permutation`. Missing pivots rank last.

        Permutations with no pivot in common are prefix * (prefix + 1) apart, and each shared pivot reduces that distance.
        """
        members = [self._members[pivot] for pivot in permutation]
        query_positions = np.repeat(
            np.arange(self._prefix), [len(postings) for postings in members]
        )
        max_positions = np.maximum(
            query_positions,
            np.concatenate([self._positions[pivot] for pivot in permutation]),
        )
        reductions = np.bincount(
            np.concatenate(members), 2 * (self._prefix - max_positions), len(self.ids)
        )
        return self._prefix * (self._prefix + 1) - reductions

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        permutation: np.ndarray,
        rerank_count: int,
        k: int,
    ) -> tuple:
        footrule = self.footrule(permutation)
        cutoff = min(rerank_count, len(footrule)) - 1
        threshold = max(
            np.partition(footrule, cutoff)[cutoff],
            _MIN_PIVOT_SEPARATION * self._prefix * (self._prefix + 1),
        )
        candidates = np.flatnonzero((footrule <= threshold) & (self.ids != query_id))
        ids = self.ids[candidates]
        scores = np.sqrt(np.square(self._vectors[candidates] - vector).sum(axis=1))
        ranked = np.lexsort((ids, scores))
        top_k = ranked[np.sort(np.unique(ids[ranked], return_index=True)[1])[:k]]
        return ids[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = "FORALL(vector, x -> x IS NOT NULL AND ABS(x) < DOUBLE('inf'))"
    return typed_vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND EXISTS(vector, x -> x != 0)"
    )


def _prune_close_pivots(pivots: np.ndarray) -> np.ndarray:
    """Drop pivots too close to an earlier one. A cluster of pivots would dominate the permutations of nearby vectors."""
    if len(pivots) < 2:
        return pivots
    distances = np.array([np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots])
    return pivots[
        ~np.tril(distances < _MIN_PIVOT_SEPARATION * np.median(distances), -1).any(
            axis=1
        )
    ]


def _bucket_vectors(vectors: DataFrame, bucket_count: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(bucket_count)).alias("group")
    return vectors.groupBy(bucket).agg(
        F.collect_set(F.struct("vec_id", "vector")).alias("rows")
    )


def _unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = rows.values.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    return np.argsort(np.square(pivots).sum(axis=1) - 2 * matrix @ pivots.T, axis=1)[
        :, :prefix
    ]
