"""Find similar 64-bit fingerprints with a grid range join on per-segment popcounts.

Each differing bit changes one segment's popcount by one, so the Manhattan distance between two
popcount vectors is a lower bound on the Hamming distance. The popcounts are unary-encoded, each in
its own segment of a long, so their Manhattan distance is the popcount of an XOR.

In a single grid over all coordinates, each cell would have thousands of neighbours in range. Instead,
several grids each cover a subset of the coordinates, chosen so that vectors within the distance fall
in the same or adjacent cells of at least one grid. Cells are joined to themselves and their neighbours,
candidate pairs are filtered by the full Manhattan distance, and the rest are verified exactly.

Near duplicates of one text concentrate in a few cells, where the number of pairs would grow
quadratically. A linear pass therefore pre-clusters most of them (the `family` column). Two blocks from
the same cluster are never compared, since an edge between them cannot change the connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from footfall.operators.components import connected_components
from footfall.runtime.scratch import materialize

_PAIRS_PER_BATCH = 2**18
_MAX_GRIDS = 256

# Replicating a fingerprint to one more cell costs about as much as comparing this many pairs.
_PAIRS_PER_COPY = 100

# In a cell with more blocks than this, pre-clustering is cheaper than comparing all block pairs.
_DENSE_BLOCKS = 4

# Pre-clustering uses several sort keys: the encoded popcounts rotated by each of these bit offsets.
_ROTATIONS = (0, 16, 32, 48)

_CELL_KEY = ["grid", "cell"]
_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class Grid:
    """A grid keyed by the segment popcounts at bit offsets `shifts`. Cells up to `reach` steps apart are joined."""

    shifts: tuple[int, ...]
    reach: int


def choose_grids(
    num_fingerprints: int, max_distance: int, segment_bits: int
) -> list[Grid]:
    """Return the cheapest set of grids for `num_fingerprints`. Every candidate set finds all pairs within distance d.

    The smallest set splits the segments across d / 2 + 1 grids, so a pair cannot be two steps apart in all of them.
    Larger corpora justify more and finer grids: of d + m segment groups, at least m match on every popcount.
    """
    if segment_bits not in (2, 4, 8, 16) or not 0 <= max_distance < 128 // segment_bits:
        raise ValueError(
            "segments must have 2, 4, 8 or 16 bits, and be more than half as many as the distance"
        )

    def build_grid(group_ids: tuple[int, ...], num_groups: int, reach: int = 0) -> Grid:
        return Grid(
            tuple(
                n * segment_bits
                for n in range(64 // segment_bits)
                if n % num_groups in group_ids
            ),
            reach,
        )

    def estimate_cost(grids: list[Grid]) -> float:
        p_same, p_adjacent = (
            comb(2 * segment_bits, segment_bits + steps) / 4**segment_bits
            for steps in (0, 1)
        )
        copies = sum(1 + grid.reach * len(grid.shifts) for grid in grids)
        candidate_rate = sum(
            p_same ** len(g.shifts)
            * (1 + g.reach * len(g.shifts) * 2 * p_adjacent / p_same)
            for g in grids
        )
        return _PAIRS_PER_COPY * copies + candidate_rate * num_fingerprints / 2

    min_grids = max_distance // 2 + 1
    options = [
        [
            build_grid((group,), min_grids, reach=int(2 * group < max_distance))
            for group in range(min_grids)
        ]
    ]
    for num_matching in range(3, 64 // segment_bits - max_distance + 1):
        if comb(num_groups := max_distance + num_matching, num_matching) <= _MAX_GRIDS:
            options.append(
                [
                    build_grid(group_ids, num_groups)
                    for group_ids in combinations(range(num_groups), num_matching)
                ]
            )
    return min(options, key=estimate_cost)


def find_hamming_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    segment_bits: int = 2,
    block_size: int = 256,
    window: int = 256,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all `fingerprint` pairs within `max_distance`.

    `num_fingerprints` is the approximate number of distinct fingerprints.
    Oversized cells are split into blocks of about `block_size`. All block pairs are compared unless already
    connected by edges among `window` neighbours in sort order. Both sizes affect only performance.
    Each task emits at most one edge per fingerprint per batch, rather than every pair.
    Narrow segments lose the least information, so they produce the fewest candidates.
    """
    grids = choose_grids(num_fingerprints, max_distance, segment_bits)
    embedded = fingerprints.select(
        "fingerprint", unary_counts("fingerprint", segment_bits).alias("counts")
    )
    cell_exprs = ", ".join(
        f"counts & {_grid_mask(grid, segment_bits)}L" for grid in grids
    )

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"POSEXPLODE(ARRAY({cell_exprs})) AS (grid, cell)")

    oversized_cells = materialize(
        explode_cells(embedded)
        .groupBy(_CELL_KEY)
        .count()
        .filter(F.col("count") > block_size)
    )
    dense_points = explode_cells(embedded).join(
        oversized_cells.filter(F.col("count") > _DENSE_BLOCKS * block_size),
        _CELL_KEY,
        "left_semi",
    )
    clusters = materialize(
        _precluster_fingerprints(
            dense_points.select("fingerprint", "counts").distinct(),
            max_distance,
            window,
        )
    )
    cluster_members = explode_cells(
        clusters.withColumn("counts", unary_counts("fingerprint", segment_bits))
    )
    layout = materialize(_block_layout(oversized_cells, cluster_members, block_size))
    blocks = materialize(
        _build_blocks(
            explode_cells(embedded.join(clusters, "fingerprint", "left")), layout
        )
    )
    block_pairs = _candidate_block_pairs(
        blocks, layout, _neighbour_cells(grids, segment_bits)
    )

    def find_edges(batches: Batches) -> Iterator[Columns]:
        return (
            _spanning_edges(batch["visitors"], batch["points"], max_distance)
            for batch in batches
        )

    return map_partitions(block_pairs, find_edges, _EDGE_SCHEMA).union(
        clusters.filter("fingerprint != family")
    )


def unary_counts(fingerprint_col: str, segment_bits: int) -> Column:
    """Unary-encode each segment's popcount by moving its set bits to the low end of the segment."""
    popcount_sql = (
        f"BIT_COUNT(SHIFTRIGHT({fingerprint_col}, {{0}}) & {2**segment_bits - 1})"
    )
    segment_sql = f"SHIFTLEFT(SHIFTLEFT(1L, {popcount_sql}) - 1, {{0}})"
    return F.expr(
        " | ".join(segment_sql.format(shift) for shift in range(0, 64, segment_bits))
    )


def _grid_mask(grid: Grid, segment_bits: int) -> int:
    mask = sum((2**segment_bits - 1) << shift for shift in grid.shifts)
    return int.from_bytes(mask.to_bytes(8), signed=True)


def _precluster_fingerprints(
    points: DataFrame, max_distance: int, window: int
) -> DataFrame:
    """Return (fingerprint, family) for points connected by verified edges among about `window` sorted neighbours."""
    rotation_exprs = ", ".join(
        f"SHIFTLEFT(counts, {bits}) | SHIFTRIGHTUNSIGNED(counts, {64 - bits})"
        for bits in _ROTATIONS
    )
    rotated_points = points.selectExpr(
        "STRUCT(*) AS point",
        f"POSEXPLODE(ARRAY({rotation_exprs})) AS (rotation, place)",
    )
    sort_keys = ["rotation", "place", "point.fingerprint"]

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            starts = np.arange(0, batch.num_rows, (window + 1) // 2)
            sizes = np.minimum(window, batch.num_rows - starts)
            chunks = pa.ListArray.from_arrays(
                np.append(starts, batch.num_rows), batch["point"]
            )
            windows = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes),
                batch["point"].take(concat_ranges(starts, sizes)),
            )
            yield _spanning_edges(chunks, windows, max_distance)

    sorted_points = (
        rotated_points.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("point")
    )
    return connected_components(
        map_partitions(sorted_points, find_edges, _EDGE_SCHEMA), passes_by_value=3
    ).toDF("fingerprint", "family")


def _block_layout(
    oversized_cells: DataFrame, cluster_members: DataFrame, block_size: int
) -> DataFrame:
    """Count the `blocks` per oversized cell. Its largest cluster (`core`) fills all but the first `loose` blocks."""
    cluster_sizes = cluster_members.groupBy(*_CELL_KEY, "family").agg(
        F.count("*").alias("size")
    )
    largest_clusters = cluster_sizes.groupBy(_CELL_KEY).agg(
        F.max(F.struct("size", "family")).alias("core")
    )
    core_size = F.zeroifnull("core.size")
    non_core_blocks = F.ceil((F.col("count") - core_size) / block_size)
    layout_cols = {
        "loose": non_core_blocks,
        "blocks": non_core_blocks + F.ceil(core_size / block_size),
        "core": F.col("core.family"),
    }
    return (
        oversized_cells.join(largest_clusters, _CELL_KEY, "left")
        .withColumns(layout_cols)
        .drop("count")
    )


def _with_layout(df: DataFrame, layout: DataFrame) -> DataFrame:
    return df.join(layout, _CELL_KEY, "left").fillna(1, ["loose", "blocks"])


def _build_blocks(points: DataFrame, layout: DataFrame) -> DataFrame:
    """Collect the `points` per cell and block, setting `family` if they all belong to the same cluster."""
    hash_sql = "XXHASH64(fingerprint)"
    block = F.expr(
        f"IF(family = core, loose + PMOD({hash_sql}, blocks - loose), PMOD({hash_sql}, loose)) AS block"
    )
    shared_cluster = F.expr(
        "IF(COUNT(family) = COUNT(*) AND MIN(family) = MAX(family), MIN(family), NULL) AS family"
    )
    grouped = _with_layout(points, layout).groupBy(*_CELL_KEY, block)
    return grouped.agg(
        F.collect_list(F.struct("fingerprint", "counts")).alias("points"),
        shared_cluster,
    )


def _candidate_block_pairs(
    blocks: DataFrame, layout: DataFrame, neighbour_cells: Column
) -> DataFrame:
    """Return (visitors, points) for block pairs in the same or neighbouring cells, skipping same-cluster pairs."""
    source_block = F.struct("cell", "block", "family", "points").alias("home")
    cell_probes = _with_layout(
        blocks.select("grid", F.explode(neighbour_cells).alias("cell"), source_block),
        layout,
    )
    start = F.expr("IF(cell = home.cell, home.block, 0)")
    end = F.expr("IF(home.family = core, loose, blocks)")
    block_probes = cell_probes.filter(start < end).withColumn(
        "block", F.explode(F.sequence(start, end - 1))
    )
    pairs = block_probes.join(blocks, [*_CELL_KEY, "block"]).filter(
        "(home.family = family) IS NOT TRUE"
    )
    return pairs.select(F.col("home.points").alias("visitors"), "points")


def _neighbour_cells(grids: list[Grid], segment_bits: int) -> Column:
    """Return a block's own cell and its higher neighbours within `reach`. Lower neighbours are covered by symmetry."""
    segment_mask = 2**segment_bits - 1
    shifts = ", ".join(
        f"CAST(ARRAY({', '.join(map(str, grid.shifts * grid.reach))}) AS ARRAY<INT>)"
        for grid in grids
    )
    next_cell = f"cell | SHIFTLEFT(((SHIFTRIGHT(cell, shift) & {segment_mask}) + 1) & {segment_mask}, shift)"
    return F.expr(
        f"ARRAY_UNION(ARRAY(cell), TRANSFORM(ARRAY({shifts})[grid], shift -> {next_cell}))"
    )


def _spanning_edges(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Columns:
    """Compare each left block with its right block, and link each fingerprint to the smallest in its component."""
    (left_fingerprints, left_counts), (right_fingerprints, right_counts) = (
        [field.to_numpy().view(np.uint64) for field in side.flatten().flatten()]
        for side in (left, right)
    )
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    right_starts = np.repeat(sizes_to_offsets(right_sizes)[:-1], left_sizes)
    pair_counts = np.repeat(right_sizes, left_sizes)
    nodes, node_ids = np.unique(
        np.concatenate([left_fingerprints, right_fingerprints]).view(np.int64),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    for start, end in chunk_by_size(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(np.arange(start, end), pair_counts[start:end])
        b = concat_ranges(right_starts[start:end], pair_counts[start:end])
        is_candidate = (
            np.bitwise_count(left_counts[a] ^ right_counts[b]) <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        is_match = (
            np.bitwise_count(left_fingerprints[a] ^ right_fingerprints[b])
            <= max_distance
        )
        roots = _union_find(
            roots, node_ids[a[is_match]], node_ids[len(left_fingerprints) + b[is_match]]
        )
    has_parent = roots != np.arange(len(nodes))
    return {"a": nodes[has_parent], "b": nodes[roots[has_parent]]}


def _union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Vectorised union-find: add the edges from `a` to `b` and return the smallest node in each node's component."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
