"""Exact pairwise set intersection sizes, computed only for pairs that intersect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import OrderedGroups
from footfall.runtime.scratch import materialize_if_large

BLOCK_SIZE = 64


def intersection_sizes(
    memberships: DataFrame, set_col: str, element_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return intersection sizes as (a, b, shared) with a < b, given distinct, non-null (set, element) rows.

    Disjoint sets are never paired. Each element's set IDs are collected into sorted blocks of bounded
    size, and identical blocks are aggregated across elements before pairs are generated. An element
    that belongs to many sets produces many block pairs, which are distributed across all tasks.
    """
    numbered = OrderedGroups.of(memberships, [element_col], [set_col]).with_running_sum(
        "number", F.lit(1)
    )
    by_block = numbered.groupBy(
        element_col, F.expr(f"(number - 1) DIV {block_size}").alias("block")
    )
    blocks = materialize_if_large(
        by_block.agg(F.sort_array(F.collect_list(set_col)).alias("sets"))
    )
    later_blocks = blocks.filter("block > 0").select(
        element_col,
        F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"),
        F.col("sets").alias("later_sets"),
    )
    cross_block_pairs = blocks.join(later_blocks, [element_col, "block"]).select(
        "sets", "later_sets"
    )
    block_pairs = blocks.select("sets").unionByName(
        cross_block_pairs, allowMissingColumns=True
    )
    sets_after_a = F.expr("COALESCE(later_sets, SLICE(sets, index + 2, SIZE(sets)))")
    return (
        block_pairs.groupBy("sets", "later_sets")
        .agg(F.count("*").alias("elements"))
        .select("*", F.posexplode("sets").alias("index", "a"))
        .select("a", F.explode(sets_after_a).alias("b"), "elements")
        .groupBy("a", "b")
        .agg(F.sum("elements").alias("shared"))
    )
