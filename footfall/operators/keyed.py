"""Joins and deduplication by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_key_names.items()
        )
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of two duplicate-free tables, with `change` set to 'removed' or 'added'."""
    combined = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    unmatched = (
        combined.groupBy(*after.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    return unmatched.select(
        F.expr("IF(_sign > 0, 'added', 'removed')").alias("change"), *after.columns
    )


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a table that was just aggregated by the join keys, so that AQE can optimize a skewed join.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    Without the hint, the join would reuse the aggregation's partitioning, which prevents the split.
    """
    return lookup.hint("rebalance")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Keep one row per key, using an aggregation so that duplicates are reduced map-side before the shuffle."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *value_columns)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)
