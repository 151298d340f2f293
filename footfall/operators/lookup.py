"""Join a large, skewed table to a smaller lookup table that grows with it.

Spark uses compressed sizes to choose broadcast joins and detect skew. Both are unreliable here: daily
tables compress 30x in Parquet, and the rows for one access pass at one venue compress to almost nothing
in a shuffle. These joins therefore measure the lookup table directly and detect hot keys by row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.keyed import join_on
from footfall.runtime.scratch import materialize
from footfall.runtime.sizing import fits_broadcast, is_small, get_slice_rows

# Caps the broadcast list of hot keys. Any excluded key has under 1/100,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000

# Caps the broadcast of a daily lookup that compacts poorly: the hash table adds ~100 bytes to each row's measured size.
MAX_COMPACTED_ROWS = 1_000_000

# A 64-bit long holds a bitmask of 2**6 days.
_PERIOD_BITS = 6

_JoinFn = Callable[[DataFrame, DataFrame, list[str]], DataFrame]
_BroadcastCheck = Callable[[DataFrame], bool]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
    fits: _BroadcastCheck = fits_broadcast,
) -> DataFrame:
    """Perform an inner or left join, broadcasting `lookup` if its measured size fits and salting the join otherwise."""
    return _broadcast_or_salted_join(
        df,
        lookup,
        list(keys),
        row_id,
        lambda left, right, on: left.join(right, on, how),
        fits,
    )


def join_lookup_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: Column | str
) -> DataFrame:
    """Perform an inner `join_lookup` in which null keys match each other, as they do in `groupBy`."""
    return _broadcast_or_salted_join(df, lookup, list(keys), row_id, join_on)


def join_daily_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    date_col: str,
    row_id: Column | str,
) -> DataFrame:
    """Perform an inner `join_lookup` on `keys` and `date_col`.

    Lookup rows that differ only by date are compacted into one row per 64-day period, with a bitmask
    of the days. The broadcast size therefore scales with the number of changes rather than of days.
    A lookup that still exceeds MAX_COMPACTED_ROWS rows is shuffled instead.
    """
    if is_small(df):
        return join_lookup(df, lookup, [*keys, date_col], row_id)
    period = F.shiftright(F.unix_date(date_col), _PERIOD_BITS)
    day_bit = F.expr(f"SHIFTLEFT(1L, UNIX_DATE(`{date_col}`) & {2**_PERIOD_BITS - 1})")
    compacted = (
        lookup.groupBy(*lookup.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*lookup.drop(date_col).columns, "_copies", period.alias("_period"))
        .agg(F.bit_or(day_bit).alias("_days"))
        .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies")))
        .drop("_copies")
    )
    joined = join_lookup(
        df.withColumn("_period", period),
        compacted,
        [*keys, "_period"],
        row_id,
        fits=_compacted_fits_broadcast,
    )
    matched = joined.filter(F.col("_days").bitwiseAND(day_bit) != 0)
    return matched.select(
        *keys, date_col, *joined.drop(*keys, date_col, "_period", "_days").columns
    )


def _compacted_fits_broadcast(folded: DataFrame) -> bool:
    return folded.count() <= MAX_COMPACTED_ROWS and fits_broadcast(folded)


def _broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    row_id: Column | str,
    join_fn: _JoinFn,
    fits: _BroadcastCheck = fits_broadcast,
) -> DataFrame:
    if is_small(df):
        return join_fn(df, lookup, keys)
    lookup = materialize(lookup)
    if fits(lookup):
        return join_fn(df, F.broadcast(lookup), keys)
    return _salted_join(df, lookup, keys, row_id, join_fn)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    row_id: Column | str,
    join_fn: _JoinFn,
) -> DataFrame:
    """Join by salting each hot key into slice-sized buckets and replicating its lookup rows to every bucket.

    Sampling only determines the bucket counts. These are materialized and each row's salt is derived from
    `row_id`, so both sides and any retried tasks stay consistent. Null keys are salted like any other key.
    """
    sampled_keys = df.select(*keys).sample(1 / get_slice_rows(df.sparkSession), seed=0)
    bucket_counts = (
        sampled_keys.groupBy(*keys)
        .agg(F.count("*").alias("_parts"))
        .filter("_parts > 1")
    )
    hot_keys = F.broadcast(
        materialize(bucket_counts.orderBy(F.desc("_parts")).limit(MAX_HOT_KEYS))
    )

    num_buckets = F.coalesce("_parts", F.lit(1))
    salted = join_on(df, hot_keys, keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(row_id), num_buckets)
    )
    replicated = join_on(lookup, hot_keys, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_fn(
        salted.drop("_parts"), replicated.drop("_parts").hint("merge"), [*keys, "_part"]
    ).drop("_part")
