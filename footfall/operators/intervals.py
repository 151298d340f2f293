"""Interval overlap self-join whose cost scales with the number of overlaps rather than the group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import OrderedGroups
from footfall.runtime.scratch import materialize, materialize_if_large
from footfall.runtime.sizing import is_small, repartition_by_row_count

# A long interval's overlaps are generated in chunks of this size to distribute them across tasks.
_CHUNK_SIZE = 1024


def overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    unique_id_col: str,
) -> DataFrame:
    """Return (`keys`, first, second) for each interval pair with equal, non-null keys and a positive-length overlap.

    `first` and `second` are structs of the non-key columns; `first` sorts earlier by `start_col` and
    `unique_id_col`. Among the later intervals in that order, an interval overlaps exactly those from the
    next row number up to the last one that starts before it ends. A single sweep-line pass finds both
    bounds, and an equi-join on row number produces the pairs without any candidates to filter out.
    """
    value_columns = [column for column in intervals.columns if column not in keys]
    valid_intervals = materialize_if_large(
        intervals.filter(F.col(start_col) < F.col(end_col))
    )
    row_count = 0 if is_small(intervals) else valid_intervals.count()
    # On ties, ends (0) sort before starts (1), so adjacent intervals do not count as overlapping.
    endpoints = valid_intervals.select(
        *keys,
        unique_id_col,
        F.struct(*value_columns).alias("interval"),
        F.posexplode(F.array(end_col, start_col)).alias("starts", "at"),
    )
    groups = OrderedGroups.of(endpoints, keys, ["at", "starts", unique_id_col])
    running_starts = groups.with_running_sum("started", F.col("starts"))
    if groups.has_hot_groups:
        # An interval's start and end may have been processed in different slices.
        running_starts = repartition_by_row_count(
            running_starts.select(*keys, "interval", "started"),
            [*keys, "interval"],
            2 * row_count,
        )
    numbered = materialize(
        running_starts.groupBy(*keys, "interval").agg(
            F.min("started").alias("number"), F.max("started").alias("reach")
        )
    )
    chunks = numbered.filter("reach > number").withColumn(
        "piece", F.explode(F.sequence(F.col("number") + 1, "reach", F.lit(_CHUNK_SIZE)))
    )
    num_partitions = intervals.sparkSession.sparkContext.defaultParallelism
    first_intervals = chunks.repartition(
        num_partitions, *keys, "number", "piece"
    ).select(
        *keys,
        F.col("interval").alias("first"),
        F.explode(
            F.sequence("piece", F.least(F.col("piece") + _CHUNK_SIZE - 1, "reach"))
        ).alias("number"),
    )
    second_intervals = repartition_by_row_count(
        numbered.select(*keys, "number", F.col("interval").alias("second")),
        [*keys, "number"],
        row_count,
    )
    return first_intervals.join(second_intervals, [*keys, "number"]).select(
        *keys, "first", "second"
    )
