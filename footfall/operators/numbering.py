"""Consecutive global row numbers, without a single-partition sort."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize

# Above this many blocks, the block offsets use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BLOCKS = 1_000_000


def number_rows(
    df: DataFrame, order: Column, output_column: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively by `order`, starting at `first`."""
    sorted_df = df.orderBy(order).withColumn("_range", F.spark_partition_id())
    return number_in_blocks(sorted_df, "_range", output_column, first)


def number_in_blocks(
    df: DataFrame, block_column: str, output_column: str, first: int = 1
) -> DataFrame:
    """Number rows block by block, preserving the row order within each block.

    A block is a contiguous run of rows in one partition, such as a sorted range or a file split.
    Blocks are ordered by `block_column`, and only one summary row per block is collected to the driver.
    The input is materialized first so that counting and numbering see the same blocks.
    """
    materialized_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    block_stats = materialized_df.groupBy(block_column).agg(
        F.max("_row").alias("_last_row"), F.count("*").alias("_rows")
    )
    blocks = block_stats.toArrow().sort_by(block_column)
    last_row_numbers = pc.add(pc.cumulative_sum(blocks["_rows"]), first - 1)
    offsets = df.sparkSession.createDataFrame(
        blocks.select([block_column]).append_column(
            "_shift", pc.subtract(last_row_numbers, blocks["_last_row"])
        )
    )
    joined_df = materialized_df.join(
        F.broadcast(offsets) if blocks.num_rows <= MAX_BROADCAST_BLOCKS else offsets,
        block_column,
    )
    return joined_df.withColumn(output_column, F.col("_row") + F.col("_shift")).drop(
        block_column, "_row", "_shift"
    )
