"""Task sizing and broadcast thresholds, both configurable through session settings."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_ROWS_KEY = "spark.footfall.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

TASK_ROWS_KEY = "spark.footfall.taskRows"
DEFAULT_TASK_ROWS = 500_000

BROADCAST_BYTES_KEY = "spark.footfall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20

# Gives a default small-input threshold of 64 MB, half of Spark's default scan partition size.
_BYTES_PER_SLICE_ROW = 256


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows that a task processes at a time for one skewed key."""
    return int(spark.conf.get(SLICE_ROWS_KEY, str(DEFAULT_SLICE_ROWS)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to limit rows per task.

    AQE only coalesces the configured shuffle partitions, and does so based on compressed size.
    """
    spark = df.sparkSession
    num_partitions = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > parallelism
        else df.repartition(*keys)
    )


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def is_small(df: DataFrame) -> bool:
    """Return whether the combined input files of `df` are small enough for a single task."""
    return (
        input_size_bytes(df) <= get_slice_rows(df.sparkSession) * _BYTES_PER_SLICE_ROW
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table with a flat schema fits the broadcast threshold when uncompressed."""
    max_bytes = get_broadcast_bytes(table.sparkSession)
    if input_size_bytes(table) > max_bytes:
        return False
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    (uncompressed_bytes,) = table.agg(
        F.sum(sum(string_sizes, start=F.lit(8 * (len(table.columns) + 1))))
    ).first()
    return (uncompressed_bytes or 0) <= max_bytes


def input_size_bytes(df: DataFrame) -> int:
    """Estimate the input size from existing plan statistics. Spark treats unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
