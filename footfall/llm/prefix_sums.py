"""Two-pass prefix sums: per-partition totals first, then running sums within each partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **terms: Column,
) -> DataFrame:
    """Add an exclusive prefix sum per group for each of `terms`. Null keys form their own group.

    Rows are range-partitioned by (keys, order_by), so a large group spans as many partitions as it needs.
    Only one total per partition and group is combined in a single task. Spark samples the range boundaries
    randomly, so the partitioned rows are materialized before the two passes read them.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    materialized = materialize(
        partitioned.withColumn(
            "_run", F.struct(*keys, F.spark_partition_id().alias("_range"))
        )
    )

    preceding = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*[f"_run.{key}" for key in keys])
        .orderBy("_run._range")
        .rowsBetween(*preceding)
    )
    totals = materialized.groupBy("_run").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    offsets = totals.select(
        "_run", *[F.sum(name).over(preceding_ranges).alias(name) for name in terms]
    )

    preceding_rows = (
        Window.partitionBy("_run").orderBy(*order_by).rowsBetween(*preceding)
    )
    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(term).over(preceding_rows))
        for name, term in terms.items()
    }
    return materialized.join(offsets, "_run").withColumns(sums).drop("_run")


def partition_offsets(df: DataFrame, partition_col: str, size_col: str) -> np.ndarray:
    """Return the sum of `size_col` over preceding partitions, by partition id. Collects one total per partition."""
    totals = dict(df.groupBy(partition_col).agg(F.sum(size_col)).collect())
    return np.cumsum(
        [totals.get(i - 1, 0) for i in range(max(totals, default=0) + 1)],
        dtype=np.int64,
    )
