"""Exact ranks and percentiles for groups of any size, computed from a histogram of the values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.keyed import join_on
from footfall.operators.ordered import OrderedGroups


def with_rank(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Rank each group's rows by a non-null numeric column, descending. Ties share a rank and leave a gap.

    `df` is read twice.
    """
    histogram = (
        df.groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_descending", -F.col(value_column))
    )
    cumulative_df = OrderedGroups.of(histogram, keys, ["_descending"]).with_running_sum(
        "_through", F.col("_rows")
    )
    ranks = cumulative_df.select(
        *keys,
        value_column,
        F.expr("CAST(_through - _rows + 1 AS INT)").alias(output_column),
    )
    return join_on(df, ranks, [*keys, value_column])


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percentiles: dict[str, int],
) -> DataFrame:
    """Return one row per group, where percentile p is the value at position ceil(p * n / 100) of its n sorted values.

    `histogram` has one row per group and value, with its frequency in `weight_column`; it is read twice.
    The weight and any additional columns are summed per group.
    """
    sum_columns = [
        column for column in histogram.columns if column not in (*keys, value_column)
    ]
    totals = histogram.groupBy(*keys).agg(F.sum(weight_column).alias("_total"))
    cumulative_df = OrderedGroups.of(histogram, keys, [value_column]).with_running_sum(
        "_through", F.col(weight_column)
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.expr(f"_through * 100 >= _total * {percentile}"), F.col(value_column)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        join_on(cumulative_df, totals, keys)
        .groupBy(*keys)
        .agg(*percentile_exprs, *[F.sum(c).alias(c) for c in sum_columns])
    )
