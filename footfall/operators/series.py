"""Daily time series. A series has at most one row per day, so window size is bounded by the number of days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window(keys: Sequence[Column | str], day_column: str) -> WindowSpec:
    """Return a date-ordered window per series. Range frames count calendar days: `rangeBetween(-6, 0)` is a week."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(day_column))


def aggregate_consecutive_days(
    df: DataFrame, keys: Sequence[str], day_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per series and maximal run of consecutive days: first_date, last_date, days, `aggregates`."""
    # Gaps and islands: the date minus the row number is constant within a run.
    run_id = F.unix_date(day_column) - F.row_number().over(
        date_ordered_window(keys, day_column)
    )
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(day_column).alias("first_date"),
            F.max(day_column).alias("last_date"),
            F.count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("_run")
    )
