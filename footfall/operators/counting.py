"""Summarize the row counts of multiple tables in a single report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.keyed import union_all


def count_table_rows(
    tables: dict[str, dict[str, DataFrame]], label_col: str
) -> DataFrame:
    """Return one row per outer key (in `label_col`) with a count column per inner key. Empty tables count as 0."""
    counts = [
        df.selectExpr(
            f"'{label}' AS {label_col}", f"'{column}' AS _column", "COUNT(*) AS _count"
        )
        for label, dfs_by_column in tables.items()
        for column, df in dfs_by_column.items()
    ]
    count_columns = dict.fromkeys(
        column for dfs_by_column in tables.values() for column in dfs_by_column
    )
    pivot_exprs = [
        F.expr(f"SUM(IF(_column = '{name}', _count, 0))").alias(name)
        for name in count_columns
    ]
    return union_all(counts).groupBy(label_col).agg(*pivot_exprs)
