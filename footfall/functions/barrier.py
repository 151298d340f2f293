"""Optimizer barrier that prevents repeated evaluation of an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap `expression` in a single-row generator so that it is evaluated only once per row.

    Spark recursively inlines the definition of an ordinary column into the filters and join keys
    that reference it. It never inlines through a generator.
    """
    return F.explode(F.array(expression))
