"""Order statistics of short arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentile_of_sorted(values: Column | str, percent: int) -> Column:
    """Return the nearest-rank percentile of n ascending values, at rank ceil(percent * n / 100), or null if empty."""
    return F.get(values, F.ceil(F.size(values) * percent / 100).cast("int") - 1)


def lower_median(values: Column | str) -> Column:
    return percentile_of_sorted(F.sort_array(values), 50)
