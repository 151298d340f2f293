"""Lookup joins for data with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.keyed import join_on
from footfall.runtime.sizing import fits_broadcast

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def join_broadcast_or_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Like `join_salted`, but broadcast a materialized lookup table if its measured size is small enough."""
    if fits_broadcast(lookup):
        return join_on(df, F.broadcast(lookup), [key], "left")
    return join_salted(df, lookup, key, salt_by)


def join_salted(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left join to a lookup table with one row per key, using null-safe equality.

    Rows are salted by a hash of column `salt_by`. Each lookup row is replicated only to the salts present for its key.
    """
    num_salts = int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = join_on(salted.select(key, "_salt").distinct(), lookup, [key])
    return join_on(salted, salted_lookup, [key, "_salt"], "left").drop("_salt")
