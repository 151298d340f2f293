"""As-of join: match each row to the latest version in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import OrderedGroups
from footfall.runtime.scratch import materialize_if_large


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add a struct `output_col` holding the latest version with the same keys at or before each row's `time_col`.

    The struct is null if there is no match; null keys and timestamps never match. Both sides are unioned
    into one timeline per key and scanned once, which avoids joining each row to all earlier versions.
    """
    value_columns = [
        column for column in versions.columns if column not in (*keys, time_col)
    ]
    valid_versions = versions.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, F.struct(time_col, *value_columns).alias("_version")
    )
    # Versions have a null `_probe`, so they sort before probe rows with the same timestamp.
    probes = df.withColumn("_probe", F.xxhash64(*df.columns))
    timeline = materialize_if_large(
        probes.unionByName(valid_versions, allowMissingColumns=True)
    )
    forward_filled = OrderedGroups.of(
        timeline, keys, [time_col, "_probe"]
    ).with_running_max(output_col, F.col("_version"))
    return forward_filled.filter("_probe IS NOT NULL").drop("_probe", "_version")
