"""Read input tables with explicit schemas. Each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import SCHEMAS

MAX_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, whole_backlog: bool = False
) -> DataFrame:
    """Stream the table's existing and newly added files, oldest first.

    Each micro-batch reads at most MAX_BATCH_BYTES of pending files, or all of them if `whole_backlog` is set.
    """
    rate_limit_options = (
        {} if whole_backlog else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(SCHEMAS[table]).options(**rate_limit_options)
    # The file source requires a literal path to be a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{table}.{{parquet}}")
