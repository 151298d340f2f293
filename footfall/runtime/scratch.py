"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime.files import HadoopFileSystem
from footfall.runtime.sizing import is_small

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Compresses tables of IDs and timestamps much better than Spark's default Parquet codec.
HIGH_COMPRESSION_CODEC = "zstd"

# After this many distinct partition values, a write task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 8

_ACTIVE_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage. It is deleted when the active scope exits, or else on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/footfall-{purpose}-{uuid.uuid4().hex}"
    cleanup = HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    if scope := _ACTIVE_SCOPE.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_ACTIVE_SCOPE.reset, _ACTIVE_SCOPE.set(scope))
        yield


def materialize(
    df: DataFrame, codec: str | None = None, by: str | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint, but preserves column pruning and size statistics
    for downstream join planning. `codec` defaults to the session's compression codec. Set `by` to a
    low-cardinality partition column to enable partition pruning for filters on that column.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    if by is None:
        df.write.parquet(path, compression=codec)
        return spark.read.schema(df.schema).parquet(path)
    session = _partitioning_session(spark)
    _rebind_to_session(df, session).write.parquet(
        path, partitionBy=by, compression=codec
    )
    return _rebind_to_session(
        session.read.schema(df.schema).parquet(path), spark
    ).select(*df.columns)


def materialize_if_large(
    df: DataFrame, codec: str | None = None, by: str | None = None
) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df, codec, by)


def _partitioning_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings that avoid partitioning's memory overhead. Spark cannot set these per table.

    Write tasks keep one file open per partition value instead of sorting their rows. Read tasks scan
    one file each, so they get no more rows for a value than they would from an unpartitioned table.
    """
    overrides = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"footfall_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
