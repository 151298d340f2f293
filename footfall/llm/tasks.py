"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.corpus import text_or_empty
from footfall.runtime.files import HadoopFileSystem
from footfall.runtime.scratch import get_shared_dir

# Vectorized code needs about 20x its input size in working memory, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 2**20

# For megabyte-sized rows: the Parquet writer must check its buffer size after every row, and a reader
# holds a whole row group in memory.
LARGE_ROW_OPTIONS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}

_ARCHIVE = "footfall-tasks.zip"

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, object]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield dicts mapping `schema` columns to arrays or lists."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Return a struct column that applies `func` to each batch of texts in `docs`. Null texts are treated as empty."""
    _ship_library(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"text": texts})], "text")
        results = [
            pa.RecordBatch.from_pydict(
                func(chunk["text"]), arrow_schema
            ).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(process_texts, return_type)(text_or_empty())


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `target_bytes` of a string or binary column each. Rows are never split."""
    for batch in batches:
        for start, end in chunk_by_size(
            np.diff(flat_bytes(batch[column])[1]), target_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) index ranges whose sizes sum to at most `limit`. An oversized item gets its own chunk."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], offsets - np.int64(offsets[0])


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose values are the bytes of `items` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to current and future executors so that it need not be installed on them."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("footfall"), "footfall"):
            zip_file.writestr(name, source)
    staging_dir = f"{get_shared_dir(spark)}/footfall-code-{uuid.uuid4().hex}"
    fs = HadoopFileSystem(spark, staging_dir)
    fs.make_temporary_folder(staging_dir)
    fs.write(f"{staging_dir}/{_ARCHIVE}", archive.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(f"{staging_dir}/{_ARCHIVE}"))


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{path}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{path}/{child.name}", child.read_bytes()
