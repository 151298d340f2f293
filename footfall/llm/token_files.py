"""Write and read a corpus as compressed token ids.

The files are Parquet with one row per block, so they work on any storage that Spark supports and
a retried task leaves no partial output. Each row holds the range-coded ids of whole, consecutive
documents (see `range_coder`), their `doc_ids` and `lengths`, its doc_id range partition (`part`),
and its token offset within that partition (`position`). Blocks can be decoded independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import doc_id, text_or_empty
from footfall.llm.prefix_sums import partition_offsets
from footfall.llm.range_coder import CorruptBlockError, decode_block, encode_block
from footfall.llm.tasks import (
    LARGE_ROW_OPTIONS,
    Batches,
    Columns,
    to_binary_array,
    map_partitions,
    sizes_to_offsets,
    slice_batches,
)
from footfall.llm.tokenizing import BATCH_BYTES, Vocabulary

_BLOCK_SCHEMA = "part long, position long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"

# Disable Parquet compression because the blocks are already compressed.
_WRITE_OPTIONS = {"compression": "none", **LARGE_ROW_OPTIONS}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = BATCH_BYTES,
) -> None:
    """Write each text's token ids, followed by `end_id`, to the new directory `path` in ascending doc_id order.

    A block holds documents with up to `block_bytes` of text, and a longer text gets its own block.
    A null or empty text is encoded as just `end_id`. Every row is written: null doc_ids sort first,
    and duplicate doc_ids are ordered by text. Other columns are ignored. Empty input produces a
    directory with no blocks.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    alphabet_size = max(vocabulary.size, end_id + 1)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        position = 0
        for batch in slice_batches(batches, "text", block_bytes):
            ids, offsets = vocabulary.encoder().encode_with_end(batch["text"], end_id)
            yield {
                "part": [TaskContext.get().partitionId()],
                "position": [position],
                "n_ids": [len(ids)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [np.diff(offsets)],
                "block": [encode_block(ids, alphabet_size)],
            }
            position += len(ids)

    sorted_df = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_partitions(sorted_df, encode_partition, _BLOCK_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA)
        .option("parquet.page.verify-checksum.enabled", True)
        .parquet(path)
    )
    partition_starts = partition_offsets(blocks, "part", "n_ids")

    def decode_row(row: pa.StructScalar) -> Columns:
        ids = decode_block(row["block"].as_py())
        lengths = row["lengths"].values.to_numpy()
        offsets = sizes_to_offsets(lengths)
        if offsets[-1] != len(ids):
            raise CorruptBlockError(
                "the documents' lengths don't add up to their block"
            )
        return {
            "doc_id": row["doc_ids"].values,
            "start": partition_starts[row["part"].as_py()]
            + row["position"].as_py()
            + offsets[:-1],
            "n_tokens": lengths,
            "ids": to_binary_array(ids, offsets),
        }

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        return (decode_row(row) for batch in batches for row in batch.to_struct_array())

    return map_partitions(
        blocks, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
