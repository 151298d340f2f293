"""Pack documents into fixed-length training sequences by concatenating and chunking them.

The first pass tokenizes each partition and records each document's offset within it.
A prefix sum over the partition totals converts these to offsets in a global token stream.
The second pass splits the stream at multiples of the sequence length. Neither pass shuffles text or token ids.
"""

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import doc_id, text_or_empty
from footfall.llm.prefix_sums import partition_offsets
from footfall.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    flat_bytes,
    map_partitions,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from footfall.llm.tokenizing import BATCH_BYTES, Vocabulary
from footfall.runtime.scratch import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_pieces(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, producing one row per piece.

    Returns `doc_id`; `start` and `length`, the piece's range within the document's `doc_tokens` tokens,
    which end with `end_id`; `sequence_id` and `offset`, its position in the output; and `ids`, as
    little-endian unsigned 32-bit integers. Every sequence but the last is full.

    Documents are packed in the partition order of `docs`, so sort or shuffle first to control
    the order. Null or empty text yields only `end_id`, and long text spans as many sequences
    as needed. Every row is packed, including duplicate rows and those with a duplicate or null
    doc_id. Other columns are ignored. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequences must hold at least one token")
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    id_type = vocabulary.id_type(end_id)
    tokenized = materialize(_tokenize(docs, vocabulary, end_id))
    partition_starts = partition_offsets(tokenized, "part", "doc_tokens")

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            doc_lengths = batch["doc_tokens"].to_numpy()
            doc_starts = (
                partition_starts[batch["part"].to_numpy()]
                + batch["position"].to_numpy()
            )
            first_sequence_ids = doc_starts // sequence_length
            piece_counts = (
                (doc_starts + doc_lengths - 1) // sequence_length
                - first_sequence_ids
                + 1
            )
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
            piece_starts = np.maximum(
                doc_starts[doc_indices], sequence_ids * sequence_length
            )
            piece_ends = np.minimum(
                (doc_starts + doc_lengths)[doc_indices],
                (sequence_ids + 1) * sequence_length,
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_ends - piece_starts,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": to_binary_array(
                    flat_bytes(batch["ids"])[0].view(id_type).astype("<u4"),
                    sizes_to_offsets(piece_ends - piece_starts),
                ),
            }

    return map_partitions(tokenized, split_documents, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: `sequence_id`, `n_tokens`, ordered `boundaries` and `ids`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    boundaries = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    padded_ids = F.concat(ids, padding).alias("ids")
    return sequences.select(
        "sequence_id", "n_tokens", boundaries.alias("boundaries"), padded_ids
    )


def _tokenize(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        position = 0
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            ids, offsets = vocabulary.encoder().encode_with_end(batch["text"], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "part": np.full(batch.num_rows, TaskContext.get().partitionId()),
                "position": position + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            position += len(ids)

    schema = "doc_id long, part long, position long, doc_tokens long, ids binary"
    return map_partitions(
        docs.select(doc_id(), text_or_empty()), tokenize_partition, schema
    )
