"""Exact deduplication, aggregated in three stages so that no task processes every duplicate of a text.

Each partition first combines its own duplicates. The partial results are then aggregated by
(digest, salt), and only one row per salt reaches the global stage. Every stage groups by the
full content as well as the digest, so hash collisions never produce false duplicates.

A text with a unique digest needs no comparison. A first pass records the duplicate digests in
a size-bounded bitmap, and all other texts skip the shuffles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import doc_id, filter_by_decisions, row_hash, text_or_empty
from footfall.llm.tasks import Batches, Columns, map_partitions, slice_batches
from footfall.runtime.scratch import materialize

# 32 MB. A saturated bitmap only adds false positives, which cost extra comparisons.
MAX_BITMAP_BITS = 2**28

# Bytes of text a task buffers for comparison before it flushes its partial aggregates.
MAX_LOCAL_BYTES = 2**25

Digest = Callable[[bytes], bytes]

# Member rows have null content and size 0. Partial aggregate rows carry the content and group size.
_LOCAL_GROUP_SCHEMA = "doc_id long, row_hash long, row long, digest binary, group long, size long, content binary"


def sha256_digest(content: bytes) -> bytes:
    return sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Digest = sha256_digest
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark each group's largest doc_id as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `row_hash` for each row.

    Null text is treated as empty, and long texts are compared in full. A null doc_id sorts lowest.
    Duplicate rows are counted individually, and exactly one row per group is kept even if several
    share the largest doc_id. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select(doc_id(), text_or_empty(), row_hash())
    combined = materialize(
        _combine_locally(
            texts, _build_duplicate_bitmap(texts.select("text"), digest), digest
        )
    )
    candidate = F.struct("doc_id", "row_hash", "row")

    salted = combined.filter("size > 0").groupBy(
        "digest", F.pmod(F.xxhash64("group"), F.lit(salts)), "content"
    )
    salted_groups = salted.agg(
        F.max(candidate).alias("best"),
        F.sum("size").alias("size"),
        F.collect_list("group").alias("groups"),
    )
    window = Window.partitionBy("digest", "content")
    global_groups = salted_groups.withColumns(
        {"best": F.max("best").over(window), "size": F.sum("size").over(window)}
    )

    members = combined.filter("size = 0").drop("size", "content")
    compared = members.join(
        global_groups.select(F.explode("groups").alias("group"), "best", "size"),
        "group",
    )
    unique = members.filter(F.isnull("group")).withColumns(
        {"best": candidate, "size": F.lit(1)}
    )
    return compared.unionByName(unique).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "size AS group_size",
        "row = best.row AS kept",
        "digest",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the full rows of `docs` that `find_exact_duplicates` marks as kept."""
    return filter_by_decisions(docs, find_exact_duplicates(docs))


@dataclass(slots=True)
class _LocalGroup:
    number: int
    digest: bytes
    best: tuple
    size: int = 0


def _combine_locally(
    texts: DataFrame, duplicate_bitmap: bytes, digest: Digest
) -> DataFrame:
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(duplicate_bitmap)

    def groups_to_columns(groups: dict[bytes, _LocalGroup]) -> Columns:
        rows = [
            (*group.best[1:], group.digest, group.number, group.size, text)
            for text, group in groups.items()
        ]
        return dict(
            zip(
                ("doc_id", "row_hash", "row", "digest", "group", "size", "content"),
                zip(*rows),
            )
        )

    def combine_partition(batches: Batches) -> Iterator[Columns]:
        bitmap = np.frombuffer(broadcast_bitmap.value, np.uint8)
        row_counter = count(TaskContext.get().partitionId() << 33)
        groups: dict[bytes, _LocalGroup] = {}
        buffered_bytes = 0
        for batch in slice_batches(batches, "text"):
            contents = _lowercase_text_bytes(batch)
            digests = list(map(digest, contents))
            bit_indices = _leading_bits(digests) % (8 * len(bitmap))
            doc_ids = batch["doc_id"].to_pylist()
            hashes = batch["row_hash"].to_pylist()
            row_ids = [next(row_counter) for _ in contents]
            group_ids = [None] * len(contents)
            for index in np.flatnonzero(
                bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1
            ):
                sort_key = (
                    doc_ids[index] is not None,
                    doc_ids[index],
                    hashes[index],
                    row_ids[index],
                )
                group = groups.setdefault(
                    contents[index],
                    _LocalGroup(row_ids[index], digests[index], sort_key),
                )
                buffered_bytes += 0 if group.size else len(contents[index]) + 400
                group.best, group.size, group_ids[index] = (
                    max(group.best, sort_key),
                    group.size + 1,
                    group.number,
                )
            members = {
                "doc_id": doc_ids,
                "row_hash": hashes,
                "row": row_ids,
                "digest": digests,
                "group": group_ids,
            }
            yield members | {
                "size": [0] * len(row_ids),
                "content": [None] * len(row_ids),
            }
            if buffered_bytes > MAX_LOCAL_BYTES:
                yield groups_to_columns(groups)
                groups, buffered_bytes = {}, 0
        if groups:
            yield groups_to_columns(groups)

    return map_partitions(texts, combine_partition, _LOCAL_GROUP_SCHEMA)


def _build_duplicate_bitmap(texts: DataFrame, digest: Digest) -> bytes:
    """Build a bitmap with a bit set for every digest that occurs more than once."""

    def compute_keys(batches: Batches) -> Iterator[Columns]:
        return (
            {"key": _leading_bits(list(map(digest, _lowercase_text_bytes(batch))))}
            for batch in slice_batches(batches, "text")
        )

    duplicate_keys = materialize(
        map_partitions(texts, compute_keys, "key long")
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    num_bits = min(MAX_BITMAP_BITS, 64 * (duplicate_keys.count() + 1))
    by_word = duplicate_keys.groupBy(F.expr(f"key % {num_bits} DIV 64 AS word"))
    words = by_word.agg(
        F.expr("BIT_OR(SHIFTLEFT(1L, INT(key % 64))) AS marks")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[words["word"].to_numpy()] = words["marks"].to_numpy()
    return bitmap.tobytes()


def _lowercase_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()


def _leading_bits(digests: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(digest[:7]) for digest in digests], np.int64)
