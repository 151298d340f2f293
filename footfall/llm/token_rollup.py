"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The totals are additive, so only changed documents are processed: an insert adds their counts,
a delete subtracts them, and an update does both. A full recount is never needed.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.corpus import doc_id, text_or_empty
from footfall.llm.tasks import (
    Batches,
    Columns,
    flat_bytes,
    map_partitions,
    slice_batches,
)
from footfall.llm.tokenizing import BATCH_BYTES, Vocabulary
from footfall.sources.warehouse import Warehouse

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("documents", "tokens", "text_bytes")

_TOTALS_TABLE = "token_totals"
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, documents long, tokens long, text_bytes long"
_BATCHES_TABLE = "token_batches"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the doc_id, rollup keys and measures of each row. The result can be used directly as insert deltas.

    A null or empty text counts as a document with zero tokens, and long texts are not truncated.
    Null sources and languages are valid keys. Rows are not deduplicated, and doc_id may be null.
    Other columns are ignored. Empty input returns no rows.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            _, offsets = vocabulary.encoder().encode(batch["text"])
            sizes = {
                "tokens": np.diff(offsets),
                "text_bytes": np.diff(flat_bytes(batch["text"])[1]),
            }
            yield {name: batch[name] for name in ("doc_id", "source", "lang")} | sizes

    texts = docs.select(
        doc_id(),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        text_or_empty(),
    )
    counts = map_partitions(
        texts,
        count_partition,
        "doc_id long, source string, lang string, tokens long, text_bytes long",
    )
    constants = {
        "tokenizer_version": F.lit(vocabulary.version),
        "documents": F.lit(1).cast("long"),
    }
    return counts.withColumns(constants).select("doc_id", *KEYS, *MEASURES)


def to_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents by negating the counts they were inserted with."""
    return counts.select(
        *KEYS, *[(-F.col(measure)).alias(measure) for measure in MEASURES]
    )


def to_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents."""
    return counts.select(*KEYS, *MEASURES)


def to_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose text, count, source, language or tokenizer has changed."""
    return to_delete_deltas(before).unionByName(to_insert_deltas(after))


class TokenRollup:
    """Token totals persisted under `root`, or kept for the lifetime of the application if `root` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._warehouse = Warehouse.at(spark, root)
        with self._warehouse.transaction() as transaction:
            transaction.create_if_absent(
                _TOTALS_TABLE, StructType.fromDDL(_TOTALS_SCHEMA)
            )

    def totals(self) -> DataFrame:
        """Return one row per source, language and tokenizer version that has documents."""
        return self._warehouse.read(_TOTALS_TABLE)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False without reading them if `batch_id` was already applied.

        The new totals and the batch id are committed atomically, so a job that fails at any point
        can safely retry the batch. A batch that deletes more than was inserted raises ValueError
        and is rolled back.
        """
        with self._warehouse.transaction() as transaction:
            applied_batch_ids = transaction.notes.get(_BATCHES_TABLE, [])
            if batch_id in applied_batch_ids:
                return False
            combined = transaction.read(_TOTALS_TABLE).unionByName(
                deltas.select(*KEYS, *MEASURES)
            )
            sums = combined.groupBy(*KEYS).agg(
                *[F.zeroifnull(F.sum(measure)).alias(measure) for measure in MEASURES]
            )
            transaction.replace(
                _TOTALS_TABLE,
                sums.filter(" OR ".join(f"{measure} != 0" for measure in MEASURES)),
            )
            is_invalid = (F.least(*MEASURES) < 0) | (F.col("documents") == 0)
            if (
                invalid_row := transaction.read(_TOTALS_TABLE)
                .filter(is_invalid)
                .first()
            ):
                raise ValueError(
                    f"batch {batch_id} deletes what was never inserted: {invalid_row.asDict()}"
                )
            transaction.notes[_BATCHES_TABLE] = [*applied_batch_ids, batch_id]
        return True
