"""Key lookups on a large stored table, without shuffling that table.

The table is stored in small Parquet pages, sorted by a hash of its key. A small key set becomes a
pushed-down filter that lets the scan skip all other pages. A larger key set becomes a bounded-size
Bloom filter, which every task applies to the rows it reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize
from footfall.runtime.sizing import is_small

KEY_HASH = "key_hash"

MAX_LISTED_KEYS = 128

# The Bloom filter is broadcast as at most this many rows of two longs. More keys only raise the false positive rate.
BLOOM_WORDS = 2**22

_PAGE_ROWS = 200
_INITIAL_SCAN_ROWS = 8 * MAX_LISTED_KEYS


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(KEY_HASH, F.xxhash64(*keys))


def sorted_for_probing(rows: DataFrame, day_column: str | None) -> DataFrameWriter:
    """Return a writer that sorts rows by their key hash so `probe` can skip most pages. A hot key spans many files.

    Page skipping works per file, so a large table without a day column is sorted within partitions, with no shuffle.
    """
    sort_columns = [day_column, KEY_HASH] if day_column else [KEY_HASH]
    if is_small(rows):
        partitioned_df = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, sort_columns[0]
        )
    elif day_column:
        partitioned_df = rows.repartitionByRange(
            *sort_columns, F.xxhash64(*rows.columns)
        )
    else:
        partitioned_df = rows
    return partitioned_df.sortWithinPartitions(*sort_columns).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )


def probe(stored_df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return all stored rows matching `lookup_keys`, possibly along with all rows of a few false positive keys.

    `lookup_keys` must have exactly the columns used to compute the stored hash, in the same order.
    """
    if not stored_df.inputFiles():
        return stored_df
    hashes_df = with_key_hash(lookup_keys, lookup_keys.columns).select(KEY_HASH)
    key_hashes = _collect_key_hashes(hashes_df)
    if len(key_hashes) <= MAX_LISTED_KEYS:
        # Use OR-ed equality predicates: a long IN list is pushed down to Parquet only as a min/max range.
        return stored_df.filter(
            " OR ".join(f"{KEY_HASH} = {key_hash}L" for key_hash in key_hashes)
            or "false"
        )

    word_index = F.expr(f"{KEY_HASH} & {BLOOM_WORDS - 1}")
    bit_mask = F.expr(
        " | ".join(
            f"SHIFTLEFT(1L, INT(SHIFTRIGHT({KEY_HASH}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = materialize(
        hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) == bit_mask
    )
    return stored_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _collect_key_hashes(hashes_df: DataFrame) -> set[int]:
    """Collect all distinct hashes, or a subset larger than MAX_LISTED_KEYS.

    The first rows are usually enough to decide, which avoids a full `distinct()`.
    """
    rows = hashes_df.take(_INITIAL_SCAN_ROWS)
    if len(rows) == _INITIAL_SCAN_ROWS and len(set(rows)) <= MAX_LISTED_KEYS:
        rows = hashes_df.distinct().take(MAX_LISTED_KEYS + 1)
    return {key_hash for (key_hash,) in rows}
