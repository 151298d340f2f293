"""Read the corpus tables and apply per-document decisions to their rows.

Operators select only the columns they need and return narrow decision tables, so other columns
can have any name. `replicate_rows` joins the decisions back to the full rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize
from footfall.runtime.sizing import fits_broadcast, get_slice_rows

_KEY = ["row_hash", "id"]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_hash(extra_columns: Sequence[str] = ()) -> Column:
    """Hash doc_id, text and `extra_columns` to distinguish rows with a null or duplicate doc_id."""
    return F.xxhash64(doc_id(), text_or_empty(), *extra_columns).alias("row_hash")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `docs` marked as kept in `decisions` (doc_id, row_hash, kept).

    Only dropped or duplicate keys are joined. If their measured size fits a broadcast, no text is shuffled.
    """
    by_key = decisions.groupBy(*_join_key_columns(F.col("row_hash"))).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = materialize(by_key.filter("NOT kept OR rows > 1").drop("rows"))
    if fits_broadcast(flagged_keys):
        flagged_keys = F.broadcast(flagged_keys)
    keyed_docs = _with_join_key(docs, ())
    duplicate_keys = flagged_keys.filter("kept")
    filtered_docs = keyed_docs.join(flagged_keys, _KEY, "left_anti")
    if not duplicate_keys.isEmpty():
        filtered_docs = filtered_docs.union(
            _deduplicate_by_key(keyed_docs).join(duplicate_keys, _KEY, "left_semi")
        )
    return filtered_docs.select("row.*")


def replicate_rows(
    docs: DataFrame, decisions: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Replicate rows of `docs` per `decisions` (doc_id, row_hash, copies), in pseudorandom order, using one shuffle.

    If a row's copy count exceeds the per-task row limit, a second shuffle distributes its copies in batches.
    """
    by_key = decisions.filter("copies > 0").groupBy(
        *_join_key_columns(F.col("row_hash"))
    )
    copy_counts = materialize(by_key.agg(F.sum("copies").alias("copies")))
    batch_size = get_slice_rows(docs.sparkSession)
    selected_docs = _deduplicate_by_key(_with_join_key(docs, extra_columns)).join(
        copy_counts, _KEY
    )
    batches = selected_docs.withColumn(
        "first", F.expr(f"EXPLODE(SEQUENCE(1L, copies, {batch_size}L))")
    )
    if not copy_counts.filter(F.col("copies") > batch_size).isEmpty():
        batches = batches.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_KEY,
            "first",
        )
    replicated = batches.withColumn(
        "copy",
        F.expr(f"EXPLODE(SEQUENCE(first, LEAST(copies, first + {batch_size - 1})))"),
    )
    return replicated.sortWithinPartitions(F.xxhash64(*_KEY, "copy")).select("row.*")


def _join_key_columns(hash_col: Column) -> list[Column]:
    """Build non-null join keys so an equi-join matches every row. The hash still distinguishes a null doc_id from 0."""
    return [hash_col.alias("row_hash"), F.zeroifnull(doc_id()).alias("id")]


def _with_join_key(docs: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    return docs.select(
        *_join_key_columns(row_hash(extra_columns)), F.struct("*").alias("row")
    )


def _deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Keep the first row per key, ordered by the non-`text` columns as a string. Deduplicates map-side first."""
    row_number = F.row_number().over(
        Window.partitionBy(*_KEY).orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    return keyed_docs.withColumn("place", row_number).filter("place = 1").drop("place")
