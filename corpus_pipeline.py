"""Turn raw documents into packed training sequences: filter toxic text, deduplicate, mix sources, and pack.

Each stage consumes the full output of the previous one. All but the last preserve the input schema,
including any extra columns. Every stage treats null text as an empty string, processes long texts
without truncation, allows nulls in any other column, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_corpus_table
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.mixing import mix_sources
from footfall.llm.queries import (
    MIX_PARAMS,
    NEAR_DEDUP_PARAMS,
    pack_with_checksums,
    train_toxicity_model,
)
from footfall.llm.simhash import drop_near_duplicates
from footfall.runtime.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in `sf_dir`. Duplicates get the same result."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep exactly one row per text, with the largest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash similarity. Keep exactly one row per cluster, with the smallest doc_id."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting each row zero to two times. Copies keep their doc_id."""
    return mix_sources(docs, **MIX_PARAMS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed sequences with their ids. Each copy of a document is packed independently."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
