"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus_table
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.mixing import plan_mix
from footfall.llm.neighbours import PermutationIndex
from footfall.llm.packing import pack_pieces
from footfall.llm.pii import PiiModel
from footfall.llm.pii_candidates import PII_TYPES
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality import QualityModel, document_statistics
from footfall.llm.simhash import find_near_duplicates
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.token_rollup import TokenRollup, count_tokens, to_insert_deltas
from footfall.llm.tokenizing import tokenizer_file
from footfall.llm.toxicity import ToxicityModel
from footfall.runtime.scratch import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

MIX_PARAMS = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
SEQUENCE_LENGTH = 4096


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_PARAMS).drop(
        "row_hash"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences, with a checksum of its token ids."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the production settings, and add a checksum of each piece's token ids."""
    pieces = pack_pieces(
        docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_LENGTH, end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return each document's position and checksum."""
    path = output_dir or f"{create_scratch_dir(spark, 'tokens')}/blocks"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count documents, tokens and bytes by source, language and tokenizer.

    When `output_dir` is reused, each `data_dir` is ingested only once.
    """
    rollup = TokenRollup(spark, output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    rollup.commit(
        f"insert {data_dir}",
        to_insert_deltas(count_tokens(docs, tokenizer_file(BYTE_TOKENIZER))),
    )
    return rollup.totals()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and whether it is rejected as toxic."""
    return train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model. Labels are binary, so toxic examples are split into mild, moderate and severe."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return ToxicityModel.fit(
        read_corpus_table(spark, data_dir, "documents"), labels, divide_into=3
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. A quarter of them are held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    statistics = document_statistics(read_corpus_table(spark, data_dir, "documents"))
    scores = QualityModel.fit(statistics, labels).score(statistics)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("INT(score >= 0.7) AS predicted"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring ASCII case."""
    dedup_results = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id reachable via edges of Hamming distance at most 4."""
    dedup_results = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), **NEAR_DEDUP_PARAMS
    )
    return dedup_results.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans in standard formats."""
    detections = PiiModel.fit(generate_synthetic_examples(spark)).find(
        read_corpus_table(spark, data_dir, "documents")
    )

    def filter_spans(kind: str, condition: str) -> str:
        return f"FILTER(spans, span -> span.kind = '{kind}' AND {condition})"

    def format_spans(condition: str) -> Column:
        by_kind = (
            f"CONCAT({', '.join(filter_spans(kind, condition) for kind in PII_TYPES)})"
        )
        return F.expr(
            f"ARRAY_JOIN(TRANSFORM({by_kind}, span -> CONCAT_WS(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        F.expr(f"BIGINT(SIZE({filter_spans(kind, 'span.is_base')})) AS n_{kind}")
        for kind in PII_TYPES
    ]
    digest = F.sha2(format_spans("span.is_base"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans("TRUE").alias("spans")
    )
