"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row row_hash size copies copy group content digest fingerprint spans span kept place part position"
    " ids rank score verdict label grade tokens documents vector shard found has_digit _run _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = (
        "ba",
        "do",
        "ke",
        "li",
        "mu",
        "né",
        "or",
        "sa",
        "ti",
        "un",
        "ve",
        "the",
    )
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        token + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for token in tokens
    ).strip()


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_plain_documents(count: int = 60) -> list[tuple]:
    return [
        make_document(
            n, generate_text(n, 5 + n * 37 % 300), f"s{n % 5}", ("en", "de")[n % 2]
        )
        for n in range(count)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    duplicate_row = make_document(1007, generate_text(1007, 40))
    return [
        *make_plain_documents(30),
        make_document(1000, None),
        make_document(1001, "", source=None),
        make_document(1002, " \t\r\n\x0b\x0c", lang=None),
        make_document(1003, generate_text(1003, 170_000)),
        make_document(
            1004,
            "ÀB 😀 İstanbul ΟΔΟΣ 漢字\x00 é <|endoftext|> it's  12 ...",
            source="é",
        ),
        make_document(1005, "Two Words"),
        make_document(1006, "two wORDS"),
        duplicate_row,
        duplicate_row,
        make_document(1007, generate_text(2007, 50)),
        make_document(None, generate_text(3000, 60)),
        make_document(None, generate_text(3001, 60)),
        make_document(None, None, None, None),
        make_document(-5, "x" * 5000),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )
