import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.queries import BYTE_TOKENIZER, token_file_index
from footfall.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    make_plain_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows


def expected_documents(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    sorted_docs = sort_rows((row[0], row[1] or "") for row in rows)
    token_arrays = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in sorted_docs
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(sorted_docs, offsets, token_arrays)
    ]


def bits_per_id(ids: np.ndarray, alphabet_size: int) -> float:
    return 8 * len(encode_block(ids, alphabet_size)) / len(ids)


@pytest.mark.parametrize("count", [0, 1, 2, 508, 509, 510, 511, 512, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 50_257, MAX_ALPHABET])
def test_block_encoding_round_trips(count, alphabet):
    rng = np.random.default_rng(count + alphabet)
    runs = np.repeat(rng.integers(alphabet, size=count), rng.integers(1, 200, count))[
        :count
    ]
    for ids in (rng.integers(alphabet, size=count), runs, np.full(count, alphabet - 1)):
        assert np.array_equal(decode_block(encode_block(ids, alphabet)), ids)


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(0)
    order0_ids = rng.choice([3, 900, 40_000, 7], size=300_000)
    order1_ids = np.tile(rng.permutation(1024), 300)
    order2_ids = [1, 2]
    for _ in range(300_000):
        order2_ids.append((order2_ids[-1] + 7 * order2_ids[-2]) % 61)
    assert bits_per_id(order0_ids, 50_257) < 2.4
    assert bits_per_id(order1_ids, 50_257) < 0.5
    assert bits_per_id(np.array(order2_ids), 50_257) < 1


def test_detects_block_corruption():
    # The blocks are corrupted on purpose.
    block = encode_block(np.arange(40), 64)
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in (b"", block[:-1], *bit_flipped_blocks):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError, match="alphabet"):
        encode_block(np.array([5]), 5)


def test_edge_case_rows_round_trip_across_blocks_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_documents()
    path = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        path,
        tokenizer_file(BYTE_TOKENIZER),
        0,
        3000,
    )
    assert spark.read.parquet(path).count() > 5
    assert collect_sorted_rows(read_token_files(spark, path)) == expected_documents(
        rows
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(BYTE_TOKENIZER),
        0,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    valid_path = str(tmp_path / "sound")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        make_documents_df(spark, make_plain_documents(3)),
        valid_path,
        tokenizer_file(BYTE_TOKENIZER),
        0,
    )
    spark.read.parquet(valid_path).withColumn(
        "block", F.overlay("block", F.lit(b"junk"), 30)
    ).write.parquet(corrupt_path)
    with pytest.raises(PySparkException, match="checksum"):
        read_token_files(spark, corrupt_path).collect()


def test_sample_corpus_index_matches_tokenizer(spark, sample_dir):
    expected = [
        (*index_fields, zlib.crc32(ids))
        for *index_fields, ids in expected_documents(read_rows(sample_dir, "documents"))
    ]
    assert collect_sorted_rows(token_file_index(spark, sample_dir)) == expected
