import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import assemble_sequences, pack_pieces
from footfall.llm.queries import WORD_TOKENIZER, packed_sequences
from footfall.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import read_rows


def expected_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows, partitions=5))
    pieces = (
        pack_pieces(docs_df, tokenizer_file(WORD_TOKENIZER), 100, 2)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    position, reassembled = 0, []
    for piece in pieces:
        assert (
            divmod(position, 100) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= 100 - piece.offset
        )
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reassembled[-1][0],
            len(reassembled[-1][2]),
        )
        reassembled[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    expected = [
        (row[0], len(ids), *ids)
        for row, ids in zip(rows, expected_token_ids([row[1] for row in rows]))
    ]
    assert Counter(
        (doc_id, num_tokens, *ids) for doc_id, num_tokens, ids in reassembled
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("words", "stored"),
    [(3, [4]), (5, [12]), (19, [12, 8]), (20, [12, 12]), (23, [12, 12])],
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, words, stored):
    pieces_df = pack_pieces(
        make_documents_df(spark, [make_document(1, "a " * words)], 1),
        tokenizer_file(WORD_TOKENIZER),
        12,
        70_000,
    )
    sequences = (
        assemble_sequences(pieces_df, 12, pad_id=7).orderBy("sequence_id").collect()
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert [len(row.ids) // 4 for row in sequences] == stored
    assert ids[words:] == [70_000] + [7] * (sum(stored) - words - 1)
    assert [row.boundaries[0].start for row in sequences] == [0, 12][: len(stored)]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            make_documents_df(spark, []), tokenizer_file(WORD_TOKENIZER), 8, 2
        ).count()
        == 0
    )


def test_sample_corpus_checksums_match_token_ids(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    token_ids_by_doc = dict(
        zip([row[0] for row in rows], expected_token_ids([row[1] for row in rows]))
    )
    pieces = packed_sequences(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
