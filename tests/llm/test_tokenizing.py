import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import tokenizing
from footfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from footfall.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpora import generate_text

SPACES_AND_ACCENTS = " \n\t\r  \u0085̸́\x00\x1c"
EDGE_CASE_FRAGMENTS = [
    *"aZéÉßÿ×÷Σİ9'.,!?*$<|>漢😀",
    *SPACES_AND_ACCENTS,
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    "word",
]


@cache
def both_ways(name: str, add_prefix_space: bool = False) -> tuple[Encoder, Tokenizer]:
    definition = json.loads(Path(tokenizer_file(name)).read_text())
    if add_prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(definition), np.dtype("<u2")), Tokenizer.from_str(
        json.dumps(definition)
    )


def assert_same_ids(
    encoder: Encoder, reference_tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        max_size=8,
    )
)
def test_splitting_texts_into_fragments_preserves_token_ids(name, texts):
    assert_same_ids(*both_ways(name), texts)


def test_context_dependent_tokenizer_encodes_unsplit_texts():
    assert_same_ids(
        *both_ways(BYTE_TOKENIZER, add_prefix_space=True), ["One, two.\nThree four", ""]
    )


def test_full_fragment_cache_stays_bounded_and_correct(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_FRAGMENTS", 40)
    encoder, reference_tokenizer = both_ways(WORD_TOKENIZER)
    for seed in range(8):
        assert_same_ids(encoder, reference_tokenizer, [generate_text(seed, 300)])
    assert len(encoder._known) <= 40
