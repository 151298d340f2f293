"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library.

A few frequent words make up most of a corpus, and the library spends microseconds on each
occurrence. Texts are therefore pre-split at boundaries where the tokenizer is known to split too,
and each distinct fragment is tokenized only once. The ids match those of the unsplit text.
"""

import codecs
import json
import os
import re
import uuid
from array import array
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.tasks import to_binary_array, flat_bytes

# Bytes of text to encode per batch. Larger batches have a higher share of duplicate words.
BATCH_BYTES = 2**23

# Together these limit each Python worker's fragment cache to about 50 MB.
MAX_KNOWN_FRAGMENTS = 1_500_000
MAX_CACHEABLE_BYTES = 32

# Splits like the built-in byte-level pattern, but drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

_PUNCTUATION = '.,!?"#$%&*'

# UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7\x00-\x7f\xc0-\xff])++")

# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. Its file only needs to exist on the driver."""

    version: str
    size: int
    _definition: Broadcast
    _use: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load and broadcast a tokenizer file. `version` combines its name and content hash, so edits change it."""
        definition = Path(path).read_text(encoding="utf-8")
        version = f"{Path(path).stem}@{sha256(definition.encode()).hexdigest()[:12]}"
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            version, size, spark.sparkContext.broadcast(definition), uuid.uuid4().hex
        )

    def id_type(self, end_id: int = 0) -> np.dtype:
        """Return the narrowest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2" if max(self.size - 1, end_id) < 2**16 else "<u4")

    def encoder(self) -> "Encoder":
        """Return the encoder for use in a task. It is reused by consecutive tasks of the same job on a worker."""
        cache = _encoder_cache(self._use)
        if not cache:
            cache.append(Encoder(self._definition.value, self.id_type()))
        return cache[0]


class Encoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, without truncation."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _splits_at_words(config)
        self._lowers = {"type": "Lowercase"} in _flatten_stage(config["normalizer"])
        self._drops_spaces = _WORD_PRETOKENIZER in _flatten_stage(
            config["pre_tokenizer"]
        )
        self._id_type = id_type
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offsets into them."""
        data, text_offsets = flat_bytes(texts)
        is_split = _word_ends(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        fragments = to_binary_array(data, splits).dictionary_encode()
        text_starts = np.searchsorted(splits, text_offsets)
        del is_split, splits
        ids, offsets = flat_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return ids.view(self._id_type), offsets[text_starts] // self._id_type.itemsize

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `end_id` to each text's ids."""
        ids, offsets = self.encode(texts)
        upcast_ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return np.insert(upcast_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, tokenizing cache misses and updating the cache."""
        matches = pc.index_in(self._known, fragments)
        indices = np.full(len(fragments), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = fragments.take(misses)
        new_ids = pa.array(
            map(self._tokenize, uncached.to_numpy(zero_copy_only=False)), pa.binary()
        )
        ids = pa.concat_arrays([self._known_ids, new_ids]).take(indices)

        # When the cache is full, evict the newest entries, since frequent words tend to be cached early.
        cacheable = pc.indices_nonzero(
            pc.less_equal(pc.binary_length(uncached), MAX_CACHEABLE_BYTES)
        )[: MAX_KNOWN_FRAGMENTS // 4]
        max_retained = MAX_KNOWN_FRAGMENTS - len(cacheable)
        self._known = pa.concat_arrays(
            [self._known[:max_retained], uncached.take(cacheable)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:max_retained], new_ids.take(cacheable)]
        )
        return ids

    def _tokenize(self, fragment: bytes) -> bytes:
        """Tokenize one fragment. Plain words skip pre-tokenization and go straight to the model, which is 3x faster."""
        if self._may_cut and _PLAIN_WORD.fullmatch(fragment):
            word = fragment.decode().lower().encode() if self._lowers else fragment
            symbols = codecs.charmap_decode(
                word.lstrip() if self._drops_spaces else word, None, _BYTE_SYMBOLS
            )[0]
            ids = [token.id for token in self._tokenizer.model.tokenize(symbols)]
        else:
            ids = self._tokenizer.encode(
                fragment.decode(errors="replace"), add_special_tokens=False
            ).ids
        return array(self._id_type.char, ids).tobytes()


@lru_cache(maxsize=1)
def _encoder_cache(use: str) -> list[Encoder]:
    """Return the cache slot for the key `use`. Each worker caches only the latest job's encoder."""
    return []


def _word_ends(data: np.ndarray, chunk_size: int = 2**16) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions where whitespace or punctuation directly follows a word.

    Only unambiguous boundaries are marked. Any others stay inside a longer fragment.
    """
    is_split = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - 2, chunk_size):
        chunk = data[start : start + chunk_size + 2]
        lead, previous, current = chunk[:-2], chunk[1:-1], chunk[2:]
        after_letter = ((previous | 0x20) - ord("a") < 26) | (lead == 0xC3) & (
            previous != 0x97
        ) & (previous != 0xB7)
        after_printable = (previous - ord("!") < 94) | (lead - 0xC3 < 29)
        is_space = (current == ord(" ")) | (current == ord("\n"))
        is_punctuation = np.logical_or.reduce(
            [current == byte for byte in _PUNCTUATION.encode()]
        )
        is_split[start + 2 : start + len(chunk)] = (
            after_printable & is_space | after_letter & is_punctuation
        )
    return is_split


def _splits_at_words(config: dict) -> bool:
    """Return whether every tokenizer step is known to be unaffected by splitting at `_word_ends` boundaries."""

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_split_safe(token: dict) -> bool:
        uses_context = any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        return not (
            uses_context
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n" + _PUNCTUATION)
        )

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
    first, *rest = _flatten_stage(config["pre_tokenizer"]) or [{"type": None}]
    splits_bytes = (
        is_plain_byte_level(first) and first.get("use_regex", True) and not rest
    )
    splits_words = (
        first == _WORD_PRETOKENIZER and len(rest) == 1 and is_plain_byte_level(rest[0])
    )
    return (
        (splits_bytes or splits_words)
        and all(
            step in safe_normalizers for step in _flatten_stage(config["normalizer"])
        )
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _flatten_stage(stage: dict | None) -> list[dict]:
    return (
        (stage.get("normalizers") or stage.get("pretokenizers") or [stage])
        if stage
        else []
    )
