"""Language-agnostic text quality features based on characters, words, lines and repetition."""

import string

import numpy as np
import pyarrow as pa

from footfall.llm.tasks import flat_bytes
from footfall.llm.words import Words, mix64

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "letter": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "newline": b"\n",
    "stop": b".,;:?",
}
_CLASS_NAMES = [*_BYTE_CLASSES, "symbol"]
_EXPLICIT_BYTE_CLASSES = {
    byte: index
    for index, members in enumerate(_BYTE_CLASSES.values())
    for byte in members
}
_CLASS_OF_BYTE = np.array(
    [_EXPLICIT_BYTE_CLASSES.get(byte, len(_BYTE_CLASSES)) for byte in range(256)],
    np.uint8,
)

STATISTICS = (
    *[f"{name}_share" for name in _CLASS_NAMES],
    "log_words",
    "log_word_length",
    "short_word_share",
    "echoed_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "top_word_share",
)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every feature in STATISTICS over each full text. All features are 0 for an empty text."""
    data, offsets = flat_bytes(texts)
    sizes = np.diff(offsets)
    n_classes = len(_CLASS_NAMES)
    bins = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * n_classes, sizes)
        + _CLASS_OF_BYTE[data]
    )
    byte_shares = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    ).T / np.maximum(sizes, 1)

    words = Words.of(texts)
    rows, hashes = words.owners, words.hashes()
    n_words = np.bincount(rows, minlength=len(texts))
    same_text = rows[1:] == rows[:-1]

    def mean_per_word(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / np.maximum(n_words, 1)

    word_rows, word_counts = _count_hashes_per_text(rows, hashes)
    bigram_rows, bigram_counts = _count_hashes_per_text(
        rows[1:][same_text], (mix64(hashes[:-1]) ^ hashes[1:])[same_text]
    )
    top_word_counts = np.ones(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_rows, word_counts)
    columns = (
        *byte_shares,
        np.log1p(n_words),
        np.log1p(mean_per_word(rows, words.lengths)),
        mean_per_word(rows, words.lengths <= 3),
        mean_per_word(rows[1:], same_text & (hashes[1:] == hashes[:-1])),
        mean_per_word(word_rows, word_counts - 1),
        mean_per_word(bigram_rows, bigram_counts - 1),
        (top_word_counts - 1) / np.maximum(n_words, 1),
    )
    return {
        name: column.astype(np.float32)
        for name, column in zip(STATISTICS, columns, strict=True)
    }


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts] >> 40, np.diff(group_starts, append=len(keys))
