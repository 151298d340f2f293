"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.tasks import flat_bytes

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class Words:
    """The words in a batch of texts, stored as text index (`owners`), start byte offset and byte length.

    A word is a lowercased run of letters and digits. All non-ASCII characters count as letters,
    except Latin-1 symbols and general punctuation.
    """

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    _octets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = flat_bytes(_lowercase(texts))
        data = np.concatenate([np.insert(data, offsets[:-1], 0), np.zeros(8, np.uint8)])
        is_alnum = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        is_alnum[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = False
        starts, ends = (
            (np.flatnonzero(is_alnum[1:] != is_alnum[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        return cls(
            np.repeat(np.arange(len(texts)), counts),
            starts,
            ends - starts,
            byte_windows,
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._octets[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its length and its first, middle and last eight bytes."""
        hashes = mix64(self.heads())
        long_indices = np.flatnonzero(self.lengths > 8)
        starts = self.starts[long_indices]
        tail_offsets = self.lengths[long_indices] - 8
        middles = self._octets[starts + tail_offsets // 2]
        tails = self._octets[starts + tail_offsets]
        hashes[long_indices] = mix64(
            mix64(hashes[long_indices] ^ middles) ^ tails
        ) + tail_offsets.astype(np.uint64)
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * _MULTIPLIER
    return (mixed ^ (mixed >> 32)) * _MULTIPLIER


def _lowercase(texts: pa.Array) -> pa.Array:
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pc.utf8_lower(pa.array([text.decode(errors="replace") for text in raw]))
