"""Vectorised tokenisation of text batches into 64-bit word hashes, with no per-word Python loop."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokelake.llm.tasks import concat_ranges, to_bytes_and_offsets

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Separators:
    """Word delimiters: a set of ASCII characters, and a regex matching the non-ASCII ones."""

    ascii: str
    others: str


WHITESPACE_SEPARATORS = Separators(string.whitespace, r"[^\x00-\x7F\PZ]|\x{85}")
WHITESPACE_AND_PUNCTUATION_SEPARATORS = Separators(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    r"[^\x00-\x7F\pL\pN\pM]",
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= HASH_BASE
        windows += hashes[offset : offset + num_windows]
    return windows


@dataclass(frozen=True)
class WordBatch:
    """A tokenised batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        separators: Separators = WHITESPACE_SEPARATORS,
        lower: bool = True,
    ) -> WordBatch:
        """Tokenise ``texts``, which must not contain nulls."""
        texts = pc.replace_substring_regex(
            texts.cast(pa.string()), separators.others, " "
        )
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts) if lower else texts, " "
        )
        data, offsets = to_bytes_and_offsets(padded)
        data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators.ascii.encode())] = False
        in_word = is_word_byte.take(data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            _hash_byte_ranges(data, starts, ends - starts),
            np.searchsorted(starts, offsets),
            ends - starts,
            data[starts],
            data[ends - 1],
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash ranges in 8-byte chunks: the first chunk of each, then the rest of the longer ranges."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        range_indices = np.repeat(long_indices, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        chunk_lengths = np.minimum(lengths[range_indices] - offsets, 8)
        chunks = (
            uint64_view[starts[range_indices] + offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * HASH_BASE)
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, np.cumsum(counts) - counts
        )
    return hashes + lengths.astype(np.uint64)
