"""Vectorized word splitting and 64-bit hashing for batches of UTF-8 texts.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from holdfast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection in which every output bit depends on all input bits."""
    values = values + np.uint64(_GOLDEN_GAMMA)
    values ^= values >> 30
    values *= np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values + is_upper * np.uint8(0x20), texts.bounds)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class WordOffsets(NamedTuple):
    """The byte range of each word, and the offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: Ragged) -> WordOffsets:
    in_word = ~is_whitespace(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordOffsets(starts, ends, np.searchsorted(starts, texts.bounds))


def word_hashes(texts: Ragged) -> Ragged:
    """Return the 64-bit hash of every word, grouped by text."""
    starts, ends, offsets = find_words(texts)
    blocks = sliding_uint64(texts.values)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        tail_counts = (lengths[long_words] - 1) // 8
        block_indices = concat_ranges(np.ones_like(tail_counts), tail_counts)
        block_starts = np.repeat(starts[long_words], tail_counts) + 8 * block_indices
        tail_blocks = (
            blocks[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_words], tail_counts) - block_starts, 8)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_blocks) + block_indices.view(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return Ragged(hashes, offsets)


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of words in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def every(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of `width` words."""
        sums = self._sums[width:] - self._sums[:-width]
        return mix64(sums * self._inverse_powers[: len(sums)])
