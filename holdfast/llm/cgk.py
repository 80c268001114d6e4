"""Approximate matching by word edit distance in long texts, using CGK embedding and sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step
emits the current word, and a random bit derived from the step and the word decides whether to advance.
Two walks misaligned by an edit tend to realign, so a small edit distance maps to a small Hamming
distance. A hash table keyed on sampled coordinates then finds the pair with reasonable probability.
Independently randomized tables are added until the target recall is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
    concat_ranges,
)
from holdfast.llm.words import SpanHasher, mix64

_SAMPLED_COORDINATES = 3
_TRIALS = 400
_CELLS_PER_BATCH = 1 << 18


def _batch_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = max(_CELLS_PER_BATCH // cells_per_row, 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _pad_word_ranges(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per word range, zero-padded to `width`."""
    positions = starts[:, None] + np.arange(width)
    return words.take(positions, mode="clip") * (positions < ends[:, None])


class RandomWalks(NamedTuple):
    """Random walk parameters, indexed by step and hash table.

    `coins` decides whether a walk advances. `weights` holds each coordinate's weight in the hash
    key, which is 0 for unsampled coordinates.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, n_tables: int, rng: np.random.Generator) -> RandomWalks:
        # A walk advances every second step on average; later steps would mostly sample the padding.
        coins, factors = (
            rng.integers(
                1 << 64, size=(2, (3 * length + 1) // 2, n_tables), dtype=np.uint64
            )
            | 1
        )
        sampled = np.zeros(coins.shape, bool)
        sampled[
            rng.integers(len(coins), size=(_SAMPLED_COORDINATES, n_tables)),
            np.arange(n_tables),
        ] = True
        return cls(coins, factors * sampled)

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """Compute each word row's hash key in every table. A walk stops at the zero padding after its row."""
        words = np.pad(rows, ((0, 0), (0, 1))).ravel()
        keys = np.zeros((len(rows), self.coins.shape[1]), np.uint64)
        positions = (
            np.zeros(keys.shape, np.intp)
            + (rows.shape[1] + 1) * np.arange(len(rows))[:, None]
        )
        for coins, weights in zip(self.coins, self.weights, strict=True):
            current_words = words[positions]
            keys += current_words * weights
            positions += (current_words * coins >> 63).view(np.int64)
        return keys


def _apply_random_edits(
    rows: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Copy each row with `n_edits` random deletions, substitutions or insertions, keeping its length."""
    positions = np.arange(rows.shape[1] + n_edits)
    edited = np.hstack(
        [rows, rng.integers(1 << 64, size=(len(rows), n_edits), dtype=np.uint64)]
    )
    for _ in range(n_edits):
        edit_positions = rng.integers(rows.shape[1], size=(len(rows), 1))
        shift = rng.integers(-1, 2, (len(rows), 1))
        edited = np.take_along_axis(
            edited,
            (positions + shift * (positions >= edit_positions)) % len(positions),
            1,
        )
        edited = np.where(
            (positions == edit_positions) & (shift < 1), mix64(edited), edited
        )
    return edited[:, : rows.shape[1]]


def calibrate_walks(
    length: int, max_edits: int, recall: float, rng: np.random.Generator
) -> RandomWalks:
    """Double the number of hash tables until `recall` is reached on synthetic copies with `max_edits` edits."""
    originals = rng.integers(1 << 64, size=(_TRIALS, length), dtype=np.uint64)
    edited = _apply_random_edits(originals, max_edits, rng)
    missed = np.arange(_TRIALS)
    walks = []
    while len(missed) > (1 - recall) * _TRIALS:
        walks.append(RandomWalks.draw(length, 8 << max(len(walks) - 1, 0), rng))
        missed = missed[
            (walks[-1].keys(originals[missed]) != walks[-1].keys(edited[missed])).all(
                axis=1
            )
        ]
    return RandomWalks(*map(np.hstack, zip(*walks, strict=True)))


def find_closest_spans(
    items: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the span in each region that best matches its item."""
    # Each DP cell encodes distance * scale + start, so a single minimum tracks both.
    scale = regions.shape[1] + 1
    dp = np.tile(np.arange(scale), (len(items), 1))
    insertion_costs = scale * np.arange(scale)
    for word in items.T:
        substitution_costs = dp[:, :-1] + scale * (regions != word[:, None])
        dp += scale
        np.minimum(dp[:, 1:], substitution_costs, out=dp[:, 1:])
        dp = np.minimum.accumulate(dp - insertion_costs, axis=1) + insertion_costs
    return *np.divmod(dp.min(axis=1), scale), dp.argmin(axis=1)


class _FixedLengthIndex:
    """Hash tables indexing all items of the same length."""

    def __init__(
        self,
        item_indices: np.ndarray,
        items: np.ndarray,
        max_edits: int,
        walks: RandomWalks,
    ):
        self.numbers = item_indices
        self.items = items
        self.edits = max_edits
        self.walks = walks
        self.length = items.shape[1]
        # Each edit changes at most two bigrams.
        self.pairs_needed = self.length - 1 - 2 * max_edits
        keys = walks.keys(items)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.key_items = (order // keys.shape[1]).astype(np.int32)

    def _collisions(self, windows: np.ndarray) -> Ragged:
        """Return the items that share a hash key with each window."""
        keys = self.walks.keys(windows)
        bucket_starts = np.searchsorted(self.keys, keys.ravel())
        counts = np.searchsorted(self.keys, keys.ravel(), "right") - bucket_starts
        pairs = np.unique(
            segment_ids(counts) // keys.shape[1] * len(self.items)
            + self.key_items[concat_ranges(bucket_starts, counts)]
        )
        return Ragged(
            pairs % len(self.items),
            np.searchsorted(pairs, len(self.items) * np.arange(len(windows) + 1)),
        )

    def matches(
        self, texts: Ragged, hasher: SpanHasher, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of verified (text, item, distance, start, end) matches for the windows at `starts`."""
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        ends = np.minimum(starts + self.length, texts.bounds[rows + 1])
        _, unique_indices, inverse = np.unique(
            hasher(starts, ends), return_index=True, return_inverse=True
        )
        candidates = self._collisions(
            _pad_word_ranges(
                texts.values, starts[unique_indices], ends[unique_indices], self.length
            )
        ).take(inverse)
        rows = np.repeat(rows, candidates.lengths)
        starts = np.repeat(starts, candidates.lengths)
        width = self.length + 3 * self.edits
        for batch in _batch_slices(len(rows), width):
            batch_rows = rows[batch]
            batch_items = candidates.values[batch]
            region_starts = np.maximum(
                starts[batch] - self.edits, texts.bounds[batch_rows]
            )
            regions = _pad_word_ranges(
                texts.values, region_starts, texts.bounds[batch_rows + 1], width
            )
            distance, start, end = find_closest_spans(self.items[batch_items], regions)
            offsets = region_starts - texts.bounds[batch_rows]
            scored = np.column_stack(
                [
                    batch_rows,
                    self.numbers[batch_items],
                    distance,
                    offsets + start,
                    offsets + end,
                ]
            )
            yield scored[distance <= self.edits]


class ItemIndex:
    """Reusable index for finding approximate item matches in texts. Each item must have at least one word."""

    def __init__(self, items: Ragged, edit_percent: int, recall: float, seed: int):
        self._groups = []
        for length in np.unique(items.lengths).tolist():
            item_indices = np.flatnonzero(items.lengths == length)
            max_edits = length * edit_percent // 100
            walks = calibrate_walks(
                length, max_edits, recall, np.random.default_rng([seed, length])
            )
            self._groups.append(
                _FixedLengthIndex(
                    item_indices,
                    items.take(item_indices).values.reshape(-1, length),
                    max_edits,
                    walks,
                )
            )

        # Map each bigram hash to a bitmask of the lengths (modulo 64) of the items that contain it.
        bigrams = items.windows(2)
        self._pair_lengths = np.zeros(
            1 << (4 * len(bigrams.values)).bit_length(), np.uint64
        )
        length_bits = np.repeat(
            np.uint64(1) << (items.lengths % 64).astype(np.uint64), bigrams.lengths
        )
        np.bitwise_or.at(
            self._pair_lengths,
            self._slots(SpanHasher(items.values))[bigrams.values],
            length_bits,
        )

    def _slots(self, hasher: SpanHasher) -> np.ndarray:
        return hasher.every(2).view(np.int64) & (len(self._pair_lengths) - 1)

    def _windows(
        self, hasher: SpanHasher, n_words: int
    ) -> Iterator[tuple[_FixedLengthIndex, np.ndarray]]:
        """Yield candidate window starts per length group, skipping windows with too few item bigrams to match."""
        min_length = self._groups[0].length
        max_length = self._groups[-1].length
        masks = np.pad(self._pair_lengths[self._slots(hasher)], (0, max_length + 1))
        min_density = min(
            group.pairs_needed * 1024 // max(group.length - 1, 1)
            for group in self._groups
        )
        prefix_scores = lengths_to_offsets(1024 * (masks > 0) - min_density)
        suffix_max = np.maximum.accumulate(prefix_scores[::-1])[::-1]
        is_dense = suffix_max[min_length - 1 :][:n_words] >= prefix_scores[:n_words]

        starts = np.flatnonzero(is_dense)
        span_lengths = np.minimum(
            np.diff(starts, append=n_words + max_length), max_length
        )
        span_masks = masks[concat_ranges(starts, span_lengths)]
        offsets = lengths_to_offsets(span_lengths)[:-1]
        for group in self._groups:
            prefix_hits = lengths_to_offsets(span_masks >> group.length % 64 & 1 > 0)
            yield group, starts[
                prefix_hits[offsets + group.length - 1] - prefix_hits[offsets]
                >= group.pairs_needed
            ]

    def search(self, texts: Ragged) -> np.ndarray:
        """Return sorted (text, item, distance, start, end) rows.

        Only the closest match per text and item is kept, with ties broken by earliest position.
        """
        hasher = SpanHasher(texts.values)
        match_batches = [np.zeros((0, 5), np.int64)]
        for group, starts in self._windows(hasher, len(texts.values)):
            for batch in _batch_slices(len(starts), max(group.walks.coins.shape)):
                match_batches += group.matches(texts, hasher, starts[batch])
        matches = np.unique(np.concatenate(match_batches), axis=0)
        return matches[run_start_mask(matches[:, 0]) | run_start_mask(matches[:, 1])]
