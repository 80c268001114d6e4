"""Ragged arrays: variable-length sequences stored as one flat numpy array plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def runs_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a mask from sorted, non-overlapping runs; the inverse of `find_true_runs`."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class Ragged(NamedTuple):
    """Variable-length sequences, where sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Copy the given slices of the flat array into a new ragged array."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> Ragged:
        starts = self.bounds[indices]
        return self.slices(starts, self.bounds[indices + 1] - starts)

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Concatenate the sequences within each group delimited by `group_offsets`."""
        return Ragged(self.values, self.bounds[group_offsets])

    def followed_by(self, other: Ragged) -> Ragged:
        offsets = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def windows(self, width: int) -> Ragged:
        """Return, per sequence, the flat-array start position of each sliding window of `width` values."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)
        )
