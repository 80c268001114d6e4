"""Word shingle sets, their MinHash signatures, and exact Jaccard clustering of a bounded number of sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from holdfast.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
    concat_ranges,
)
from holdfast.llm.words import SpanHasher, lower_ascii, mix64, word_hashes

NUM_PERMUTATIONS = 128
SIGNATURE_DTYPE = np.uint16

_COLUMN_BLOCK_SIZE = 4096


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    words = word_hashes(lower_ascii(texts))
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = lengths_to_offsets(counts)
    shingles = SpanHasher(words.values)(starts, starts + np.repeat(widths, counts))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles) | run_start_mask(segment_ids(counts))
    return Ragged(shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets])


def minhash_signatures(sets: Ragged, seed: int) -> np.ndarray:
    """Return `NUM_PERMUTATIONS` 16-bit MinHash values per set, or all zeros for an empty set."""
    multipliers = (
        mix64(
            np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
            + np.uint64(seed * NUM_PERMUTATIONS)
        ).astype(np.uint32)
        | 1
    )
    is_nonempty = sets.lengths > 0
    shingles = sets.values.astype(np.uint32)
    min_hashes = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint64)
    starts = sets.bounds[:-1][is_nonempty]
    min_hashes[is_nonempty] = np.transpose(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
    )
    return mix64(min_hashes).astype(SIGNATURE_DTYPE) * is_nonempty[:, None]


def _pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using blocked incidence matrix products."""
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = segment_ids(sets.lengths)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    sizes = np.zeros((len(sets.lengths),) * 2, np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _COLUMN_BLOCK_SIZE)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def cluster_by_jaccard(sets: Ragged, min_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component, where edges have Jaccard >= `min_percent`%."""
    intersection_sizes = _pairwise_intersection_sizes(sets)
    set_sizes = sets.lengths
    adjacency = (100 + min_percent) * intersection_sizes >= min_percent * (
        set_sizes + set_sizes[:, None]
    )
    labels = np.arange(len(set_sizes), dtype=np.int32)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels
