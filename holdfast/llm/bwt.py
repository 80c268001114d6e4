"""Find repeated fixed-length windows in a block of text using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward extension (Beller, Gog,
Ohlebusch and Schnattinger, 2013), which finds values in increasing order and can stop at a threshold.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.ragged import (
    Ragged,
    run_start_mask,
    segment_ids,
    concat_ranges,
    runs_to_mask,
)

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _PACKED_SYMBOLS = 9, 7


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. `symbols` must end with a unique 0 sentinel."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _PACKED_SYMBOLS))
    keys = np.zeros(size, np.int64)
    for offset in range(_PACKED_SYMBOLS):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    positions = np.arange(size)
    ranks = np.empty(size, np.int64)
    prefix_length = _PACKED_SYMBOLS
    while len(suffixes):
        is_group_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start)
        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        suffixes = suffixes[order]
        prefix_length = 2 * prefix_length
    return _invert_permutation(ranks)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def compute_capped_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Level n holds intervals of suffixes that share n symbols. Extending one backward by a symbol
    gives a level n + 1 interval, and if it ends at an unvisited boundary, the LCP there is n.
    Only those intervals are extended further, so there is at most one per suffix. Extension
    processes whole runs of equal BWT symbols, so many duplicates cost no more than two.
    """
    size = len(bwt)
    last_to_first = _invert_permutation(np.argsort(bwt, kind="stable"))
    is_run_start = run_start_mask(bwt)
    run_ids = np.cumsum(is_run_start) - 1
    run_bounds = np.append(np.flatnonzero(is_run_start), size)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = lcp[size] = 0
    lows, highs = np.array([0]), np.array([size])
    for level in range(max_lcp):
        if not len(lows):
            break
        first_runs = run_ids[lows]
        run_counts = run_ids[highs - 1] - first_runs + 1
        runs = concat_ranges(first_runs, run_counts)
        parents = segment_ids(run_counts)
        starts = np.maximum(run_bounds[runs], lows[parents])
        ends = np.minimum(run_bounds[runs + 1], highs[parents])
        symbols = bwt[starts]
        order = np.argsort(symbols, kind="stable")
        is_group_start = run_start_mask(symbols[order]) | run_start_mask(parents[order])
        highs = last_to_first[ends[order[np.append(is_group_start[1:], True)]] - 1] + 1
        unvisited = lcp[highs] == max_lcp
        lows = last_to_first[starts[order[is_group_start][unvisited]]]
        highs = highs[unvisited]
        lcp[highs] = level
    return lcp[:size]


def find_repeated_windows(texts: Ragged, window_size: int) -> np.ndarray:
    """Return a mask of positions that start a repeated window of `window_size` bytes.

    Windows never span texts. Positions include one separator after each text.
    """
    separated = np.insert(
        texts.values.astype(np.uint16) + _FIRST_BYTE, texts.bounds[1:], _SEPARATOR
    )
    symbols = np.pad(separated, (0, 1), constant_values=_END)
    suffixes = build_suffix_array(symbols)
    matches_previous = (
        compute_capped_lcp(symbols[suffixes - 1], window_size) == window_size
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffixes] = matches_previous | np.append(matches_previous[1:], False)
    starts = texts.bounds[:-1] + np.arange(len(texts.lengths))
    return is_repeated & runs_to_mask(
        starts, starts + np.maximum(texts.lengths - window_size + 1, 0), len(symbols)
    )
