"""Plan sequence packing from a histogram of piece lengths.

Uses non-negative least-squares histogram packing (Krell et al., 2021), where a strategy is a
combination of lengths that fills a sequence. Time and memory depend on the window size, not on
the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern used for `repeats` sequences. `pieces` maps each length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into `depth` non-increasing parts, where 0 marks an unused slot."""
    if depth == 1:
        yield (total,)
        return
    for part in range(-(-total // depth), min(total, max_part or total) + 1):
        for rest in integer_partitions(total - part, depth - 1, part):
            yield (part, *rest)


def solve_repeats(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit a repeat count for each strategy to `histogram` by non-negative least squares.

    Uses the Lawson-Hanson active-set method. It never materializes the full strategy matrix and
    selects at most one strategy per length, so rounding the repeat counts adds little error.
    """
    scale = max(histogram[1:].max(), 1)
    target = np.append(0, histogram[1:] / scale)
    selected, repeats = np.zeros(0, int), np.zeros(0)
    columns = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    # The algorithm converges; the iteration cap only guards against cycling caused by rounding errors.
    for _ in range(10 * len(target)):
        gains = (target - repeats @ columns)[strategies.T].sum(axis=0)
        best = gains.argmax()
        if gains[best] < 1e-7:
            break
        column = np.append(0, np.bincount(strategies[best], minlength=len(target))[1:])
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while (
            is_negative := (unconstrained := np.linalg.solve(gram, columns @ target))
            < 0
        ).any():
            repeats += (unconstrained - repeats) * (
                repeats[is_negative] / (repeats - unconstrained)[is_negative]
            ).min()
            is_positive = repeats > 1e-12
            selected = selected[is_positive]
            repeats = repeats[is_positive]
            columns = columns[is_positive]
            gram = gram[is_positive][:, is_positive]
        repeats = unconstrained
    return np.bincount(selected, repeats * scale, len(strategies))


def _fill_remaining_capacity(
    piece_counts: Counter[int], remaining: np.ndarray
) -> Counter[int]:
    """Greedily fill a sequence from `remaining`, preferring an exact-fit pair, then the longest piece that fits."""
    capacity = (
        len(remaining)
        - 1
        - sum(length * count for length, count in piece_counts.items())
    )
    available = remaining.copy()
    available[list(piece_counts)] -= np.array(list(piece_counts.values()), np.int64)
    while len(candidates := np.flatnonzero(available[: capacity + 1] > 0)):
        exact_fits = candidates[
            (candidates == capacity)
            | (available[capacity - candidates] > (2 * candidates == capacity))
        ]
        length = int(
            exact_fits[-1] if piece_counts and len(exact_fits) else candidates[-1]
        )
        count = int(min(available[length], max(capacity // length - 1, 1)))
        piece_counts[length] += count
        available[length] -= count
        capacity -= count * length
    return piece_counts


def _draw(
    piece_counts: Counter[int], remaining: np.ndarray, max_repeats: float = np.inf
) -> Layout:
    """Repeat a layout as often as possible, up to `max_repeats`, deducting its pieces from `remaining` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in piece_counts.items()),
        )
    )
    for length, count in piece_counts.items():
        remaining[length] -= count * repeats
    return Layout(piece_counts, repeats)


def _resolve_exact_lengths(
    strategy: np.ndarray, bin_width: int, remaining: np.ndarray
) -> Counter[int] | None:
    """Map each bin in a strategy to its longest remaining exact length, or return None if a bin is exhausted."""
    piece_counts: Counter[int] = Counter()
    for bin_index in filter(None, strategy.tolist()):
        lengths = range(bin_index * bin_width, (bin_index - 1) * bin_width, -1)
        length = next(
            (length for length in lengths if remaining[length] > piece_counts[length]),
            None,
        )
        if length is None:
            return None
        piece_counts[length] += 1
    return piece_counts


def plan_layouts(
    histogram: np.ndarray, depth: int = 3, resolution: int = 512
) -> list[Layout]:
    """Plan how to pack `histogram[n]` pieces of each length n >= 1 into windows of `len(histogram) - 1`.

    Lengths are rounded up into at most `resolution` bins. All strategies that fill a window with up
    to `depth` binned lengths are fitted to the histogram, and their repeat counts are rounded. Any
    remaining pieces are packed greedily at their exact lengths, with no depth limit.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    bin_width = -(-window // resolution)
    n_bins = window // bin_width
    strategies = np.array(list(integer_partitions(n_bins, depth)), order="F")
    binned_histogram = np.append(
        0, remaining[1 : n_bins * bin_width + 1].reshape(n_bins, bin_width).sum(axis=1)
    )
    repeats = np.rint(solve_repeats(strategies, binned_histogram))

    layouts = []
    for strategy, pending_repeats in zip(
        strategies[repeats > 0], repeats[repeats > 0], strict=True
    ):
        while pending_repeats and (
            piece_counts := _resolve_exact_lengths(strategy, bin_width, remaining)
        ):
            layouts.append(_draw(piece_counts, remaining, pending_repeats))
            pending_repeats -= layouts[-1].repeats
    while remaining.any():
        layouts.append(_draw(_fill_remaining_capacity(Counter(), remaining), remaining))
    return layouts
