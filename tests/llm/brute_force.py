"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def windows(sequence: Sequence, width: int) -> list[Sequence]:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def repeated_spans(
    sequences: Sequence[Sequence], width: int
) -> list[list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows that occur at least twice across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in windows(sequence, width)
    )
    spans = []
    for sequence in sequences:
        covered = bytearray(len(sequence))
        for start, window in enumerate(windows(sequence, width)):
            if counts[window] > 1:
                covered[start : start + width] = b"\1" * width
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(sequence)), covered.__getitem__)
            if is_covered
        ]
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


def remove_spans(sequence: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    removed = {pos for start, end in spans for pos in range(start, end)}
    return [item for pos, item in enumerate(sequence) if pos not in removed]


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").translate(_LOWER_ASCII))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    members_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if members_by_node[a] is not members_by_node[b]:
            members_by_node.update(
                dict.fromkeys(merged := members_by_node[a] | members_by_node[b], merged)
            )
    return {node: min(members) for node, members in members_by_node.items()}


def near_duplicate_components(
    texts: dict[int, str | None], width: int, min_percent: int
) -> dict[int, int]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]
    return components(list(texts), edges)


def normalized_words(text: str | None) -> tuple[str, ...]:
    return split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )


def min_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between `pattern` and any contiguous span of `text`."""
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
