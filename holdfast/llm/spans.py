"""Convert weighted marks on sliding windows into the spans to remove from each text.

A mark adds a `weight` to each window of a document that starts in [`start`, `end`). A window
counts as repeated if its total weight is positive. This lets a cheap pass mark a superset of
candidates, and a later exact pass cancel the false positives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, struct

from holdfast.llm.batches import to_binary_array, group_items_by_row, records
from holdfast.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    unique_column_names,
    with_struct_fields,
)
from holdfast.llm.ragged import Ragged, lengths_to_offsets, runs_to_mask, find_true_runs

MARK_FIELDS = ("start", "end", "weight")
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def as_marks(
    ranges: DataFrame, weight: int, start: str = "start", end: str = "end"
) -> DataFrame:
    return ranges.selectExpr(
        *DOCUMENT_KEY, f"{start} AS start", f"{end} AS end", f"{weight} AS weight"
    )


def apply_marks(
    docs: DataFrame, marks: DataFrame, remove_spans: Callable[..., Column]
) -> DataFrame:
    """Add the fields of `remove_spans(text, marks)` to each row. A document has at most a few marks per window."""
    *join_keys, marks_col = unique_column_names(docs, *DOCUMENT_KEY, "marks")
    marks_by_doc = (
        marks.groupBy(DOCUMENT_KEY)
        .agg(collect_list(struct(*MARK_FIELDS)))
        .toDF(*join_keys, marks_col)
    )
    marked_docs = (
        docs.select("*", *document_key(join_keys))
        .join(marks_by_doc, join_keys, "left")
        .drop(*join_keys)
    )
    return with_struct_fields(marked_docs, remove_spans("text", marks_col)).drop(
        marks_col
    )


def _positive_runs(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    endpoints, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    run_starts, run_ends = find_true_runs(
        np.bincount(inverse, np.concatenate([weights, -weights])).cumsum() > 0
    )
    return endpoints[run_starts], endpoints[run_ends]


def covered_spans(
    offsets: np.ndarray,
    width: int,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each maximal span covered by repeated windows of size `width`."""
    # Pad between texts so a span at the end of one cannot merge with a span at the start of the next.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = _positive_runs(
        padded_offsets[rows] + starts, padded_offsets[rows] + ends, weights
    )
    starts, ends = _positive_runs(starts, ends + width - 1, np.ones(len(starts)))
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    return rows, starts - padded_offsets[rows], ends - padded_offsets[rows]


def span_columns(
    n_texts: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Build the `n_removed` and `spans` columns for a batch of `n_texts` texts."""
    n_removed = np.bincount(rows, ends - starts, n_texts).astype(np.int64)
    return {
        "n_removed": n_removed,
        "spans": group_items_by_row(records(start=starts, end=ends), rows, n_texts),
    }


def remove_byte_ranges(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove byte ranges from the texts. Ranges index into the flat array and must be in ascending order."""
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.bounds)
    ]
    return to_binary_array(
        Ragged(
            texts.values[~runs_to_mask(starts, ends, len(texts.values))],
            texts.bounds - removed_before,
        )
    )
