"""Exact substring deduplication using suffix arrays over many small blocks.

The corpus is too large to index on one machine, so its byte windows are partitioned into blocks
such that identical windows are always grouped together:

1. A window's anchor is the minimum hash of its short substrings. Adjacent windows usually share an
   anchor and form a segment. Identical segments are counted and deduplicated.
2. If an anchor has a single distinct segment that cannot contain internal repeats, its count
   determines whether its windows are duplicates. Otherwise, each distinct segment is sent to the
   anchor's block, where a Burrows-Wheeler transform finds the duplicate windows.
3. An anchor with too many distinct segments for one block (e.g. at the boundary of a very common
   passage) is split by recursing on its segments with longer anchors. Once an anchor is as long
   as a window, it has only one distinct segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.batches import (
    to_binary_array,
    flatten_record_lists,
    map_text_batches,
    make_text_udf,
    records,
    to_ragged_bytes,
)
from holdfast.llm.bwt import find_repeated_windows
from holdfast.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    salted_join,
    salt_bitmask,
    require,
    stored,
)
from holdfast.llm.ragged import (
    Ragged,
    run_start_mask,
    segment_ids,
    concat_ranges,
    sliding_min,
    find_true_runs,
)
from holdfast.llm.spans import (
    MARK_FIELDS,
    SPANS_TYPE,
    as_marks,
    covered_spans,
    apply_marks,
    span_columns,
    remove_byte_ranges,
)
from holdfast.llm.words import SpanHasher
from holdfast.operators.frames import union_all

# A source is a whole document or, after an anchor is split, a fragment starting at offset `origin`.
_SOURCE_KEY = [*DOCUMENT_KEY, "origin"]

_SEGMENT_WINDOWS = 1024
_BLOCK_BYTES = 1 << 18
_HASH_BATCH_SIZE = 1 << 15
# Anchors with few distinct segments share a block with nearby anchors so overlapping segments can merge.
_FEW_KINDS, _NEIGHBOURHOOD_BYTES = 16, 8192


def _split_into_segments(
    texts: Ragged, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row, flat start offset, window count, anchor and periodic flag of each segment.

    A periodic segment may contain duplicate windows. This is only possible if the anchor slides out
    of one window but still occurs in the next.
    """
    boundaries = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    anchor_exits = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(texts.values) - length + 1, _HASH_BATCH_SIZE):
        hashes = SpanHasher(
            texts.values[batch_start : batch_start + _HASH_BATCH_SIZE + length - 1]
        ).every(anchor_bytes)
        min_hashes = sliding_min(hashes, length - anchor_bytes + 1)
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        boundaries.append(batch_start + run_starts)
        anchors.append(min_hashes[run_starts])
        anchor_exits.append(
            batch_start + np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
        )
    boundaries, anchors, anchor_exits = map(
        np.concatenate, (boundaries, anchors, anchor_exits)
    )
    boundaries = boundaries[run_start_mask(anchors)]
    anchors = anchors[run_start_mask(anchors)]

    starts = np.union1d(boundaries, texts.bounds)
    rows = np.searchsorted(texts.bounds, starts[:-1], "right") - 1
    window_counts = np.maximum(
        np.minimum(starts[1:], texts.bounds[rows + 1] - length + 1) - starts[:-1], 0
    )
    segment_counts = -(-window_counts // _SEGMENT_WINDOWS)
    run_ids = segment_ids(segment_counts)
    offsets = _SEGMENT_WINDOWS * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    starts = starts[run_ids] + offsets
    window_counts = np.minimum(window_counts[run_ids] - offsets, _SEGMENT_WINDOWS)
    periodic = np.searchsorted(
        anchor_exits, starts + window_counts - 1
    ) > np.searchsorted(anchor_exits, starts)
    return (
        rows[run_ids],
        starts,
        window_counts,
        anchors[np.searchsorted(boundaries, starts, "right") - 1],
        periodic,
    )


def _count_distinct_segments(
    sources: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return each distinct segment with its count (`copies`) and the window range of its first occurrence."""

    def extract_segments(batch: pa.RecordBatch) -> dict:
        texts = to_ragged_bytes(batch["text"])
        rows, starts, window_counts, anchors, periodic = _split_into_segments(
            texts, length, anchor_bytes
        )
        data = texts.values.data
        ends = starts + window_counts + length - 1
        digests = [
            xxhash.xxh3_64_intdigest(data[a:b])
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        starts = starts - texts.bounds[rows] + batch["origin"].to_numpy()[rows]
        return {
            **{name: batch[name].take(rows) for name in (*_SOURCE_KEY, "copies")},
            "anchor": anchors.view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "periodic": periodic,
            "start": starts,
            "end": starts + window_counts,
        }

    segment_schema = "origin int, copies bigint, anchor bigint, digest bigint, periodic boolean, start int, end int"
    return (
        map_text_batches(
            sources, extract_segments, f"{DOCUMENT_KEY_SCHEMA}, {segment_schema}"
        )
        .groupBy("anchor", "digest", "periodic")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*_SOURCE_KEY, "start", "end")).alias("first"),
        )
        .select("anchor", "periodic", "copies", "first.*")
    )


def _find_ambiguous_segments(
    distinct_segments: DataFrame, block_segments: float
) -> DataFrame:
    """Return the segments that counts alone cannot resolve, each with its assigned `block`.

    `block` is null if the anchor has more than `block_segments` distinct segments.
    """
    locality_key = xxhash64(*DOCUMENT_KEY).bitwiseXOR(
        floor(col("start") / _NEIGHBOURHOOD_BYTES)
    )
    count = F.count("*")
    block = when(
        count <= block_segments,
        when(count <= _FEW_KINDS, F.min(locality_key)).otherwise(col("anchor")),
    )
    salt_columns = [*DOCUMENT_KEY, "start"]
    is_ambiguous = (count > 1) | bool_or("periodic")
    anchors = distinct_segments.groupBy("anchor").agg(
        is_ambiguous.alias("unsettled"),
        block.alias("block"),
        salt_bitmask(*salt_columns),
    )
    return salted_join(
        distinct_segments, anchors.filter("unsettled"), ["anchor"], salt_columns
    )


def _extract_merged_spans(
    sources: DataFrame, ambiguous_segments: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of ambiguous segments as `text`, merging adjacent segments in the same block."""
    fields = ("start", "end", "copies", "crowded", "block")

    def merge_segments(batch: pa.RecordBatch) -> dict:
        texts = to_ragged_bytes(batch["text"])
        rows, starts, ends, copies, oversized, blocks = flatten_record_lists(
            batch["segments"], *fields
        )
        is_span_start = (
            run_start_mask(rows)
            | run_start_mask(blocks)
            | (oversized == 1)
            | (starts != np.roll(ends, 1))
        )
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )
        offsets = texts.bounds[rows] + starts - batch["origin"].to_numpy()[rows]
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": starts,
            "end": ends,
            "copies": copies[is_span_start],
            "block": pa.array(
                blocks[is_span_start], mask=oversized[is_span_start] == 1
            ),
            "text": to_binary_array(texts.slices(offsets, ends - starts + length - 1)),
        }

    segment = struct(
        *fields[:3],
        expr("int(block IS NULL) AS crowded"),
        expr("coalesce(block, 0) AS block"),
    )
    segments_by_source = ambiguous_segments.groupBy(_SOURCE_KEY).agg(
        sort_array(collect_list(segment)).alias("segments")
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, end int, copies bigint, block bigint, text binary"
    return map_text_batches(
        sources.join(segments_by_source, _SOURCE_KEY), merge_segments, schema
    ).distinct()


def _find_duplicate_windows(spans: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows that occur more than once within their block."""

    def find_duplicates_in_batch(batch: pa.RecordBatch) -> dict:
        texts = to_ragged_bytes(batch["text"])
        starts, ends = find_true_runs(find_repeated_windows(texts, length))
        row_offsets = texts.bounds + np.arange(len(texts.bounds))
        rows = np.searchsorted(row_offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[rows] - row_offsets[rows]
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": starts + shift,
            "end": ends + shift,
        }

    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
    return map_text_batches(
        spans,
        find_duplicates_in_batch,
        schema,
        together="block",
        chunk_bytes=_BLOCK_BYTES,
    )


def _build_window_markers(
    sources: DataFrame, length: int, anchor_bytes: int, block_segments: int
) -> Iterator[DataFrame]:
    """Yield markers whose weights sum to -1 for unique windows in `sources` and to more for duplicates."""
    distinct_segments = stored(_count_distinct_segments(sources, length, anchor_bytes))
    ambiguous_segments = stored(
        _find_ambiguous_segments(
            distinct_segments, block_segments if anchor_bytes < length else float("inf")
        )
    )
    spans = stored(_extract_merged_spans(sources, ambiguous_segments, length))
    yield as_marks(distinct_segments.filter("copies = 1"), -1)
    yield stored(
        as_marks(_find_duplicate_windows(spans.filter("block IS NOT NULL"), length), 1)
    )
    unassigned_spans = spans.filter("block IS NULL")
    if not unassigned_spans.isEmpty():
        yield as_marks(unassigned_spans, 1)
        fragments = unassigned_spans.selectExpr(
            *DOCUMENT_KEY, "start AS origin", "copies", "text"
        )
        yield from _build_window_markers(
            fragments, length, length - (length - anchor_bytes) // 8, block_segments
        )


def cut_repeated_bytes(
    docs: DataFrame, length: int = 400, block_segments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once.

    Adds `n_bytes`, `n_removed`, the removed `spans` as byte offsets, and `kept_bytes`, which is
    binary because a removal may split a multi-byte character. All occurrences are removed, including
    overlapping ones within a document. Matches never cross document boundaries. `block_segments`
    limits the segments one anchor contributes to a block and only affects performance. Segments are
    considered equal if their anchor and 64-bit digest match; within a block, raw bytes are compared.

    Null text is treated as empty. Each row is a separate document regardless of `doc_id`, so
    duplicate rows count as repeats of each other. Empty input produces empty output. Other columns
    are preserved unless an output column has the same name. `docs` is scanned multiple times.
    """
    require(
        length >= 1 and block_segments >= 1,
        "the length and the block size must be at least 1",
    )

    def remove_duplicate_spans(column: pa.Array, markers: pa.Array) -> pa.Array:
        texts = to_ragged_bytes(column)
        eligible_rows = np.flatnonzero(texts.lengths >= length)
        all_windows = (
            eligible_rows,
            np.zeros_like(eligible_rows),
            texts.lengths[eligible_rows] - length + 1,
            np.ones_like(eligible_rows),
        )
        weighted_ranges = map(
            np.concatenate,
            zip(all_windows, flatten_record_lists(markers, *MARK_FIELDS), strict=True),
        )
        rows, starts, ends = covered_spans(texts.bounds, length, *weighted_ranges)
        kept_bytes = remove_byte_ranges(
            texts, texts.bounds[rows] + starts, texts.bounds[rows] + ends
        )
        return records(
            n_bytes=texts.lengths,
            **span_columns(len(column), rows, starts, ends),
            kept_bytes=kept_bytes,
        )

    sources = docs.select(
        *document_key(),
        lit(0).alias("origin"),
        lit(1).cast("bigint").alias("copies"),
        "text",
    )
    markers = union_all(
        _build_window_markers(sources, length, min(64, -(-length // 2)), block_segments)
    )
    dedup_udf = make_text_udf(
        remove_duplicate_spans,
        f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept_bytes binary",
    )
    return apply_marks(docs, markers, dedup_udf)
