"""Find and remove repeated passages using a compacted De Bruijn graph.

1. Build a sparse graph whose edges are word k-mers, storing only each window's minimizer (the k-mer
   with the smallest hash). Identical windows share a minimizer, so no repeat is missed, and a window
   whose minimizer occurs once is unique. A node spans the words from one minimizer through the next.
2. Merge two repeated edges when the only exit node of one is the only entry node of the other.
   Pointer-jumping self-joins compact each such chain into one path.
3. Map the paths back to their source positions. Every occurrence of a path contains the whole path,
   so a window inside a path is repeated. A window that crosses a branch may combine segments that
   never occur together, so it is re-read and counts as repeated only if its fingerprint recurs.

To handle skew, every grouping by content is an aggregation and every join on content is salted, so a
passage may occur in any number of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, length, struct, when

from holdfast.llm.batches import (
    flatten_record_lists,
    map_text_batches,
    make_text_udf,
    records,
    to_ragged_bytes,
)
from holdfast.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    salted_join,
    salt_bitmask,
    require,
    stored,
)
from holdfast.llm.ragged import run_start_mask, segment_ids, concat_ranges, sliding_min
from holdfast.llm.spans import (
    MARK_FIELDS,
    SPANS_TYPE,
    as_marks,
    covered_spans,
    apply_marks,
    span_columns,
    remove_byte_ranges,
)
from holdfast.llm.words import SpanHasher, find_words, word_hashes


def _extract_edge_occurrences(texts: DataFrame, window: int, k: int) -> DataFrame:
    """Return each minimizer occurrence with its entry and exit nodes, `position` and window range."""

    def extract_edges(batch: pa.RecordBatch) -> dict:
        words = word_hashes(to_ragged_bytes(batch["text"]))
        fingerprint = SpanHasher(words.values)
        windows = words.windows(window)
        kmers = fingerprint.every(k)
        sort_keys = kmers >> 32 << 32 | np.arange(len(kmers), dtype=np.uint64)
        minimizers = sliding_min(sort_keys, window - k + 1)[windows.values].astype(
            np.uint32
        )
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        positions = minimizers[run_starts].astype(np.int64)
        rows = np.searchsorted(windows.bounds, run_starts, "right") - 1
        # Node 0 is a sentinel for the start or end of a text.
        nodes = np.zeros(len(positions) + 1, np.int64)
        nodes[1:-1] = fingerprint(positions[:-1], positions[1:] + k).view(np.int64) * (
            rows[:-1] == rows[1:]
        )
        first_windows = run_starts - windows.bounds[rows]
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "kmer": kmers[positions].view(np.int64),
            "entry": nodes[:-1],
            "exit": nodes[1:],
            "step": np.diff(positions, append=positions[-1:]),
            "position": positions - words.bounds[rows],
            "first_window": first_windows,
            "end_window": first_windows + np.diff(run_starts, append=len(minimizers)),
        }

    edge_schema = "kmer bigint, entry bigint, exit bigint, step int, position int, first_window int, end_window int"
    return map_text_batches(
        texts, extract_edges, f"{DOCUMENT_KEY_SCHEMA}, {edge_schema}"
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges that occur at least twice. `entry` and `exit` are null where the graph branches or ends."""

    def unique_node_or_null(node_col: str) -> Column:
        return when(
            (F.min(node_col) == F.max(node_col)) & (F.min(node_col) != 0),
            F.min(node_col),
        ).alias(node_col)

    aggs = [
        count("*").alias("copies"),
        unique_node_or_null("entry"),
        unique_node_or_null("exit"),
        F.min("step").alias("step"),
    ]
    return (
        occurrences.groupBy("kmer")
        .agg(*aggs, salt_bitmask(*DOCUMENT_KEY))
        .filter("copies > 1")
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Label each edge with the first edge of its nonbranching `path` and its word `offset` from that edge."""
    predecessors = edges.selectExpr("exit AS entry", "kmer AS path", "step AS offset")
    pointers = stored(
        edges.select("kmer", "entry")
        .join(predecessors, "entry")
        .selectExpr("*", "true AS moved")
        .drop("entry")
    )
    while not pointers.filter("moved").isEmpty():
        next_hops = pointers.selectExpr(
            "kmer AS path", "path AS beyond", "offset AS more", "moved AS unfinished"
        )
        updated_pointers = (
            pointers.filter("moved")
            .join(next_hops, "path", "left")
            .selectExpr(
                "kmer",
                "coalesce(beyond, path) AS path",
                "offset + coalesce(more, 0) AS offset",
                "coalesce(unfinished, false) AS moved",
            )
        )
        pointers = stored(
            updated_pointers.union(pointers.filter("NOT moved")).repartition("kmer")
        )
    return edges.join(pointers, "kmer", "left").selectExpr(
        "kmer",
        "copies",
        "lanes",
        "coalesce(path, kmer) AS path",
        "coalesce(offset, 0) AS offset",
    )


def find_repeated_paths(texts: DataFrame, window: int, k: int) -> DataFrame:
    """Return each occurrence of a repeated nonbranching path with its word span and its edges' window range."""
    occurrences = _extract_edge_occurrences(texts, window, k)
    edges = _compact_paths(stored(_find_repeated_edges(occurrences)))
    return (
        salted_join(occurrences, edges, ["kmer"], DOCUMENT_KEY)
        .groupBy(
            *DOCUMENT_KEY,
            "path",
            "copies",
            (col("position") - col("offset")).alias("start"),
        )
        .agg(
            (F.max("position") + k).alias("end"),
            F.min("first_window").alias("first_window"),
            F.max("end_window").alias("end_window"),
        )
    )


def _find_false_positive_windows(
    texts: DataFrame, paths: DataFrame, window: int
) -> DataFrame:
    """Return the `start` of each window that has a repeated minimizer but extends past its path and occurs once."""
    fields = ("start", "end", "first_window", "end_window")

    def hash_branching_windows(batch: pa.RecordBatch) -> dict:
        words = word_hashes(to_ragged_bytes(batch["text"]))
        rows, path_starts, path_ends, first_windows, end_windows = flatten_record_lists(
            batch["paths"], *fields
        )
        path_indices = segment_ids(end_windows - first_windows)
        starts = concat_ranges(first_windows, end_windows - first_windows)
        crosses_boundary = (starts < path_starts[path_indices]) | (
            starts + window > path_ends[path_indices]
        )
        rows, starts = rows[path_indices[crosses_boundary]], starts[crosses_boundary]
        fingerprint = SpanHasher(words.values)
        positions = words.bounds[rows] + starts
        return {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": starts,
            "front": fingerprint(positions, positions + window // 2).view(np.int64),
            "whole": fingerprint(positions, positions + window).view(np.int64),
        }

    paths_to_verify = paths.filter(
        (col("first_window") < col("start"))
        | (col("end_window") + window - 1 > col("end"))
    )
    texts_with_paths = texts.join(
        paths_to_verify.groupBy(DOCUMENT_KEY).agg(
            collect_list(struct(*fields)).alias("paths")
        ),
        DOCUMENT_KEY,
    )
    windows = map_text_batches(
        texts_with_paths,
        hash_branching_windows,
        f"{DOCUMENT_KEY_SCHEMA}, start int, front bigint, whole bigint",
    )
    location_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    return (
        windows.groupBy("front", "whole")
        .agg(count("*").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )


def cut_repeated_passages(docs: DataFrame, window: int = 35, k: int = 12) -> DataFrame:
    """Remove every word covered by a window of `window` words that occurs more than once in the corpus.

    Adds `n_words`, `n_removed`, the removed `spans` as word positions, and `kept_text`. All
    occurrences are removed, including within a single document, and repeats are detected on the
    original input. Whitespace between kept words and texts without repeats are unchanged. `k` only
    affects performance. Comparison is by fingerprint: 64 bits for a word and 128 for a window.

    A null text has no words and stays null. Every row is treated as a document regardless of
    `doc_id`, so duplicate rows count as repeats of each other. Empty input gives empty output.
    Existing columns are kept unless an output column has the same name. `docs` is read several times.
    """
    require(1 <= k <= window, "a k-mer must have from one word to a whole window")

    def remove_passages(column: pa.Array, marks: pa.Array) -> pa.Array:
        texts = to_ragged_bytes(column)
        words = find_words(texts)
        rows, starts, ends = covered_spans(
            words.bounds, window, *flatten_record_lists(marks, *MARK_FIELDS)
        )
        start_indices = words.bounds[rows] + starts
        end_indices = words.bounds[rows] + ends
        # Also remove each span's trailing whitespace, or its leading whitespace if the span ends the text.
        at_end = end_indices == words.bounds[rows + 1]
        whitespace_starts = np.where(
            starts == 0, texts.bounds[rows], words.ends[start_indices - 1]
        )
        kept_text = remove_byte_ranges(
            texts,
            np.where(at_end, whitespace_starts, words.starts[start_indices]),
            np.where(
                at_end,
                texts.bounds[rows + 1],
                words.starts.take(end_indices, mode="clip"),
            ),
        )
        kept_text = pc.if_else(column.is_valid(), kept_text.view(pa.string()), None)
        return records(
            n_words=np.diff(words.bounds),
            **span_columns(len(column), rows, starts, ends),
            kept_text=kept_text,
        )

    texts = docs.select(*document_key(), "text")
    paths = stored(find_repeated_paths(texts, window, k))
    false_positive_marks = stored(
        as_marks(
            _find_false_positive_windows(texts, paths, window), -1, end="start + 1"
        )
    )
    remove_udf = make_text_udf(
        remove_passages,
        f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string",
    )
    return apply_marks(
        docs,
        as_marks(paths, 1, "first_window", "end_window").union(false_positive_marks),
        remove_udf,
    )


def drop_repeated_passages(docs: DataFrame, window: int = 35, k: int = 12) -> DataFrame:
    """Apply `cut_repeated_passages` and return the cleaned documents with the input columns.

    Documents that lose all their words are dropped. If present, `n_chars` is recomputed for modified texts.
    """
    cleaned = cut_repeated_passages(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS row"), window, k
    )
    is_unchanged = col("n_removed") == 0
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": when(is_unchanged, col("row")["n_chars"]).otherwise(
            length("kept_text")
        ),
    }
    retained_docs = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_docs.select(
        *[
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
