from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.errors import InvalidDataError
from holdfast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from holdfast.llm.packing_plan import integer_partitions, plan_layouts, solve_repeats
from holdfast.llm.queries import packed_pieces
from holdfast.llm.shards import ShardLayout, read_shards, write_shards
from holdfast.llm.tokens import IDS_16
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sample_column,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_rows

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 5, 300, 10**9]), min_size=1, max_size=40
).map(lambda counts: np.array([0, *counts]))


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs run from 0 and pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_integer_partitions_sum_to_context_length():
    assert sorted(integer_partitions(5, 3)) == [
        (2, 2, 1),
        (3, 1, 1),
        (3, 2, 0),
        (4, 1, 0),
        (5, 0, 0),
    ]


@settings(deadline=None, database=None)
@given(histograms)
def test_solve_repeats_finds_nonnegative_least_squares_optimum(histogram):
    patterns = np.array(list(integer_partitions(len(histogram) - 1, 3)))
    matrix = np.array(
        [np.bincount(pattern, minlength=len(histogram))[1:] for pattern in patterns]
    )
    repeats = solve_repeats(patterns, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix) / max(histogram.max(), 1)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max(initial=0) < 1e-6
    )


@settings(deadline=None, database=None)
@given(histograms, st.integers(1, 4), st.integers(1, 50))
def test_plan_packs_each_piece_exactly_once(histogram, depth, resolution):
    packed_counts = np.zeros_like(histogram)
    for pieces, repeats in plan_layouts(histogram, depth, resolution):
        assert repeats > 0 and 0 < sum(pieces.elements()) < len(histogram)
        packed_counts += repeats * np.bincount(
            list(pieces.elements()), minlength=len(histogram)
        )
    assert packed_counts.tolist() == histogram.tolist()


def test_solver_outperforms_greedy_longest_first_packing():
    histogram = 1000 * np.bincount(
        [51, 26, 23, 51, 26, 23, 27, 27, 23, 23], minlength=101
    )
    assert sum(layout.repeats for layout in plan_layouts(histogram, depth=4)) == 3000


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, sample_dir):
    pieces = collect_rows(packed_pieces(spark, sample_dir), "start")
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece["doc_id"]].append(
            (piece["start"], piece["length"], piece["ids_crc32"], piece["doc_tokens"])
        )
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch_fast(
        sample_column(sample_dir, "documents", "text")
    )
    for doc_id, encoding in zip(
        sample_column(sample_dir, "documents", "doc_id"), encodings, strict=True
    ):
        ids = np.array([*encoding.ids, 2], "<u4")
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        assert pieces_by_doc[doc_id] == [
            (start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.99 * 4096


def test_edge_case_and_duplicate_rows_round_trip_through_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "same row",
        "same row",
        "a " * 15,
        random_text(Random(1), 3000),
    ]
    docs_df = make_documents(spark, texts, [None] * len(EDGE_CASE_TEXTS) + [1, 1, 1, 2])
    pieces_df = with_conflicting_columns(
        tokenize_and_split(docs_df, tokenizer_path(), 16, 2, IDS_16),
        "offset",
        "_place",
        "_slice",
    )
    packed_df = pack_pieces(pieces_df, 16)
    rows = collect_rows(packed_df)
    assert max(sequence_lengths(rows)) == 16 and sum(
        row["start"] == 0 for row in rows
    ) == len(texts)

    index_df = write_shards(
        assemble_sequences(packed_df), str(tmp_path), ShardLayout(16), waves=1
    )
    slots = {row.sequence_id: row.slot for row in index_df.collect()}
    sequences = list(read_shards(str(tmp_path)))
    for row in rows:
        assert (
            sequences[slots[row["sequence_id"]]][row["offset"] :][
                : row["length"]
            ].tobytes()
            == row["ids"]
        )
        assert (row["_place"], row["_slice"]) == ("_place", "_slice")


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents(spark, []), tokenizer_path(), 16, 2), 16
        ).collect()
        == []
    )
    with pytest.raises(InvalidDataError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (17,), (None,), (16,)], "length int"),
            16,
            order=["length"],
        )
