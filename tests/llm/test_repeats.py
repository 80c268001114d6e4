"""Test word-level and byte-level substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.bwt import compute_capped_lcp, build_suffix_array
from holdfast.llm.byte_repeats import cut_repeated_bytes
from holdfast.llm.passages import cut_repeated_passages, drop_repeated_passages
from holdfast.llm.queries import repeated_bytes, repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_documents,
    apply_random_edits,
    random_text,
    sample_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

CONFLICTING_COLUMNS = ("marks", "id_hash", "start", "_record")


@pytest.fixture(scope="module")
def tangled(spark):
    """Return a corpus with overlapping repeats, and its row count.

    Includes exact and near duplicates, a shared passage, periodic texts, and texts
    with a vocabulary so small that every repeat has multiple continuations.
    """
    rng = Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "twice over " * 9,
        "twice over " * 9,
        base,
        base.replace(" ", "\n"),
        f"{long_text} {long_text[:900]}",
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(25)]
    texts += [
        f"{random_text(rng, n)} {passage} é{random_text(rng, 30 - n)}"
        for n in range(30)
    ]
    texts += [
        f"{random_text(rng, 5)} {(random_text(rng, n) + ' ') * m}end"
        for n in (1, 2, 9)
        for m in (2, 7, 8, 9, 400)
    ]
    texts += [random_text(rng, rng.randrange(60), vocabulary=3) for _ in range(40)]
    ids = [None] * 5 + [1] * 10 + list(range(len(texts) - 15))
    return with_conflicting_columns(
        make_documents(spark, texts, ids), *CONFLICTING_COLUMNS, "spans"
    ), len(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 2, 2, 257]), max_size=80), st.integers(1, 20))
def test_suffix_array_and_capped_lcp_match_brute_force(text, cap):
    symbols = [*text, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.uint16)).tolist() == suffix_array
    lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(suffix_array)
    ]
    bwt = np.array([symbols[start - 1] for start in suffix_array], np.uint16)
    assert compute_capped_lcp(bwt, cap).tolist() == [
        0,
        *(min(length, cap) for length in lcp),
    ]


@pytest.mark.parametrize(("window", "k"), [(8, 3), (35, 12)])
def test_passages_match_brute_force(tangled, window, k):
    docs, count = tangled
    rows = cut_repeated_passages(docs, window, k).collect()
    assert len(rows) == count
    texts = [brute_force.split_words(row.text) for row in rows]
    for row, words, spans in zip(
        rows, texts, brute_force.repeated_spans(texts, window), strict=True
    ):
        expected_words = brute_force.remove_spans(words, spans)
        assert (row.spans, row.n_words, row.n_removed) == (
            spans,
            len(words),
            len(words) - len(expected_words),
        )
        assert list(brute_force.split_words(row.kept_text)) == expected_words and (
            spans or row.kept_text == row.text
        )
        assert tuple(row[name] for name in CONFLICTING_COLUMNS) == CONFLICTING_COLUMNS


@pytest.mark.parametrize(("length", "block_segments"), [(24, 1024), (150, 3)])
def test_bytes_match_brute_force(tangled, length, block_segments):
    docs, count = tangled
    rows = cut_repeated_bytes(docs, length, block_segments).collect()
    assert len(rows) == count
    texts = [(row.text or "").encode() for row in rows]
    for row, data, spans in zip(
        rows, texts, brute_force.repeated_spans(texts, length), strict=True
    ):
        expected_bytes = bytes(brute_force.remove_spans(data, spans))
        assert (row.spans, row.kept_bytes) == (spans, expected_bytes)
        assert (row.n_bytes, row.n_removed) == (
            len(data),
            len(data) - len(expected_bytes),
        )
        assert tuple(row[name] for name in CONFLICTING_COLUMNS) == CONFLICTING_COLUMNS


def test_byte_matches_respect_document_boundaries_but_may_split_characters(spark):
    texts = ["xabc", "defy", "abcdef", "12345é", "12345è"]
    rows = collect_rows(
        cut_repeated_bytes(
            make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id"), 6
        ),
        "doc_id",
    )
    assert [row["kept_bytes"] for row in rows] == [
        b"xabc",
        b"defy",
        b"abcdef",
        b"\xa9",
        b"\xa8",
    ]


def test_passage_removal_preserves_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, "one\n\na b c\ttwo  three", 0),
        (2, " a b c ", 0),
        (3, "four\na b c\n", 0),
    ]
    rows += [(4, "a b", 9), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    deduplicated_df = drop_repeated_passages(docs, window=3, k=2)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.collect()) == [
        (1, "one\n\ntwo  three", 15),
        (3, "four", 4),
        (4, "a b", 9),
        (5, None, None),
    ]


@pytest.mark.parametrize("cut", [cut_repeated_passages, cut_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_and_null_text(spark, cut, texts):
    assert [row.n_removed for row in cut(make_documents(spark, texts)).collect()] == [
        0
    ] * len(texts)


def test_sample_corpus_passages_match_sql(spark, corpus_dir):
    assert_matches_statement(
        repeated_passages(spark, corpus_dir), "repeated_passages", corpus_dir
    )


def test_sample_corpus_bytes_match_brute_force(spark, corpus_dir):
    ids = sample_column(corpus_dir, "documents", "doc_id")
    expected = []
    texts = [
        (text or "").encode() for text in sample_column(corpus_dir, "documents", "text")
    ]
    for doc_id, data, spans in zip(
        ids, texts, brute_force.repeated_spans(texts, 400), strict=True
    ):
        expected_bytes = bytes(brute_force.remove_spans(data, spans))
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(expected_bytes),
                len(spans),
                hashlib.sha256(expected_bytes).hexdigest(),
            )
        )
    result = repeated_bytes(spark, corpus_dir)
    assert_same_rows(result.collect(), expected, result.columns)
