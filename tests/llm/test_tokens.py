from __future__ import annotations

import json
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.errors import ConfigurationError
from holdfast.llm import bpe
from holdfast.llm.queries import token_counts
from holdfast.llm.tokens import IDS_16, count_tokens, encode_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    sample_column,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "a",
    "aa",
    "The",
    "'s",
    "'LL",
    "7",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request):
    path = tokenizer_path(request.param)
    encoder = bpe.BytePairEncoder(path)
    reference_tokenizer = Tokenizer.from_file(path)

    def assert_matches_reference(texts) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
        assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    return assert_matches_reference


def test_edge_case_texts(assert_same_ids):
    assert_same_ids(
        [
            *EDGE_CASE_TEXTS,
            "a<|endoftext|>b <|startoftext|>",
            "<|ENDOFTEXT|>",
            "aaaaaaa !!!!! it's",
        ]
    )


def test_every_latin_character_in_context(assert_same_ids):
    assert_same_ids(
        [f"a{c}b {c} .{c}{c}1 '{c} a{c}\u0338" for c in map(chr, range(0x310))]
    )


def test_very_long_words(assert_same_ids):
    assert_same_ids(["a" * 200_001, "".join(Random(1).choices("etaoinshr", k=20_000))])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encoding_is_correct_after_cache_reset(assert_same_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 60)
    for text in ("one two three four five", "five six", "six one seven"):
        assert_same_ids([text])


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ConfigurationError, match="byte-level"):
        bpe.BytePairEncoder(str(tmp_path / "other.json"))


def test_sample_corpus_counts_match_reference_without_shuffle(spark, corpus_dir):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in zip(
        *(sample_column(corpus_dir, "documents", c) for c in ("doc_id", "text")),
        strict=True,
    ):
        n_tokens = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 2048))
    counts_df = token_counts(spark, corpus_dir)
    assert "Exchange" not in physical_plan(counts_df)
    assert_same_rows(counts_df.collect(), expected, counts_df.columns)


def test_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a b", "a b", None], [1, 1, None]), "n_tokens", "ids"
    )
    counts_df = count_tokens(docs, tokenizer_path())
    assert sorted((row.n_tokens, row.ids) for row in counts_df.collect()) == [
        (0, "ids"),
        (2, "ids"),
        (2, "ids"),
    ]
    encoded = encode_tokens(docs, tokenizer_path(), end_id=2, dtype=IDS_16).collect()
    assert sorted(np.frombuffer(row.ids, IDS_16).tolist() for row in encoded) == [
        [2],
        [320, 321, 2],
        [320, 321, 2],
    ]
    assert count_tokens(docs.limit(0), tokenizer_path()).collect() == []


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The first text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT explode(array(string(X'61FF'), 'a\ufffd')) AS text")
    assert (
        count_tokens(docs, tokenizer_path()).select("n_tokens").distinct().count() == 1
    )
