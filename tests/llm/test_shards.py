from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.errors import AlreadyPublishedError, InvalidDataError, MissingDataError
from holdfast.llm.queries import training_shards
from holdfast.llm.shards import (
    ShardLayout,
    concatenate_documents,
    feistel_permute,
    read_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sample_column,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_rows

END_ID = 49407
LAYOUT = ShardLayout(window=16, pad_id=END_ID, shard_size=100)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_slots_form_a_permutation(count):
    assert sorted(feistel_permute(np.arange(count), count, "key")) == list(range(count))


def test_slot_depends_only_on_sequence_id_and_key():
    sequence_ids = np.arange(5000)
    slots, other_slots = (
        feistel_permute(sequence_ids, 5000, key) for key in ("first", "second")
    )
    assert (feistel_permute(sequence_ids[::7], 5000, "first") == slots[::7]).all()
    assert (
        np.abs(
            np.corrcoef([sequence_ids, slots, other_slots, np.roll(slots, 1)])
            - np.eye(4)
        ).max()
        < 0.06
    )
    assert 0 <= feistel_permute(np.array([10**13 - 1]), 10**13, "first")[0] < 10**13


def test_documents_round_trip_through_shards(spark, tmp_path):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, n) for n in range(30)),
        random_text(rng, 2000),
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 3), 7, 7]),
        "stream",
        "ids",
        "slot",
    )
    sequences, coalesced_sequences = (
        concatenate_documents(df, tokenizer_path(), LAYOUT, END_ID, 10)
        for df in (docs, docs.coalesce(1))
    )
    assert collect_rows(sequences, "sequence_id") == collect_rows(
        coalesced_sequences, "sequence_id"
    )

    index = collect_rows(write_shards(sequences, str(tmp_path), LAYOUT), "sequence_id")
    stored = list(read_shards(str(tmp_path)))
    assert (
        sorted(row["slot"] for row in index)
        == list(range(len(stored)))
        != [row["slot"] for row in index]
    )
    ids = np.concatenate([stored[row["slot"]][: row["n_tokens"]] for row in index])
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert Counter(
        tuple(part) for part in np.split(ids, np.flatnonzero(ids == END_ID)[:-1] + 1)
    ) == Counter(
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID)
        for text in texts
    )

    for row in index:
        data = (tmp_path / f"shard-{row['shard']:08d}.bin").read_bytes()
        assert (
            zlib.crc32(data[row["byte_offset"] :][: 2 * row["n_tokens"]])
            == row["ids_crc32"]
        )
    for start_slot in (99, 100, 257, len(stored)):
        assert np.array_equal(
            list(read_shards(str(tmp_path), start_slot)), stored[start_slot:]
        )
    with pytest.raises(AlreadyPublishedError):
        write_shards(sequences, str(tmp_path), LAYOUT)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_heavily_duplicated_row_does_not_skew_streams(spark, doc_id):
    texts = ["again"] * 200 + ["other"] * 399 + [None]
    docs = make_documents(spark, texts, [doc_id] * 200 + [*range(399), doc_id])
    large_window_layout = ShardLayout(window=4096, pad_id=END_ID)
    sequences, coalesced_sequences = (
        collect_rows(
            concatenate_documents(
                df, tokenizer_path(), large_window_layout, END_ID, 16
            ),
            "sequence_id",
        )
        for df in (docs, docs.coalesce(1))
    )
    assert sequences == coalesced_sequences
    streams = [np.frombuffer(row["ids"], "<u2") for row in sequences]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        token_id
        for text in texts
        for token_id in (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        )
    ]
    assert sorted(np.concatenate(streams)) == sorted(expected)
    assert max((ids == END_ID).sum() for ids in streams) < 3 * 16


def test_empty_input_writes_only_manifest(spark, tmp_path):
    with pytest.raises(MissingDataError):
        next(read_shards(str(tmp_path)))
    sequences = concatenate_documents(
        make_documents(spark, []), tokenizer_path(), LAYOUT, END_ID
    )
    assert (
        write_shards(sequences, str(tmp_path), LAYOUT).collect()
        == list(read_shards(str(tmp_path)))
        == []
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(0, b""), (2, b"")],
        [(0, b""), (0, b""), (2, b"")],
        [(None, b"")],
        [(0, None)],
        [(0, b"ab" * 17)],
    ],
)
def test_rejects_invalid_sequences(spark, tmp_path, rows):
    with pytest.raises(InvalidDataError):
        write_shards(
            spark.createDataFrame(rows, "sequence_id bigint, ids binary"),
            str(tmp_path),
            LAYOUT,
        )


def test_writes_all_sample_corpus_tokens(spark, corpus_dir, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = sample_column(corpus_dir, "documents", "text")
    index = training_shards(spark, corpus_dir, str(tmp_path)).collect()
    assert sum(row.n_tokens for row in index) == sum(
        len(tokenizer.encode(text or "")) + 1 for text in texts
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.bin"))
        == len(index) * 2 * 4096
    )
