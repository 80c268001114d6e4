"""Tests for benchmark decontamination. The benchmark items here are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from holdfast.llm.batches import to_ragged_bytes
from holdfast.llm.cgk import ItemIndex
from holdfast.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_benchmark_items,
)
from holdfast.llm.queries import benchmark_contamination
from holdfast.llm.words import word_hashes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    physical_plan,
    random_text,
    sample_column,
    with_conflicting_columns,
)
from tests.support import collect_by_key

QUESTION = "Which river flows through the old town of Éxample, and where does it end?"


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("vocabulary", [30, 10**6])
def test_recall_and_edit_distances_at_max_edits(vocabulary):
    rng = Random(1)
    items = [
        random_text(rng, length, vocabulary)
        for length in (5, 9, 15, 30, 59, 123)
        for _ in range(50)
    ]
    copies = [apply_random_edits(rng, item, len(item.split()) // 5) for item in items]
    texts = [
        f"{random_text(rng, n % 9, vocabulary)} {copy} {random_text(rng, n % 4)}"
        for n, copy in enumerate(copies)
    ]
    index = ItemIndex(
        word_hashes(to_ragged_bytes(pa.array(items))),
        edit_percent=20,
        recall=0.99,
        seed=0,
    )
    matches = index.search(word_hashes(to_ragged_bytes(pa.array(texts))))
    assert sum(
        text_idx == item_idx for text_idx, item_idx, *_ in matches
    ) >= 0.99 * len(items)
    for text_idx, item_idx, distance, start, end in matches:
        text_words = texts[text_idx].split()
        item_words = items[item_idx].split()
        assert (
            distance
            == brute_force.min_edit_distance(item_words, text_words)
            <= len(item_words) // 5
        )
        assert distance == brute_force.min_edit_distance(
            item_words, text_words[start:end]
        )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_matches_only_contaminated_documents(spark, block_bytes):
    rng = Random(1)
    other_item = random_text(rng, 20)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "the old town"),
    ]
    expected = {
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
        QUESTION.upper().replace(",", " -\n"): [(1, 0, 0, 14)],
        "So: " + QUESTION.replace("old", "new").replace("does ", ""): [(1, 2, 1, 14)],
        QUESTION.replace("old town of", "x y z"): [],
        QUESTION[:38]: [],
        QUESTION[38:]: [],
        f"{random_text(rng, 100_000)} {QUESTION} {other_item} {QUESTION}": [
            (None, 0, 100_014, 100_034),
            (1, 0, 100_000, 100_014),
        ],
    }
    docs_df = (
        make_documents(spark, list(expected)).coalesce(1).sortWithinPartitions("doc_id")
    )
    result_df = find_benchmark_items(
        docs_df, make_benchmark(spark, items), MatchingConfig(block_bytes=block_bytes)
    )
    assert collect_by_key(result_df, "text", "matches") == expected


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark):
    docs_df = make_documents(
        spark, [QUESTION, QUESTION, None, None], [1, 1, None, None]
    )
    docs_df = with_conflicting_columns(docs_df, "matches", "row", "earlier")
    items_df = make_benchmark(spark, [(1, QUESTION)])
    assert (
        drop_contaminated(docs_df, items_df).collect()
        == [(None, None, "matches", "row", "earlier")] * 2
    )
    assert (
        find_benchmark_items(docs_df, items_df)
        .filter("contaminated AND earlier = 'earlier'")
        .count()
        == 2
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 4
    assert drop_contaminated(docs_df.limit(0), items_df).collect() == []


def test_detects_sample_corpus_contamination_without_shuffle(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    items = dict(
        zip(
            *(
                sample_column(sample_dir, "benchmark", name)
                for name in ("item_id", "text")
            ),
            strict=True,
        )
    )
    texts = dict(
        zip(
            *(
                sample_column(sample_dir, "documents", name)
                for name in ("doc_id", "text")
            ),
            strict=True,
        )
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        matched_ids, text_words = {
            int(n) for n in row.items.split(",") if n
        }, brute_force.normalized_words(texts[row.doc_id])
        assert matched_ids >= {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        for item_words in (
            brute_force.normalized_words(items[item_id]) for item_id in matched_ids
        ):
            assert (
                brute_force.min_edit_distance(item_words, text_words)
                <= len(item_words) // 5
            )
