from __future__ import annotations

from random import Random

import pytest

from holdfast.errors import ConfigurationError
from holdfast.llm import chosen_path
from holdfast.llm.chosen_path import SimilarityConfig
from holdfast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from holdfast.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def test_sample_corpus_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_statement(
        near_duplicates(spark, corpus_dir), "near_duplicates", corpus_dir
    )


def test_handles_oversized_nodes_chains_and_pairs_at_threshold(spark):
    rng = Random(1)
    base = random_text(rng, 100)
    chain = [random_text(rng, 120)]
    long_text = random_text(rng, 60_000)
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    rng.shuffle(chain)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *chain,
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(150)]
    # Texts that are half boilerplate overfill tree nodes without being near-duplicates, forcing those nodes to split.
    for text in (f"{base} {random_text(rng, 70)}" for _ in range(60)):
        texts += [text, apply_random_edits(rng, text, 5)]
    for prefix_length in [11] * 200 + [10] * 20:
        words = random_text(rng, 13).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]

    small_node_config = SimilarityConfig(
        shingle_words=4, leaf_size=6, block_sets=12, block_shingles=5_000
    )
    rows = find_near_duplicate_groups(
        make_documents(spark, texts), small_node_config
    ).collect()
    expected = brute_force.near_duplicate_components(dict(enumerate(texts)), 4, 80)
    assert sorted(rows) == [
        (n, len(brute_force.shingles(text, 4)), expected[n], expected[n] == n)
        for n, text in enumerate(texts)
    ]


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    rng = Random(1)
    original_compare = chosen_path._compare
    row_counts = []
    base = random_text(rng, 200)
    monkeypatch.setattr(
        chosen_path,
        "_compare",
        lambda df, config: row_counts.append(df.count())
        or original_compare(df, config),
    )
    docs_df = make_documents(spark, [f"{base} {i}" for i in range(2000)])
    assert (
        find_near_duplicate_groups(docs_df, SimilarityConfig(block_sets=20))
        .filter("kept")
        .count()
        == 1
    )
    assert sum(row_counts) < 3 * 2000


def test_shared_template_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(1)
    original_compare = chosen_path._compare
    row_counts = []
    template = random_text(rng, 104)
    # Two pages are near-duplicates if they add at most 25 words in total; the first two are exactly at the threshold.
    texts = [
        f"{template} {random_text(rng, n_added)}"
        for n_added in [12, 13, *rng.choices(range(14, 30), k=500)]
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-15:]]
    monkeypatch.setattr(
        chosen_path,
        "_compare",
        lambda df, config: row_counts.append(df.count())
        or original_compare(df, config),
    )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(block_sets=20)
    )
    expected = brute_force.near_duplicate_components(dict(enumerate(texts)), 5, 80)
    assert (
        expected[1] == 0
        and collect_by_key(groups_df, "doc_id", "component_id") == expected
    )
    assert sum(row_counts) < 4 * len(texts)


def test_deduplication_handles_duplicate_rows_and_ids(spark):
    rng = Random(1)
    first, second, third = (random_text(rng, 200) for _ in range(3))
    rows = [
        (3, first),
        (3, first),
        (None, first),
        (4, f"{first} more"),
        (3, second),
        (None, third),
        (5, ""),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        "row",
        "text_hash",
        "leader",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, first), (3, second), (None, third), (5, ""), (6, "")]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_grouping_preserves_rows_with_null_and_duplicate_ids(spark):
    groups_df = find_near_duplicate_groups(
        make_documents(spark, ["a", "a", "a", None, None], [2, 2, None, None, 7])
    )
    expected = [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (7, 0, 7, True),
        (None, 0, None, True),
        (None, 1, 2, False),
    ]
    assert sorted(map(tuple, groups_df.collect()), key=str) == expected


def test_tree_count_increases_with_recall_and_depth():
    assert (
        SimilarityConfig(recall=0.9).trees
        < SimilarityConfig().trees
        < SimilarityConfig(generations=8).trees
    )
    assert SimilarityConfig(min_percent=100).trees == 1
    with pytest.raises(ConfigurationError):
        SimilarityConfig(recall=1)
