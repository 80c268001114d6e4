from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bit_count, count

from holdfast.llm.batches import chunks, to_ragged_bytes, rebatch_by_key
from holdfast.llm.components import connected_components
from holdfast.llm.frames import salted_join, salt_bitmask
from holdfast.llm.ragged import sliding_min
from holdfast.llm.words import word_hashes
from tests.llm import brute_force
from tests.support import collect_by_key

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\0é \n\x0b\x1f", max_size=40), min_size=1))
def test_word_hashes_match_only_for_equal_words(texts):
    hashes = word_hashes(
        to_ragged_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    words = [word for text in texts for word in brute_force.split_words(text)]
    assert hashes.lengths.tolist() == [
        len(brute_force.split_words(text)) for text in texts
    ]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    assert sliding_min(np.array(values), width).tolist() == list(
        map(min, brute_force.windows(values, width))
    )


def test_chunks_split_after_oversized_text():
    texts = pa.array(["ab", None, "c" * 50, "de", "fg"])
    assert list(chunks(texts, 10)) == [slice(0, 3), slice(3, 5)]


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 7), st.integers(1, 12))
def test_rebatch_keeps_each_key_in_one_batch(keys, batch_rows, target_bytes):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["xx"] * len(keys), pa.string()),
        }
    )
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_rows), "key", target_bytes)
    ]
    assert sum(batches, []) == sorted(keys)
    assert all(first[-1] < second[0] for first, second in pairwise(batches))
    assert all(2 * batch.index(batch[-1]) < target_bytes for batch in batches)


def test_salted_join_spreads_hot_key_over_all_salts_without_duplicates(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id div 2) AS key")
    key_stats_df = skewed_df.groupBy("key").agg(
        count("*").alias("size"), salt_bitmask("id")
    )
    assert key_stats_df.filter("key = -1").select(bit_count("lanes")).first()[0] == 64
    joined_df = salted_join(skewed_df, key_stats_df, ["key"], ["id"])
    assert collect_by_key(joined_df.groupBy("size").count(), "size", "count") == {
        1000: 1000,
        2: 2000,
    }


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [*pairwise(range(40)), *((500, n) for n in range(100, 400)), (7, 7), (3, 2)]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(70)]
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert collect_by_key(result_df, "node", "component") == brute_force.components(
        {n for edge in edges for n in edge}, edges
    )
