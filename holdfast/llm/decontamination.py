"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.llm.batches import (
    group_items_by_row,
    make_text_udf,
    records,
    to_ragged_bytes,
)
from holdfast.llm.cgk import ItemIndex
from holdfast.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    require,
    stored,
    unique_column_names,
)
from holdfast.llm.ragged import Ragged
from holdfast.llm.words import word_hashes
from holdfast.operators.frames import union_all

MATCHES_TYPE = (
    "array<struct<item_id: bigint, distance: bigint, start: bigint, end: bigint>>"
)

_WITHOUT_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class MatchingConfig:
    """Match criteria and tuning parameters for the benchmark search.

    A match is a span whose word edit distance from an item is at most `edit_percent` of the item's
    length, rounded down. Items shorter than `min_item_words` are ignored because they can match by
    chance. `recall` is the target detection rate for copies with the maximum number of random edits,
    using only the window aligned with their start. Neighbouring windows increase it further, and
    exact copies are always found. The benchmark is indexed in blocks of about `block_bytes`.
    """

    edit_percent: int = 20
    min_item_words: int = 5
    recall: float = 0.99
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self):
        require(0 <= self.edit_percent <= 30, "the edits must be from 0 to 30 percent")
        require(0 < self.recall < 1, "the recall must lie between 0 and 1")
        require(
            self.min_item_words >= 1 and self.block_bytes >= 1,
            "sizes must be at least 1",
        )


def _split_normalized_words(texts: pa.Array) -> Ragged:
    """Lowercase the texts, tokenize on whitespace and ASCII punctuation, and return the word hashes."""
    data, bounds = to_ragged_bytes(pc.utf8_lower(texts))
    return word_hashes(
        Ragged(
            np.frombuffer(data.tobytes().translate(_WITHOUT_PUNCTUATION), np.uint8),
            bounds,
        )
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    n_blocks = -(
        -(items.agg(F.sum(octet_length("text"))).first()[0] or 1) // block_bytes
    )
    for block_id in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).distinct().toArrow()


def _search_block(block: pa.Table, settings: MatchingConfig) -> Column:
    """Return a column expression that matches `text` against one block of benchmark items."""
    items = _split_normalized_words(block["text"].combine_chunks())
    eligible_rows = np.flatnonzero(items.lengths >= settings.min_item_words)
    if not len(eligible_rows):
        return array().cast(MATCHES_TYPE)
    index = ItemIndex(
        items.take(eligible_rows), settings.edit_percent, settings.recall, settings.seed
    )
    item_ids = block["item_id"].combine_chunks().take(eligible_rows)

    def find_matches(texts: pa.Array) -> pa.Array:
        rows, item_indices, distances, starts, ends = index.search(
            _split_normalized_words(texts)
        ).T
        matches = records(
            item_id=item_ids.take(item_indices),
            distance=distances,
            start=starts,
            end=ends,
        )
        return group_items_by_row(matches, rows, len(texts))

    return make_text_udf(find_matches, MATCHES_TYPE)(make_valid_utf8("text"))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add `matches`, the items of `benchmark` (item_id, text) found in `text`, and a `contaminated` flag.

    Every item-length window of the text is considered, ignoring case and ASCII punctuation. Each
    match contains the `item_id`, the exact edit `distance`, and `start` and `end` word offsets. Only
    the closest match per item is kept, with ties broken by earliest position. Matches are sorted
    by `item_id`.

    Null text in either table never matches, and duplicate benchmark items count once. Duplicate
    documents are retained, and either table may be empty. Other columns are preserved unless an
    output column has the same name.

    Only one block of items is held in memory or sent to tasks at a time. A single block requires no
    shuffle; each additional block costs another scan of the documents, whose matches are joined back.
    """
    *join_keys, prior_matches_col = unique_column_names(docs, *DOCUMENT_KEY, "earlier")
    match_exprs = (
        _search_block(block, settings)
        for block in _iter_benchmark_blocks(benchmark, settings.block_bytes)
    )
    block_results, matches = [], next(match_exprs)
    for next_matches in match_exprs:
        block_results.append(
            stored(
                docs.select(
                    *document_key(join_keys), explode(matches).alias(prior_matches_col)
                )
            )
        )
        matches = next_matches
    if block_results:
        prior_matches = (
            union_all(block_results)
            .groupBy(join_keys)
            .agg(collect_set(prior_matches_col).alias(prior_matches_col))
        )
        docs = docs.select("*", *document_key(join_keys)).join(
            prior_matches, join_keys, "left"
        )
        matches = concat(matches, coalesce(prior_matches_col, array()))
    annotated_docs = docs.withColumn("matches", sort_array(matches)).drop(
        *join_keys, prior_matches_col
    )
    return annotated_docs.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows that `find_benchmark_items` flags as contaminated, returning only the input columns."""
    annotated_docs = find_benchmark_items(
        docs.select("text", struct("*").alias("row")), benchmark, settings
    )
    return annotated_docs.filter(~col("contaminated")).select("row.*")
