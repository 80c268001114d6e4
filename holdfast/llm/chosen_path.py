"""Chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018), adapted for connected components.

Each tree node samples a few MinHash tokens, and sets that agree on them form a child node. The
branching factor is just large enough that a pair at the similarity threshold is expected to share
one child. Small nodes are compared exhaustively on the full sets. The number of independent trees
is determined by the target recall.

A cluster of near-duplicates would remain one large node at any depth. To avoid this, sets are first
pooled by the smallest set ID they share a node with, and each block of a pool is compared with one
common block. This assigns one label to most of a cluster in linear time, and single-label nodes are
skipped. A node also stops branching when its sets are too similar to be separated. In that case,
sets outside the cluster ("guests", as opposed to the "hosts" inside it) are compared blockwise with
all other sets. If the guests span many blocks, sets that cannot match are first pruned using
shingle counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from holdfast.errors import ConfigurationError
from holdfast.llm.batches import CHUNK_BYTES, chunks, map_text_batches, to_ragged_bytes
from holdfast.llm.components import connected_components
from holdfast.llm.frames import DOCUMENT_KEY, salted_join, salt_bitmask, require, stored
from holdfast.llm.overlap_bounds import filter_by_overlap_bound
from holdfast.llm.ragged import Ragged, run_start_mask
from holdfast.llm.shingles import (
    SIGNATURE_DTYPE,
    NUM_PERMUTATIONS,
    cluster_by_jaccard,
    shingle_sets,
)
from holdfast.llm.words import mix64
from holdfast.operators.frames import union_all
from holdfast.operators.joins import broadcast_if_small, split_by_keys

_SKETCH_BITS = 32
# A node stops branching once its mean similarity reaches this fraction of the threshold.
_DENSE_SHARE = 0.7
# Above this many guest blocks, counting a pool's shingles is cheaper than comparing its sets.
_FEW_BLOCKS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for the similarity join.

    `recall` is the probability of finding a pair that is exactly at `min_percent` and must traverse
    all `generations` (tree levels); it is higher for every other pair. Nodes with at most `leaf_size`
    sets stop branching, and nodes at the last level are compared regardless of size. Each task
    compares two blocks, each limited to about `block_sets` sets or `block_shingles` shingles,
    whichever is reached first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999
    generations: int = 3
    leaf_size: int = 128
    block_sets: int = 400
    block_shingles: int = 400_000
    seed: int = 0

    def __post_init__(self):
        require(
            30 <= self.min_percent <= 100,
            "the similarity must be from 30 to 100 percent",
        )
        require(0 < self.recall < 1, "the recall must lie between 0 and 1")
        sizes = (
            self.shingle_words,
            self.generations,
            self.leaf_size,
            self.block_sets,
            self.block_shingles,
        )
        require(
            min(sizes) >= 1 and self.seed >= 0,
            "sizes must be at least 1, and the seed at least 0",
        )

    @property
    def tokens_per_child(self) -> int:
        """Largest token count that a pair at the threshold matches with probability >= 0.5, clamped to 1-8."""
        return max(
            [
                1,
                *(
                    count
                    for count in range(1, 9)
                    if (self.min_percent / 100) ** count >= 0.5
                ),
            ]
        )

    @property
    def children(self) -> int:
        return math.ceil((100 / self.min_percent) ** self.tokens_per_child)

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall.

        Derived from the survival probability of the branching process, weighted over the number of
        tokens on which a pair may agree.
        """
        similarity = self.min_percent / 100
        match_counts = np.arange(NUM_PERMUTATIONS + 1)
        match_probs = [
            math.comb(NUM_PERMUTATIONS, n)
            * similarity**n
            * (1 - similarity) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS + 1)
        ]
        survival_probs = np.ones(NUM_PERMUTATIONS + 1)
        for _ in range(self.generations):
            survival_probs = (
                1
                - (
                    1
                    - (match_counts / NUM_PERMUTATIONS) ** self.tokens_per_child
                    * survival_probs
                )
                ** self.children
            )
        for n_trees in range(1, 1000):
            if np.dot(match_probs, (1 - survival_probs) ** n_trees) <= 1 - self.recall:
                return n_trees
        raise ConfigurationError(
            f"a recall of {self.recall} would take over a thousand trees"
        )


def _expand_child_nodes(
    members: DataFrame, n_children: int, settings: SimilarityConfig
) -> DataFrame:
    """Expand each set's parent `nodes` into one row per child `node`, determined by its `tokens`."""
    tokens_per_child = settings.tokens_per_child

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in chunks(input_batch["tokens"], CHUNK_BYTES)
        ):
            tokens = (
                to_ragged_bytes(batch["tokens"])
                .values.view(SIGNATURE_DTYPE)
                .reshape(-1, NUM_PERMUTATIONS)
            )
            rows = np.repeat(
                batch["nodes"].value_parent_indices().to_numpy(), n_children
            )
            parents = mix64(batch["nodes"].flatten().to_numpy().view(np.uint64))
            nodes = token_selectors = (
                parents[:, None] + np.arange(n_children, dtype=np.uint64)
            ).ravel()
            for _ in range(tokens_per_child):
                token_selectors = mix64(token_selectors)
                nodes = (
                    mix64(nodes ^ token_selectors)
                    + tokens[rows, token_selectors % NUM_PERMUTATIONS]
                )
            passthrough = batch.drop_columns(["tokens", "nodes"]).take(rows)
            yield passthrough.append_column("node", pa.array(nodes.view(np.int64)))

    return members.mapInArrow(
        expand_batches,
        members.drop("tokens", "nodes").selectExpr("*", "0L AS node").schema,
    )


def _count_blocks(condition: Column, settings: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed by the sets matching `condition`."""
    capacity = settings.block_shingles
    weight = least(
        greatest("n_shingles", lit(-(-capacity // settings.block_sets))), lit(capacity)
    )
    return ceil(F.sum(when(condition, weight).otherwise(0)) / capacity)


def _assign_blocks(
    pools: DataFrame, is_host: Column, settings: SimilarityConfig
) -> DataFrame:
    """Hash-partition each `pool` into guest blocks followed by host blocks.

    Adds each set's `block` and its pool's block counts, `guests` and `hosts`.
    """
    block_counts = pools.groupBy("pool").agg(
        _count_blocks(~is_host, settings).alias("guests"),
        _count_blocks(is_host, settings).alias("hosts"),
        salt_bitmask("set_id"),
    )
    n_guest_blocks = col("guests")
    n_host_blocks = col("hosts")
    set_hash = xxhash64("set_id")
    block = when(is_host, n_guest_blocks + pmod(set_hash, n_host_blocks)).otherwise(
        pmod(set_hash, n_guest_blocks)
    )
    return salted_join(pools, block_counts, ["pool"], ["set_id"]).withColumn(
        "block", block
    )


def _compare(tiles: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Cluster the sets in each `tile` by Jaccard similarity, replacing `text` with `root`.

    No pairs are emitted. `root` is the label of the first row, in block order, that a row is
    connected to within its tile, or null if the row has no match.
    """
    shingle_words = settings.shingle_words
    min_percent = settings.min_percent
    passthrough_schema = tiles.drop("text").schema

    def assign_cluster_roots(batch: pa.RecordBatch) -> dict:
        shingles, bounds = shingle_sets(to_ragged_bytes(batch["text"]), shingle_words)
        roots = np.empty(len(batch), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
        ):
            sets = Ragged(
                shingles[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
            roots[start:end] = start + cluster_by_jaccard(sets, min_percent)
        matched_roots = pa.array(roots, mask=np.bincount(roots)[roots] == 1)
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            "root": batch["label"].take(matched_roots),
        }

    return map_text_batches(
        tiles,
        assign_cluster_roots,
        f"{passthrough_schema.toDDL()}, root bigint",
        together="tile",
        order=["block", "label"],
    )


def _assign_initial_labels(
    candidates: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Assign each set a `root` by comparing its block with its pool's block 0. Sets sharing a root are connected."""
    block = col("block")
    tile_numbers = when(block > 0, array(block)).otherwise(
        expr("sequence(1, greatest(guests - 1, 1))")
    )
    block_assignments = _assign_blocks(
        candidates.select("pool", "set_id", "n_shingles", _sketch(), "text"),
        lit(False),
        settings,
    )
    tiles = block_assignments.withColumn("number", explode(tile_numbers)).withColumns(
        {"tile": xxhash64("pool", "number"), "label": col("set_id")}
    )
    deduplicated = _compare(tiles, settings).filter("number = greatest(block, 1)")
    return deduplicated.select("set_id", "n_shingles", "sketch", "root")


def _prune_pools(
    pools: DataFrame, texts: DataFrame, is_host: Column, settings: SimilarityConfig
) -> DataFrame:
    """Drop sets from large pools if they cannot match within their pool. Small pools are left unchanged."""
    guest_block_counts = pools.groupBy("pool").agg(
        _count_blocks(~is_host, settings).alias("guests")
    )
    large_pool_keys = stored(
        guest_block_counts.filter(col("guests") > _FEW_BLOCKS).select("pool")
    )
    small_pools, large_pools = split_by_keys(
        pools, large_pool_keys, large_pool_keys.count()
    )
    if large_pools is None:
        return pools
    return stored(
        small_pools.unionByName(
            filter_by_overlap_bound(
                large_pools,
                texts,
                is_host,
                settings.shingle_words,
                settings.min_percent,
            )
        )
    )


def _find_links_in_pools(
    pools: DataFrame, candidates: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return edges between labels. Pairs of host blocks are skipped, as hosts already share the pool's label."""
    is_host = col("label") == col("pool")
    block = col("block")
    last_block = (
        when(is_host, col("guests")).otherwise(col("guests") + col("hosts")) - 1
    )
    paired_blocks = when(last_block == 0, array(last_block)).otherwise(
        array_remove(sequence(lit(0), last_block), block)
    )
    tile_ids = transform(
        paired_blocks,
        lambda other: xxhash64("pool", least(block, other), greatest(block, other)),
    )
    texts = candidates.select("set_id", "text")
    block_assignments = _assign_blocks(
        _prune_pools(pools, texts, is_host, settings), is_host, settings
    ).filter("guests > 0")
    tiles = block_assignments.join(texts, "set_id").select(
        explode(tile_ids).alias("tile"), "block", "label", "text"
    )
    return _compare(tiles, settings).select("label", "root")


def _mean_similarity() -> Column:
    """Return an aggregate expression that estimates mean Jaccard similarity from each set's `sketch`.

    Two sets with similarity J agree on a sketch bit with probability (1 + J) / 2.
    """
    squared_biases = (
        f"pow(2 * sum(getbit(sketch, {bit})) / count(*) - 1, 2)"
        for bit in range(_SKETCH_BITS)
    )
    return expr(" + ".join(squared_biases)) / _SKETCH_BITS


def _sketch() -> Column:
    """Build a 1-bit MinHash sketch from a set's first `_SKETCH_BITS` tokens."""
    token_bytes = np.dtype(SIGNATURE_DTYPE).itemsize
    bits = (
        f"shiftleft(xxhash64(substring(tokens, {n * token_bytes + 1}, {token_bytes})) & 1, {n})"
        for n in range(_SKETCH_BITS)
    )
    return expr(" + ".join(bits)).alias("sketch")


def _build_leaf_pools(
    members: DataFrame, candidates: DataFrame, settings: SimilarityConfig
) -> Iterator[DataFrame]:
    """Expand nodes that contain multiple labels, yielding the leaf members at each level.

    Leaves with the same representative label form one pool, so a set is sent to that pool once
    rather than once per tree.
    """
    label = coalesce("root", "set_id")
    for depth in range(1, settings.generations + 1):
        is_last = depth == settings.generations
        is_dense = _mean_similarity() >= _DENSE_SHARE * settings.min_percent / 100
        nodes = members.groupBy("node").agg(
            (F.min(label) != F.max(label)).alias("mixed"),
            ((F.count("*") <= settings.leaf_size) | is_dense | is_last).alias(
                "is_leaf"
            ),
            coalesce(F.min("root"), F.min("set_id")).alias("pool"),
            salt_bitmask("set_id"),
        )
        members = stored(
            salted_join(members, nodes.filter("mixed"), ["node"], ["set_id"])
        )
        yield members.filter("is_leaf").select(
            "pool", "set_id", "n_shingles", label.alias("label")
        )
        if is_last or members.filter("NOT is_leaf").isEmpty():
            return
        # A set belongs to at most a few nodes per tree, so collect them and join its tokens only once.
        grouped_by_set = members.filter("NOT is_leaf").groupBy(
            "set_id", "n_shingles", "sketch", "root"
        )
        nodes_by_set = grouped_by_set.agg(collect_list("node").alias("nodes"))
        members = _expand_child_nodes(
            nodes_by_set.join(candidates.select("set_id", "tokens"), "set_id"),
            settings.children,
            settings,
        )


def find_similar_set_components(
    sets: DataFrame, texts: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return each candidate `set_id` with its `component`, identified by the ID of one member set.

    `sets` must contain distinct, non-empty sets with `set_id`, `n_shingles`, `tokens` and the
    document key of a row in `texts` that produces the set.
    """
    roots = sets.select(
        "set_id", array(lit(settings.seed).cast("bigint")).alias("nodes"), "tokens"
    )
    members = _expand_child_nodes(roots, settings.trees * settings.children, settings)
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("set_id").alias("first"),
        salt_bitmask("set_id"),
    )
    members = stored(
        salted_join(
            members, nodes.filter("size > 1").drop("size"), ["node"], ["set_id"]
        )
    )

    pool_assignments = members.groupBy("set_id").agg(F.min("first").alias("pool"))
    candidates = stored(
        sets.join(pool_assignments, "set_id")
        .join(texts, DOCUMENT_KEY)
        .dropDuplicates(["set_id"])
    )
    initial_labels = stored(_assign_initial_labels(candidates, settings))

    leaves = union_all(
        _build_leaf_pools(
            members.drop("first").join(initial_labels, "set_id", "left"),
            candidates,
            settings,
        )
    )
    components = connected_components(
        _find_links_in_pools(stored(leaves.distinct()), candidates, settings)
    )
    labels = initial_labels.selectExpr("set_id", "coalesce(root, set_id) AS node")
    component_assignments = labels.join(broadcast_if_small(components), "node", "left")
    return component_assignments.selectExpr(
        "set_id", "coalesce(component, node) AS component"
    )
