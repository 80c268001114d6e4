"""Prune similarity candidates with count-based overlap bounds, without pairwise comparison.

A shingle exclusive to one set in a pool is in every union with that set and in no intersection.
Templated pages, or copies with slightly too many edits, look similar to MinHash but have too many
exclusive shingles to match. Counting them takes linear time and never prunes a true match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    exists,
    floor,
    greatest,
    least,
    log,
    struct,
)

from holdfast.llm.batches import map_text_batches, to_ragged_bytes
from holdfast.llm.frames import salted_join, salt_bitmask, stored
from holdfast.llm.ragged import segment_ids
from holdfast.llm.shingles import shingle_sets
from holdfast.llm.words import mix64

# Set sizes are banded logarithmically by this factor, so sizes up to 2³¹ need about 1,100 bands.
_BAND_FACTOR = 1.02


def _count_exclusive_shingles(members: DataFrame, width: int) -> DataFrame:
    """Count the shingles exclusive to each `set_id` within its `pool` as `n_own`, omitting sets with none."""

    def count_sets_per_shingle(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(to_ragged_bytes(batch["text"]), width)
        rows = segment_ids(sets.lengths)
        # Hash collisions are safe: they can only make a shingle look shared, which prunes fewer sets.
        pool_shingle_keys = (
            sets.values + mix64(batch["pool"].to_numpy().view(np.uint64))[rows]
        )
        keys, first_indices, counts = np.unique(
            pool_shingle_keys, return_index=True, return_counts=True
        )
        id_columns = {
            name: batch[name].take(rows[first_indices]) for name in ("pool", "set_id")
        }
        return {"shingle": keys.view(np.int64), "holders": counts, **id_columns}

    return (
        map_text_batches(
            members,
            count_sets_per_shingle,
            "shingle bigint, holders bigint, pool bigint, set_id bigint",
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.min("pool").alias("pool"),
            F.min("set_id").alias("set_id"),
        )
        .filter("holders = 1")
        .groupBy("pool", "set_id")
        .agg(count("*").alias("n_own"))
    )


def filter_by_overlap_bound(
    pools: DataFrame, texts: DataFrame, is_host: Column, width: int, min_percent: int
) -> DataFrame:
    """Keep rows of `pools` whose set could match another in its `pool`, ignoring host-to-host pairs.

    `pools` has `pool`, `set_id` and `n_shingles`; `texts` maps each `set_id` to its `text`. Each set is
    checked using an upper bound on its Jaccard similarity with each size band in its pool.
    """
    exclusive_counts = _count_exclusive_shingles(
        pools.select("pool", "set_id").join(texts, "set_id"), width
    )
    set_stats = stored(
        pools.join(exclusive_counts, ["pool", "set_id"], "left").fillna(0, ["n_own"])
    )
    size = col("n_shingles")
    n_shared = col("n_shingles") - col("n_own")
    band_stats = set_stats.groupBy(
        "pool", is_host.alias("of_hosts"), floor(log(_BAND_FACTOR, size))
    ).agg(
        F.min(size).alias("size"),
        F.min("n_own").alias("own"),
        F.max(n_shared).alias("shared"),
        salt_bitmask("set_id"),
    )
    pool_stats = band_stats.groupBy("pool").agg(
        collect_list(struct("of_hosts", "size", "own", "shared")).alias("bands"),
        bit_or("lanes").alias("lanes"),
    )

    def can_meet_threshold(band: Column) -> Column:
        max_intersection = least(n_shared, band["shared"])
        min_union = size + greatest(band["own"], band["size"] - max_intersection)
        return ~(is_host & band["of_hosts"]) & (
            100 * max_intersection >= min_percent * min_union
        )

    joined = salted_join(set_stats, pool_stats, ["pool"], ["set_id"])
    return joined.filter(exists("bands", can_meet_threshold)).select(pools.columns)
