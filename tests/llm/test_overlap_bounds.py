from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from holdfast.llm.overlap_bounds import filter_by_overlap_bound
from tests.llm import brute_force
from tests.llm.corpus import apply_random_edits, random_text


@pytest.mark.parametrize("min_percent", [50, 80])
def test_overlap_filter_has_no_false_negatives(spark, min_percent):
    rng, rows = Random(1), []
    for pool in range(40):
        base = random_text(rng, rng.randrange(20, 90), rng.choice([8, 10**6]))
        for _ in range(12):
            text = f"{apply_random_edits(rng, base, rng.randrange(8))} {random_text(rng, rng.randrange(9))}"
            rows.append(
                (
                    pool,
                    len(rows),
                    len(brute_force.shingles(text, 3)),
                    rng.random() < 0.3,
                    text,
                )
            )
    sets = [brute_force.shingles(text, 3) for *_, text in rows]
    matched_ids = set()
    for (pool, a, _, a_is_host, _), (other_pool, b, _, b_is_host, _) in combinations(
        rows, 2
    ):
        if pool == other_pool and not (a_is_host and b_is_host):
            if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b]):
                matched_ids |= {a, b}

    pools_df = spark.createDataFrame(
        rows,
        "pool bigint, set_id bigint, n_shingles bigint, hosts boolean, text string",
    )
    candidates_df = filter_by_overlap_bound(
        pools_df.drop("text"),
        pools_df.select("set_id", "text"),
        col("hosts"),
        3,
        min_percent,
    )
    assert matched_ids and matched_ids <= {
        row.set_id for row in candidates_df.collect()
    } < set(range(len(rows)))
