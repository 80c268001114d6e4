"""Compare the skew-safe operators with brute-force results on inputs split across many partitions."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
)

from holdfast.errors import InvalidDataError
from holdfast.operators import ordered
from holdfast.operators.distributions import histograms, ks_between_sketches
from holdfast.operators.frames import collect_as_array, merge_single_rows
from holdfast.operators.joins import (
    as_of_join,
    broadcast_if_small,
    interval_join,
    split_hot_keys,
)
from holdfast.operators.keys import require_one_to_one, require_unique
from holdfast.operators.ordered import (
    with_row_number,
    quartile_of,
    with_running_aggregates,
    top_per_group,
)
from holdfast.operators.percentiles import percentiles
from holdfast.session import materialize
from tests.support import assert_same_frames, parse_ts, collect_by_key


@pytest.fixture(scope="module", autouse=True)
def every_partition_kept(spark):
    """Disable AQE partition coalescing, which would merge the partitions of these small inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = random.Random(7)
    keys = ["hot"] * 6 + [None, None, "a", "b", "c"]
    return [
        (
            row_id,
            rng.choice([*keys, f"single{row_id}"]),
            rng.randrange(40),
            rng.choice([None] * 200 + [row_id]),
        )
        for row_id in range(6_000)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return materialize(
        spark.createDataFrame(skewed_rows, "id long, key string, value long, rare long")
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, groups):
    order_by = [desc("value"), "id"]
    group_window = Window.partitionBy(*groups)
    running_window = group_window.orderBy(*order_by)
    expected = skewed.select(
        "*",
        F.sum("value").over(running_window).alias("sum"),
        F.sum("value").over(group_window).alias("total"),
        last("rare", True).over(running_window).alias("seen"),
        lag("id").over(running_window).alias("before"),
        lead("id").over(running_window).alias("after"),
    )
    aggregates = {
        "sums": {"sum": "value"},
        "totals": {"total": "value"},
        "latest": {"seen": "rare"},
    }
    actual = with_running_aggregates(
        skewed,
        groups,
        order_by,
        **aggregates,
        previous={"before": "id"},
        following={"after": "id"},
    )
    assert_same_frames(actual, expected)


def test_hot_key_is_spread_across_partitions(skewed, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with_row_number(skewed, ["key"], ["value", "id"], "n")
    partition_sizes = collect_by_key(
        materialized_dfs[0].where("key = 'hot'").groupBy("_slice").count(),
        "_slice",
        "count",
    )
    assert max(partition_sizes.values()) < 0.4 * sum(partition_sizes.values())


def test_quartile_boundaries_match_interpolated_quantiles(spark):
    positions = spark.range(2, 40).select(
        "id", explode(sequence(lit(1), "id")).alias("position")
    )
    actual = positions.select("*", quartile_of(col("position"), col("id"))).collect()
    for size, position, quartile in actual:
        edges = np.quantile(np.arange(1, size + 1), [0.25, 0.5, 0.75])
        assert quartile == 1 + np.sum(position > edges)
    assert spark.range(1).select(quartile_of(lit(1), lit(1))).first()[0] == 1


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_per_group_handles_small_and_large_limits(skewed, limit):
    rank = row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected = skewed.withColumn("n", rank).where(col("n") <= limit)
    assert_same_frames(
        top_per_group(skewed, ["key"], ["value", "id"], limit, "n"), expected
    )


def test_percentiles_match_numpy(skewed, skewed_rows):
    actual = percentiles(
        skewed.where("key = 'hot' OR id < 30"), ["key"], "id", [0, 33, 50, 95, 100]
    ).collect()
    assert actual
    for key, percentile, value in actual:
        values = [
            row_id
            for row_id, k, *_ in skewed_rows
            if k == key and (k == "hot" or row_id < 30)
        ]
        assert value == pytest.approx(np.percentile(values, percentile))


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nearest_fact(skewed, skewed_rows, forward, strict):
    facts = [
        (key, time, row_id)
        for row_id, key, time, _ in skewed_rows
        if key and row_id % 97 == 0
    ]
    non_null_df = skewed.where("key IS NOT NULL")
    joined_df = as_of_join(
        non_null_df,
        non_null_df.where("id % 97 = 0"),
        ["key"],
        at="value",
        fact_time="value",
        value="id",
        name="fact",
        forward=forward,
        strict=strict,
    )

    def find_nearest_fact_id(key, time):
        candidates = [
            (t, row_id)
            for k, t, row_id in facts
            if k == key and (t >= time if forward else t <= time)
        ]
        eligible = [
            (t, row_id) for t, row_id in candidates if not (strict and t == time)
        ]
        return (min if forward else max)(eligible, default=(None, None))[1]

    assert collect_by_key(joined_df, "id", "fact") == {
        row_id: find_nearest_fact_id(key, t) for row_id, key, t, _ in skewed_rows if key
    }


@pytest.mark.parametrize("lane_points", [2, 1_000])
def test_interval_join_returns_each_match_once(spark, lane_points):
    rng = random.Random(3)
    base_ts = parse_ts("1969-12-01")
    intervals = [(i, i % 2, base_ts + timedelta(rng.randrange(60))) for i in range(30)]
    intervals = [
        (*interval, interval[2] + timedelta(rng.choice([-1, 0, 14, 45])))
        for interval in intervals
    ]
    points = [
        (i, i % 2, base_ts + timedelta(rng.randrange(200) / 2)) for i in range(100)
    ]
    joined_df = interval_join(
        spark.createDataFrame(
            intervals, "span int, key int, start timestamp_ntz, end timestamp_ntz"
        ),
        spark.createDataFrame(points, "point int, key int, at timestamp_ntz"),
        "key",
        start="start",
        end="end",
        at="at",
        lane_points=lane_points,
    )
    expected = [
        (interval_id, point_id)
        for interval_id, key, start, end in intervals
        for point_id, k, t in points
        if k == key and start <= t <= end
    ]
    assert sorted(joined_df.select("span", "point").collect()) == expected


def test_split_hot_keys_splits_only_when_hot_keys_exist(skewed):
    non_null_df = skewed.where("key IS NOT NULL")
    regular_df, hot_df = split_hot_keys(non_null_df, "key", 2_000)
    assert hot_df.select("key").distinct().collect() == [("hot",)]
    assert regular_df.count() + hot_df.count() == non_null_df.count()
    assert split_hot_keys(non_null_df, "key", 6_000)[1] is None


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(
    spark, capsys, limit, is_broadcast
):
    broadcast_if_small(spark.range(10), limit).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_histograms_skip_non_finite_values_and_keep_empty_bins(spark):
    values = [0.0, 1.0, 3.0, 3.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame(
        [(value, 2) for value in values], "spread double, constant int"
    )
    bins = histograms(df, df.columns, 4)
    assert collect_by_key(bins.where("metric = 'spread'"), "bin", "rows_n") == {
        0: 1,
        1: 1,
        2: 0,
        3: 2,
    }
    assert collect_by_key(bins.where("metric = 'constant'"), "bin", "rows_n") == {
        0: 7,
        1: 0,
        2: 0,
        3: 0,
    }


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ([1, 1, 1, 1], [1, 1, 1, 1], 0),
        ([0, 0, 0, 1], [0, 1, 1, 1], 0.5),
        ([1, 2, 3, 4], [5, 6, 7, 8], 1),
    ],
)
def test_ks_distance_between_sketches_handles_ties(spark, first, second, distance):
    sketches = [lit(quantiles).cast("array<double>") for quantiles in (first, second)]
    assert spark.range(1).select(ks_between_sketches(*sketches)).first()[0] == distance


def test_key_validation_errors_report_invalid_key(spark):
    ids = spark.range(3)
    require_one_to_one(ids, ids, ["id"], "both")
    with pytest.raises(InvalidDataError, match="repeats the key {'id': 0}"):
        require_unique(ids.union(spark.range(1)), ["id"], "the table")
    with pytest.raises(InvalidDataError, match="{'id': 3}"):
        require_one_to_one(ids, spark.range(4), ["id"], "both")


def test_report_sections_are_sorted_and_may_be_empty(spark):
    ids = spark.range(3)
    row = merge_single_rows(
        collect_as_array(ids, "down", [-col("id")]),
        collect_as_array(ids.limit(0), "none"),
    ).first()
    assert row.asDict(recursive=True) == {
        "down": [{"id": 2}, {"id": 1}, {"id": 0}],
        "none": [],
    }
