from __future__ import annotations

import re
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct, udf
from holdfast.features.history import Measures, OrderHistory
from holdfast.features.labels import CHURN_VARIANTS, churn_labels
from holdfast.features.matrix import (
    build_current_features,
    build_feature_matrices,
    feature_matrix,
)
from holdfast.features.quality import approx_feature_drift, summarize_matrix
from holdfast.orders.layer import order_layer, with_buyer
from holdfast.sources.tables import Tables
from holdfast.sql_statements import build_statement
from tests.support import (
    assert_matches_statement,
    assert_same_frames,
    parse_ts,
    collect_by_key,
    connect_duckdb,
    purchase_tables,
    collect_rows,
)

# One-time buyers that bound the date range so that July 1 is the only snapshot date.
BOUNDARY_PURCHASES = [
    ("opener", parse_ts("2024-01-03"), 1.0),
    ("closer", parse_ts("2024-11-28"), 1.0),
]
SNAPSHOT = parse_ts("2024-07-01")


def test_churn_horizon_scales_with_purchase_gap_and_is_end_inclusive(spark, input_of):
    def make_purchases(customer: str, gap_days: int, repurchase_delay: timedelta):
        last_purchase_ts = SNAPSHOT - timedelta(35)
        return [
            (customer, ts, 1.0)
            for ts in (
                last_purchase_ts - timedelta(gap_days),
                last_purchase_ts,
                SNAPSHOT + repurchase_delay,
            )
        ]

    purchases = [
        *make_purchases("rounded_down", 66, timedelta(82)),
        *make_purchases("rounded_up", 70, timedelta(88, microseconds=1)),
        *make_purchases("quick", 55, timedelta(75)),
        *make_purchases("slow", 140, timedelta(150)),
        *make_purchases("too_new", 54, timedelta(1)),
    ]
    labels_df = churn_labels(
        spark, input_of(**purchase_tables(BOUNDARY_PURCHASES + purchases))
    )
    outcomes_df = labels_df.select(
        "*", struct("adaptive_horizon_days", "churn_label").alias("outcome")
    )
    assert collect_by_key(outcomes_df, "customer_unique_id", "outcome") == {
        "rounded_down": (82, 0),
        "rounded_up": (88, 1),
        "quick": (75, 0),
        "slow": (150, 0),
    }


def test_post_snapshot_order_changes_label_without_leaking_into_features(
    spark, input_of
):
    past_purchases = [
        (parse_ts("2024-02-01"), 10.0),
        (parse_ts("2024-06-01"), 20.0),
        (SNAPSHOT, 40.0),
    ]
    purchases = [
        (customer, ts, amount)
        for customer in ("left", "returned")
        for ts, amount in past_purchases
    ]
    purchases.append(("returned", SNAPSHOT + timedelta(microseconds=1), 999.0))
    tables = Tables(spark, input_of(**purchase_tables(BOUNDARY_PURCHASES + purchases)))
    churned, retained = collect_rows(
        feature_matrix(OrderHistory(order_layer(tables))), "customer_unique_id"
    )
    assert {column for column in churned if churned[column] != retained[column]} == {
        "customer_unique_id",
        "churn_label",
    }
    assert (
        churned["revenue_30d"],
        churned["revenue_60d"],
        churned["revenue_180d"],
    ) == (40, 60, 70)


def test_current_features_match_snapshot_features_on_any_date(spark, input_of):
    def compute_features(offset: timedelta) -> list[dict]:
        timestamps = [
            parse_ts("2024-02-01"),
            parse_ts("2024-06-01"),
            SNAPSHOT,
            SNAPSHOT + timedelta(seconds=1),
        ]
        tables = Tables(
            spark,
            input_of(
                **purchase_tables(
                    BOUNDARY_PURCHASES
                    + [("ana", ts + offset, 9.0) for ts in timestamps]
                )
            ),
        )
        if offset:
            return collect_rows(
                build_current_features(tables, (SNAPSHOT + offset).date()).drop(
                    "snapshot_date"
                )
            )
        return collect_rows(
            feature_matrix(OrderHistory(order_layer(tables))).drop(
                "snapshot_date", "churn_label"
            )
        )

    assert compute_features(timedelta(500)) == compute_features(timedelta(0)) != []


def test_skew_handling_does_not_change_features(spark, awkward_dir):
    history = OrderHistory(
        order_layer(Tables(spark, awkward_dir)), hot_account_orders=4
    )
    assert_matches_statement(
        feature_matrix(history), "churn_feature_matrix", awkward_dir
    )


@pytest.mark.parametrize("hot_account_orders", [2, 100])
def test_stddev_is_numerically_stable_for_long_nearly_equal_gaps(
    spark, input_of, hot_account_orders
):
    timestamps = [
        parse_ts("2024-01-03") + timedelta(80 * n, microseconds=2 * (n == 2))
        for n in range(3)
    ]
    tables = Tables(
        spark,
        input_of(
            **purchase_tables(
                BOUNDARY_PURCHASES + [("ana", ts, 1.0) for ts in timestamps]
            )
        ),
    )
    history = OrderHistory(order_layer(tables), hot_account_orders)
    assert history.snapshots(
        history.months(150), min_orders=3
    ).first().std_gap_micros == pytest.approx(2**0.5)


def test_drift_estimates_approximate_exact_ks_statistic(spark, filled_dir):
    with connect_duckdb(filled_dir) as connection:
        values_pdf = connection.sql(build_statement("feature_values")).df()
    samples = {
        (day.date(), feature): np.sort(group.v.round(6))
        for (day, feature), group in values_pdf.groupby(["snapshot_date", "feature"])
    }
    snapshot_dates = sorted({day for day, _ in samples})
    estimates = approx_feature_drift(spark, filled_dir).collect()
    assert {(row.snapshot_date, row.feature) for row in estimates} == {
        k for k in samples if k[0] != snapshot_dates[0]
    }
    for row in estimates:
        current = samples[row.snapshot_date, row.feature]
        previous = samples[
            snapshot_dates[snapshot_dates.index(row.snapshot_date) - 1], row.feature
        ]
        pooled = np.concatenate([previous, current])
        ecdfs = [
            np.searchsorted(sample, pooled, side="right") / len(sample)
            for sample in (previous, current)
        ]
        assert (row.previous_rows, row.current_rows) == (len(previous), len(current))
        assert row.ks_estimate == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.012
        )


def test_snapshot_partition_count_scales_with_order_volume(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    orders_df = spark.range(200_000).selectExpr(
        "string(id) AS order_id",
        "string(id) AS customer_unique_id",
        "timestamp_ntz'2024-06-01 12:00:00' AS order_purchase_timestamp",
    )
    history = OrderHistory(orders_df, only_month=SNAPSHOT.date())
    snapshots_df = history.snapshots(history.months(0), min_orders=1)
    partition_sizes = [
        row_count
        for _, row_count in snapshots_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 110_000


def test_skew_handling_does_not_recompute_orders(spark):
    purchases_df = spark.range(12, numPartitions=1).selectExpr(
        "string(id) AS order_id",
        "if(id < 9, 'hot', 'calm') AS customer_unique_id",
        "timestamp_ntz'2024-06-01 12:00:00' AS order_purchase_timestamp",
    )
    udf_call_count = spark.sparkContext.accumulator(0)

    @udf("int")
    def compute_price(order_id: str) -> int:
        udf_call_count.add(1)
        return int(order_id)

    orders_df = purchases_df.withColumn(
        "price", compute_price.asNondeterministic()("order_id")
    )
    history = OrderHistory(
        orders_df,
        hot_account_orders=4,
        purchases=purchases_df,
        only_month=SNAPSHOT.date(),
    )
    snapshots_df = history.snapshots(
        history.months(0), 1, Measures({"spent": (F.sum, "price")})
    )
    assert collect_by_key(snapshots_df, "customer_unique_id", "spent") == {
        "hot": 36,
        "calm": 30,
    }
    assert udf_call_count.value == 12


def test_builds_matrices_for_multiple_churn_definitions_in_one_pass(spark, input_of):
    day_offsets = {
        "weekly": range(0, 210, 7),
        "quarterly": range(0, 430, 85),
        "twice": (0, 100),
        "thrice": (0, 50, 100),
    }
    purchases = [
        (customer, parse_ts("2024-03-20") + timedelta(day), day + 1.0)
        for customer in day_offsets
        for day in day_offsets[customer]
    ]
    history = OrderHistory(
        order_layer(
            Tables(spark, input_of(**purchase_tables(BOUNDARY_PURCHASES + purchases)))
        )
    )
    definitions = {name: CHURN_VARIANTS[name] for name in ("V2A", "V2D")}
    with patch.object(history, "snapshots", wraps=history.snapshots) as snapshots_spy:
        matrices = build_feature_matrices(history, definitions)
    assert snapshots_spy.call_count == 1
    assert history.months(180) != history.months(150)
    for name, definition in definitions.items():
        assert_same_frames(matrices[name], feature_matrix(history, definition))


def test_summary_counts_customers_and_keys_without_expand_operator(spark, capsys):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    keys = [
        ("ana", may),
        ("ana", may),
        ("ana", june),
        ("ben", june),
        ("cy", None),
        (None, may),
    ]
    matrix_df = spark.createDataFrame(
        keys, "customer_unique_id string, snapshot_date date"
    ).selectExpr(
        "*",
        "1 AS churn_label",
        "90 AS adaptive_horizon_days",
        "1 AS is_repeat_customer",
        "'SP' AS customer_state",
    )
    summary_df = summarize_matrix(matrix_df)
    (summary_row,) = summary_df.collect()
    assert summary_row[:7] == (6, 6, 3, 2, may, june, 3)
    summary_df.explain()
    assert "Expand" not in capsys.readouterr().out


def test_states_are_forward_filled_without_sort_after_explode(spark, capsys):
    order_states = [
        ("o1", "2024-01-03", "SP"),
        ("o2", "2024-08-10", "RJ"),
        ("o3", "2024-10-10", None),
    ]
    rows = [
        (order_id, "ana", parse_ts(day), state)
        for order_id, day, state in [*order_states, ("o4", "2024-12-20", "BA")]
    ]
    schema = "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz, state string"
    history = OrderHistory(spark.createDataFrame(rows, schema))
    snapshots_df = history.snapshots(history.months(0), 1, Measures(latest=["state"]))
    state_by_month = {
        row.snapshot_date.month: row.state for row in snapshots_df.collect()
    }
    assert state_by_month == {7: "SP", 8: "SP", 9: "RJ", 10: "RJ", 11: "RJ", 12: "RJ"}
    snapshots_df.explain()
    downstream_plan, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode"
    )
    assert explode_node and "Sort" not in downstream_plan


def test_buyers_are_joined_once_and_partitions_are_sized_by_row_count(
    spark, input_of, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr("holdfast.orders.layer._ROWS_PER_TASK", range(10, 50))
    purchases = [
        (f"buyer{i % 20}", parse_ts("2024-01-03") + timedelta(2 * i), 1.0)
        for i in range(200)
    ]
    with (
        patch("holdfast.orders.layer.with_buyer", wraps=with_buyer) as with_buyer_spy,
        patch(
            "holdfast.features.matrix.OrderHistory", wraps=OrderHistory
        ) as history_spy,
    ):
        approx_feature_drift(spark, input_of(**purchase_tables(purchases)))
    assert with_buyer_spy.call_count == 1
    purchases_df = history_spy.call_args.kwargs["purchases"]
    partition_sizes = [
        row_count
        for _, row_count in purchases_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200
    assert max(partition_sizes) < 70
