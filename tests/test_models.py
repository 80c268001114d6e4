"""Tests for model training, packaging and explainability. Ensembles use few trees to keep the tests fast."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id
from holdfast.errors import MissingDataError
from holdfast.features.matrix import churn_feature_matrix
from holdfast.models.scoring import (
    batch_scoring,
    current_customer_scores,
    score_reconstruction,
)
from holdfast.orders.layer import order_layer
from holdfast.sources.store import Store
from tests.support import (
    parse_ts,
    collect_by_key,
    pairwise_auc,
    purchase_tables,
    report,
)

MAY, JUNE = date(2026, 5, 30), date(2026, 6, 30)
KEYS = ["customer_unique_id", "snapshot_date"]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> Store:
    """Return an output store shared by the tests in this module."""
    return Store(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def matrix(spark, sample_dir, models):
    return churn_feature_matrix(spark, sample_dir, models.root, MAY)


@pytest.fixture(scope="module")
def features(matrix) -> pd.DataFrame:
    return matrix.toPandas()


def assert_auc_near_recency_baseline(
    scored: pd.DataFrame, features: pd.DataFrame
) -> None:
    joined = scored.merge(features, on=KEYS, validate="one_to_one")
    baseline_auc = pairwise_auc(joined.recency_days, joined.churn_label)
    assert (
        pairwise_auc(joined.churn_probability, joined.churn_label) > baseline_auc - 0.08
    )


def test_trial_run_builds_order_layer_once_for_training_and_scoring(spark, input_of):
    active_months = {"loyal": range(18), "gone": range(3)}
    purchases = [
        (customer, parse_ts("2025-01-01") + timedelta(30 * month), 10.0)
        for customer in active_months
        for month in active_months[customer]
    ]
    with patch(
        "holdfast.features.matrix.order_layer", wraps=order_layer
    ) as order_layer_spy:
        scored_df = current_customer_scores(
            spark, input_of(**purchase_tables(purchases)), run_date=MAY
        )
    assert order_layer_spy.call_count == 1
    assert collect_by_key(scored_df, "customer_unique_id", "total_payment_value") == {
        "loyal": 180,
        "gone": 30,
    }
    scores = collect_by_key(scored_df, "customer_unique_id", "churn_probability")
    assert scores["loyal"] < 0.5 < scores["gone"]


def test_batch_scoring_requires_model_package(spark, sample_dir, store):
    with pytest.raises(MissingDataError, match="model_package"):
        batch_scoring(spark, sample_dir, store.root)


def test_score_reconstruction_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    stored_df = spark.range(300_000, numPartitions=1).selectExpr(
        "string(id) AS customer_unique_id",
        "make_date(2025, int(id % 2) + 1, 1) AS snapshot_date",
        "id % 2 / 2 AS churn_probability",
    )
    recomputed_df = stored_df.withColumn(
        "churn_probability", col("churn_probability") / 2
    )
    with patch.object(
        type(stored_df), "agg", autospec=True, side_effect=type(stored_df).agg
    ) as agg_spy:
        assert score_reconstruction(recomputed_df, stored_df).first() == (300_000, 0.25)
    joined_df = agg_spy.call_args.args[0]
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 130_000
    )
