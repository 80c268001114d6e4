from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from holdfast.errors import MissingDataError
from holdfast.models.bundles import (
    choose_scoring_bundle,
    package_thresholds,
    published_explanations,
)
from tests.support import report

SCHEMA = "customer_unique_id string, snapshot_date date, churn_probability double, risk_tier string, top_feature string"
MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)
ROWS = [
    ("ana", MARCH, 0.99, "HIGH", "revenue_30d"),
    ("cleo", APRIL, 0.9, "HIGH", "recency_days"),
    ("ben", APRIL, 0.9, "HIGH", "orders_30d"),
    ("ana", APRIL, 0.2, "LOW", "recency_days"),
]


def publish_run(
    store, day: int, predictions: list[tuple], explanations: list[tuple]
) -> None:
    """Publish a synthetic run for the given day in May. Its model package contains only a manifest."""
    manifest = {
        "medium_min_score": day / 100,
        "high_min_score": day / 10,
        "run_id": f"run{day}",
        "model_version": "v2",
    }
    with store.table("model_package", date(2026, 5, day)).publishing() as package_dir:
        Path(package_dir, "manifest").mkdir(parents=True)
        Path(package_dir, "manifest", "part.txt").write_text(json.dumps(manifest))
    for name, rows in [
        ("test_predictions", predictions),
        ("explanations", explanations),
    ]:
        if rows:
            store.table(name, date(2026, 5, day)).publish(
                store.spark.createDataFrame(rows, SCHEMA).coalesce(1)
            )


def test_package_without_explanations_falls_back_to_latest_pair_with_matching_keys(
    spark, store
):
    publish_run(store, 1, ROWS[:1], ROWS[::-1])
    publish_run(store, 2, ROWS, [])
    publish_run(store, 3, ROWS[1:], [])
    bundles = choose_scoring_bundle(spark, store.root)
    resolved = bundles.select(
        "run_id", "resolution", "prediction_tag", "explanation_tag", "selected"
    )
    assert sorted(resolved.collect()) == [
        ("run1", "same_run", "20260501", "20260501", False),
        ("run2", "matching_keys", "20260502", "20260501", False),
        ("run3", "matching_keys", "20260502", "20260501", True),
    ]
    assert (
        report(store, "scoring_bundle").items()
        >= {"run_id": "run3", "model_version": "v2"}.items()
    )
    assert package_thresholds(spark, store.root).first().high_min_score == 0.3
    assert (
        package_thresholds(spark, store.root, date(2026, 5, 2)).first().run_id == "run2"
    )

    def get_customer_ids(**options) -> list[str]:
        return [
            row.customer_unique_id
            for row in published_explanations(spark, store.root, **options).collect()
        ]

    assert get_customer_ids() == ["ben", "cleo", "ana"]
    assert get_customer_ids(tier="high", limit=1) == ["ben"]
    assert get_customer_ids(customer="ana") == ["ana"]


def test_selection_fails_without_usable_bundle(spark, store):
    with pytest.raises(MissingDataError, match="no package of any run"):
        package_thresholds(spark, store.root)
    publish_run(store, 1, ROWS, [])
    with pytest.raises(MissingDataError, match="belong together"):
        choose_scoring_bundle(spark, store.root)
