from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import ConfigurationError, MissingDataError
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.scores.calibration import (
    calibration_comparison,
    isotonic_calibration,
    sigmoid_calibration,
)
from holdfast.scores.diagnostics import approx_tier_thresholds, model_diagnostics
from holdfast.scores.serving import (
    ServingTable,
    explanation_sample,
    prediction_load,
    prediction_table_rebuild,
    top_risk_customers,
)
from holdfast.sql_statements import build_statement
from tests.rows import make_feed, make_prediction
from tests.support import (
    assert_same_frames,
    parse_ts,
    collect_by_key,
    connect_duckdb,
    pairwise_auc,
    report,
    collect_rows,
    stopping_at,
)


def load_fit_test_split(input_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the labelled scores and return the fit and test sets, split by snapshot date."""
    with connect_duckdb(input_dir) as connection:
        scores = connection.sql(build_statement("labelled_scores")).df()
    dates = sorted(set(scores.snapshot_date))
    return (
        scores[scores.snapshot_date.isin(dates[-4:-2])],
        scores[scores.snapshot_date.isin(dates[-2:])],
    )


def sigmoid_by_newton(fit: pd.DataFrame, scores: pd.Series) -> np.ndarray:
    positives = fit.y.sum()
    negatives = (1 - fit.y).sum()
    targets = np.where(
        fit.y == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    x = np.column_stack([fit.score, np.ones(len(fit))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (p - targets))
    return 1 / (1 + np.exp(-weights[0] * scores.to_numpy() - weights[1]))


def isotonic_by_min_max(fit: pd.DataFrame, scores: pd.Series) -> np.ndarray:
    """Calibrate scores with isotonic regression, using the max-min formula over interval means."""
    score_stats = fit.groupby("score").y.agg(["sum", "count"])
    cum_positives, cum_counts = (
        np.concatenate([[0], score_stats[stat].cumsum()]).astype(float)
        for stat in ("sum", "count")
    )
    curve = [
        (
            (cum_positives[None, i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[None, i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(1)
        .max()
        for i in range(len(score_stats))
    ]
    return np.interp(scores, score_stats.index, curve)


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (sigmoid_calibration, sigmoid_by_newton),
        (isotonic_calibration, isotonic_by_min_max),
    ],
)
def test_calibrators_match_exact_solution(spark, filled_dir, job, brute_force):
    fit, test = load_fit_test_split(filled_dir)
    expected = dict(zip(test.feed_row_id, brute_force(fit, test.score), strict=True))
    actual = collect_by_key(
        job(spark, filled_dir), "feed_row_id", "calibrated_probability"
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def make_monthly_feed(*monthly_rows: list[tuple[float, int]]) -> list[dict]:
    return make_feed(
        make_prediction(
            "ana", score, observed_target=label, snapshot_date=date(2025, month, 1)
        )
        for month, rows in enumerate(monthly_rows, 1)
        for score, label in rows
    )


@pytest.mark.parametrize(
    ("job", "flat"), [(sigmoid_calibration, 11 / 18), (isotonic_calibration, 2 / 3)]
)
def test_constant_fit_scores_produce_flat_calibration_curve(spark, input_of, job, flat):
    rows = make_monthly_feed([(0.4, 1), (0.4, 1), (0.4, 0)], [(0.1, 0)], [(0.9, 1)])
    calibrated = job(spark, input_of(score_feed=rows)).collect()
    assert [row.calibrated_probability for row in calibrated] == pytest.approx(
        [flat, flat]
    )


@pytest.mark.parametrize(
    "job", [sigmoid_calibration, isotonic_calibration, calibration_comparison]
)
def test_calibration_returns_no_rows_for_single_class_fit_set(spark, input_of, job):
    rows = make_monthly_feed([(0.2, 1), (0.4, 1)], [(0.1, 0)], [(0.9, 1)])
    assert job(spark, input_of(score_feed=rows)).collect() == []


def test_calibration_comparison_matches_brute_force(spark, filled_dir, store):
    fit, test = load_fit_test_split(filled_dir)
    variants = {
        "raw": test.score.to_numpy(),
        "sigmoid": sigmoid_by_newton(fit, test.score),
        "isotonic": isotonic_by_min_max(fit, test.score),
    }
    labels = test.y.to_numpy(float)
    rows = collect_rows(
        calibration_comparison(spark, filled_dir, store.root), "mean_calibration_gap"
    )
    assert [row["is_winner"] for row in rows] == [True, False, False]
    for row in rows:
        p = variants[row["model_variant"]]
        bins = np.maximum(
            1, np.searchsorted(np.unique(np.percentile(p, range(0, 101, 10))), p)
        )
        gaps = [
            abs(p[bins == b].mean() - labels[bins == b].mean()) for b in np.unique(bins)
        ]
        assert row["roc_auc"] == pytest.approx(pairwise_auc(p, labels))
        assert row["brier_score"] == pytest.approx(np.mean((p - labels) ** 2))
        assert (row["mean_calibration_gap"], row["top_bin_gap"]) == pytest.approx(
            (np.mean(gaps), gaps[-1])
        )
    assert (
        store.table("calibration_comparison", DEFAULT_RUN_DATE, "csv").read().count()
        == 3
    )


def test_diagnostics_are_published_as_single_csv_with_sections(
    spark, awkward_dir, store
):
    model_diagnostics(spark, awkward_dir, store.root)
    published_df = store.table("model_diagnostics", DEFAULT_RUN_DATE, "csv").read()
    assert len(published_df.inputFiles()) == 1
    sections = {row.section for row in published_df.collect()}
    assert sections == {"summary", "thresholds", "monthly_backtest", "calibration"}


def test_approx_tier_thresholds_are_within_rank_tolerance(spark, filled_dir):
    with connect_duckdb(filled_dir) as connection:
        scores = connection.sql(
            "SELECT * FROM score_feed WHERE churn_probability BETWEEN 0 AND 1"
        ).df()
    estimates = approx_tier_thresholds(spark, filled_dir).collect()
    assert len(estimates) == 6 * scores.snapshot_date.nunique()
    for snapshot_date, percentile, row_count, threshold in estimates:
        snapshot_scores = scores.churn_probability[
            scores.snapshot_date.dt.date == snapshot_date
        ]
        assert row_count == len(snapshot_scores)
        assert (
            (snapshot_scores < threshold).sum() - 1
            <= percentile / 100 * row_count
            <= (snapshot_scores <= threshold).sum() + 1
        )


@pytest.fixture
def deliveries(input_of) -> str:
    return input_of(
        score_feed=make_feed(
            [
                make_prediction(
                    "ana",
                    0.9,
                    run_date_tag="20260501",
                    written_at=parse_ts("2026-05-01 11:00"),
                ),
                make_prediction(
                    "ana",
                    0.1,
                    run_date_tag="20260502",
                    written_at=parse_ts("2026-05-01 12:00"),
                ),
                make_prediction(
                    "ben",
                    0.2,
                    run_date_tag="20260502",
                    written_at=parse_ts("2026-05-01 12:00"),
                ),
                make_prediction(
                    "ben",
                    0.3,
                    run_date_tag="20260502",
                    written_at=parse_ts("2026-05-01 12:00"),
                ),
                make_prediction("cleo", 0.4, run_date_tag="20260503"),
                make_prediction(
                    "dan", 1.4, run_date_tag="20260503", risk_tier="CRITICAL"
                ),
            ]
        )
    )


def read_rejection_reasons(store) -> dict:
    rejected_df = store.table("refused_deliveries", format="json").read(
        "run_date_tag string, reasons array<string>"
    )
    return collect_by_key(rejected_df, "run_date_tag", "reasons")


def test_stale_and_invalid_deliveries_are_rejected_with_reasons(
    spark, deliveries, store
):
    assert prediction_load(spark, deliveries, store.root, "20260501").count() == 0
    assert read_rejection_reasons(store) == {"20260501": ["stale"]}
    assert prediction_load(spark, deliveries, store.root, "latest").count() == 0
    assert read_rejection_reasons(store) == {
        "20260503": ["invalid_scores", "unknown_tiers"]
    }
    with pytest.raises(MissingDataError, match="no delivery '20990101'"):
        prediction_load(spark, deliveries, store.root, "20990101")


def test_prediction_load_does_not_overwrite_existing_rows(spark, deliveries, store):
    with stopping_at("churn_predictions"):
        prediction_load(spark, deliveries, store.root)
    prediction_load(spark, deliveries, store.root, "20260502")
    counts = report(store, "run_reports/prediction_load")
    assert counts == {"received": 3, "refused": 0, "inserted": 2, "ignored": 1}
    backfilled_df = prediction_load(spark, deliveries, store.root)
    assert collect_by_key(backfilled_df, "customer_unique_id", "churn_probability") == {
        "ana": 0.1,
        "ben": 0.2,
    }
    assert store.log("churn_predictions").read().where("loaded_at IS NULL").count() == 0


def test_prediction_load_validates_target_schema(spark, deliveries, store):
    store.log("churn_predictions").append(spark.range(1))
    with pytest.raises(MissingDataError, match="the serving table lacks"):
        prediction_load(spark, deliveries, store.root)


def test_rebuild_replaces_table_atomically(spark, input_of, deliveries, store):
    rows = make_feed([make_prediction("zoe", 0.5), make_prediction("yan", None)])
    original_df = prediction_table_rebuild(spark, input_of(score_feed=rows), store.root)
    assert report(store, "run_reports/prediction_table_rebuild") == {
        "written": 1,
        "set_aside": 1,
    }

    def read_serving_customer_ids() -> set[str]:
        return {row.customer_unique_id for row in ServingTable(store).read().collect()}

    (backup_path,) = store.log("churn_predictions").loads()
    with stopping_at("churn_predictions"):
        prediction_table_rebuild(spark, deliveries, store.root)
    assert read_serving_customer_ids() == {"zoe"}
    prediction_table_rebuild(spark, deliveries, store.root)
    assert read_serving_customer_ids() == {"ana", "ben", "cleo", "dan"}
    backup_df = spark.read.parquet(backup_path).withColumnRenamed(
        "version_name", "model_version"
    )
    assert_same_frames(backup_df.select(*original_df.columns), original_df)


def test_rebuild_replaces_previously_loaded_rows(spark, input_of, store):
    first_dir, second_dir, third_dir = (
        input_of(score_feed=make_feed([make_prediction(customer, 0.5)]))
        for customer in ("old", "new", "newer")
    )
    prediction_load(spark, first_dir, store.root)
    prediction_table_rebuild(spark, second_dir, store.root)
    assert {
        row.customer_unique_id
        for row in prediction_load(spark, third_dir, store.root).collect()
    } == {"new", "newer"}


def test_top_risk_customers_applies_limit_and_filters(spark, input_of):
    rows = [
        make_prediction("ana", 0.9),
        make_prediction("ben", 0.8),
        make_prediction("cleo", 0.1, risk_tier="LOW"),
    ]
    input_dir = input_of(score_feed=make_feed(rows))

    def get_top_customer_ids(**options) -> set[str]:
        return {
            row.customer_unique_id
            for row in top_risk_customers(spark, input_dir, **options).collect()
        }

    assert get_top_customer_ids(limit=1) == {"ana", "cleo"}
    assert get_top_customer_ids(tier="high") == {"ana", "ben"}
    assert get_top_customer_ids(customer="ben") == {"ben"}
    with pytest.raises(ConfigurationError):
        get_top_customer_ids(tier="urgent")


def test_explanation_sample_ignores_row_order_and_duplicates(spark, input_of):
    rows = [make_prediction(f"c{i}", 0.5) for i in range(40)]
    samples = [
        explanation_sample(
            spark, input_of(score_feed=make_feed(input_rows)), size=7
        ).drop("feed_row_id")
        for input_rows in (rows, rows[::-1] + rows)
    ]
    assert samples[0].count() == 7
    assert_same_frames(*samples)
