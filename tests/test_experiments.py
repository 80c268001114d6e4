from __future__ import annotations

import pytest

from holdfast.errors import ConfigurationError, MissingDataError
from holdfast.experiments.arms import arm_rates
from holdfast.experiments.multi_arm import multi_arm_verdicts
from holdfast.experiments.verdicts import ab_test_verdicts
from tests.rows import make_experiment_arm
from tests.support import collect_by_key, collect_rows

# Each case is (control, variant, expected verdict); each arm is (users, conversions, opt-outs).
TWO_ARM_CASES = {
    "clear breach": ((400, 56, 21), (400, 32, 6), "not_recommended_guardrail"),
    "on the guardrail": ((400, 48, 8), (400, 32, 6), "no_significant_difference"),
    "just over it": ((400, 60, 9), (400, 40, 6), "not_recommended_guardrail"),
    "breach in a tiny arm": ((25, 4, 0), (25, 2, 3), "insufficient_sample"),
    "breach in 249 users": ((249, 30, 9), (400, 90, 0), "insufficient_sample"),
    "breach, few conversions": ((300, 3, 7), (300, 2, 1), "insufficient_sample"),
    "tiny arms": ((25, 4, 0), (25, 2, 0), "insufficient_sample"),
    "control wins": ((2000, 320, 30), (2000, 160, 30), "A_wins"),
    "variant wins": ((1200, 108, 14), (1200, 144, 18), "B_wins"),
    "no difference": ((800, 72, 12), (800, 72, 12), "no_significant_difference"),
}


@pytest.fixture
def two_arms(input_of) -> str:
    rows = [
        row
        for name, (a, b, _) in TWO_ARM_CASES.items()
        for row in make_experiment_arm(name, "control", *a)
        + make_experiment_arm(name, "b", *b)
    ]
    return input_of(experiment_arms=rows)


def test_guardrail_and_sample_size_take_precedence_over_significance(spark, two_arms):
    results = {
        row["experiment_id"]: row
        for row in collect_rows(ab_test_verdicts(spark, two_arms))
    }
    assert {name: row["verdict"] for name, row in results.items()} == {
        name: case[2] for name, case in TWO_ARM_CASES.items()
    }
    variant_win = results["variant wins"]
    assert (variant_win["p_value"], variant_win["power_achieved"]) == pytest.approx(
        (0.016524, 0.669193), abs=1e-6
    )
    assert results["no difference"]["p_value"] == 1


def test_alpha_and_guardrail_are_configurable(spark, two_arms):
    verdicts = collect_by_key(
        ab_test_verdicts(spark, two_arms, alpha=0.01, guardrail=0.06),
        "experiment_id",
        "verdict",
    )
    assert (verdicts["clear breach"], verdicts["variant wins"]) == (
        "A_wins",
        "no_significant_difference",
    )
    with pytest.raises(ConfigurationError):
        ab_test_verdicts(spark, two_arms, alpha=5)


def test_invalid_arms_are_rejected_with_reason(spark, tmp_path, store):
    path = tmp_path / "arms.csv"
    lines = [
        "e1,control,1,0",
        "e1,control,,False",
        "e1,a,1.0,0",
        "e1,b,2,0",
        "e1,c,often,0",
        "e2,a,0,0",
    ]
    path.write_text("\n".join(["experiment_id,arm,converted,opt_out", *lines]))
    verdicts_df = ab_test_verdicts(spark, str(tmp_path), store.root, str(path))
    assert collect_by_key(verdicts_df, "arm", "conversion_lift") == {"a": 0.5}
    rejected_df = (
        store.table("rejected/experiment_arms")
        .read()
        .select("experiment_id", "arm", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        ("e1", "b", "invalid_flag_values"),
        ("e1", "c", "invalid_flag_values"),
        ("e2", "a", "no_valid_control"),
    ]


def test_both_flag_columns_are_required(spark, tmp_path):
    path = tmp_path / "arms.csv"
    path.write_text("experiment_id,arm,converted\ne1,control,1")
    with pytest.raises(MissingDataError, match="opt_out"):
        arm_rates(spark, str(tmp_path), str(path))


def test_multi_arm_verdicts_apply_holm_step_down_per_experiment(spark, input_of, store):
    # Each case is (conversions per 1,000 users for the control and each variant, expected verdict).
    cases = {
        "all worse": ((160, 80, 70), "no_arm_recommended"),
        "one better": ((80, 160, 82), "single_arm_recommended"),
        "two better": ((80, 160, 150), "multiple_arms_portfolio_candidates"),
        "narrow win alone": ((90, 118), "single_arm_recommended"),
        "narrow win among two": ((90, 118, 90), "inconclusive"),
        "two narrow wins": ((90, 119, 118), "inconclusive"),
    }
    rows = [
        row
        for name, (conversions, _) in cases.items()
        for arm_name, conversion_count in zip(
            ("control", "a", "b"), conversions, strict=False
        )
        for row in make_experiment_arm(name, arm_name, 1_000, conversion_count, 15)
    ]
    verdicts_df = multi_arm_verdicts(spark, input_of(experiment_arms=rows), store.root)
    assert collect_by_key(verdicts_df, "experiment_id", "multi_verdict") == {
        name: case[1] for name, case in cases.items()
    }

    second_ranked_df = (
        store.table("multi_arm_results")
        .read()
        .filter("experiment_id = 'two narrow wins' AND p_rank = 2")
    )
    (row,) = collect_rows(second_ranked_df)
    assert row["p_value"] < row["holm_threshold"]
    assert (row["verdict"], row["corrected_verdict"]) == (
        "B_wins",
        "no_significant_difference",
    )
