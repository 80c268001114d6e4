"""Job registry, grouped by area. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

from holdfast.campaign.actions import cycle_tier_summary
from holdfast.campaign.callbacks import push_event_ingest
from holdfast.campaign.configuration import set_configuration
from holdfast.campaign.consent import opt_out_upsert
from holdfast.campaign.conversions import conversion_detection
from holdfast.campaign.coupons import coupon_issue
from holdfast.campaign.dispatch import (
    daily_dispatch,
    governed_dispatch,
    payload_dispatch_run,
)
from holdfast.campaign.funnel import campaign_funnel_dashboard
from holdfast.campaign.kpis import action_evaluations, campaign_kpis, tier_holdout_lift
from holdfast.campaign.policy import contact_policy_audit
from holdfast.campaign.population import (
    incremental_value_by_segment,
    population_benchmark,
    retainable_customers,
)
from holdfast.evidence.catalog import evidence_catalog_build, evidence_recommendations
from holdfast.evidence.launches import (
    approved_action_export,
    experiment_launch_status,
    proposal_history,
)
from holdfast.evidence.proposals import proposal_approvals
from holdfast.experiments.arms import arm_rates, sample_size_plan
from holdfast.experiments.multi_arm import multi_arm_verdicts, multiple_comparisons
from holdfast.experiments.verdicts import ab_significance, ab_test_verdicts
from holdfast.features.encoding import feature_encoding
from holdfast.features.labels import (
    churn_labels,
    label_rate_by_snapshot,
    label_variant_benchmark,
    snapshot_calendar,
)
from holdfast.features.matrix import (
    churn_feature_matrix,
    snapshot_lifetime_features,
    snapshot_window_features,
)
from holdfast.features.quality import approx_feature_drift, feature_matrix_audit
from holdfast.features.split import temporal_split
from holdfast.governance.agent import agent_status, shadow_decision_cycle
from holdfast.governance.decision_log import decision_log_append, decision_log_reconcile
from holdfast.governance.monitor import governance_monitor
from holdfast.governance.shadow import shadow_gate_status, shadow_monitor
from holdfast.models.bundles import (
    choose_scoring_bundle,
    package_thresholds,
    published_explanations,
)
from holdfast.models.explanations import churn_explanations
from holdfast.models.importance import feature_importance
from holdfast.models.scoring import batch_scoring, current_customer_scores
from holdfast.models.selection import churn_logistic_model, churn_model_selection
from holdfast.models.variants import label_variant_models
from holdfast.offers.dashboard import campaign_readiness, monitoring_dashboard
from holdfast.offers.drivers import (
    driver_offers,
    driver_summary,
    latest_explanations,
    scoring_package_build,
)
from holdfast.offers.holdout import holdout_assignment
from holdfast.offers.payload import retention_payload_build
from holdfast.offers.roi import roi_scenarios
from holdfast.offers.rules import risk_tier_rules
from holdfast.orders.activity import (
    approx_active_customers,
    cohort_retention,
    monthly_activity,
)
from holdfast.orders.audit import (
    key_integrity_audit,
    order_status_audit,
    payment_type_summary,
    source_audit,
)
from holdfast.orders.cadence import order_cadence
from holdfast.orders.customers import (
    customer_base_build,
    customer_histograms,
    customer_overview,
)
from holdfast.orders.layer import order_layer_build
from holdfast.orders.rfm import rfm_bands, rfm_segment_summary
from holdfast.plans.daily_operations import daily_operations_run
from holdfast.plans.governance_cycle import governance_cycle
from holdfast.plans.orders_to_actions import orders_to_actions_run
from holdfast.scores.calibration import (
    calibration_comparison,
    isotonic_calibration,
    sigmoid_calibration,
)
from holdfast.scores.deliveries import score_feed_validation, score_run_comparison
from holdfast.scores.diagnostics import (
    approx_tier_thresholds,
    calibration_bins,
    model_diagnostics,
    monthly_backtest,
    roc_pr_curve,
    threshold_sweep,
)
from holdfast.scores.drift import feature_drift, score_drift, tier_stability
from holdfast.scores.serving import (
    explanation_sample,
    prediction_load,
    prediction_table_rebuild,
    top_risk_customers,
)
from holdfast.streaming.activity import stream_trailing_activity
from holdfast.streaming.attribution import (
    stream_closed_evaluations,
    stream_conversion_attribution,
)
from holdfast.streaming.events import (
    stream_daily_event_counts,
    stream_push_ingest,
    stream_sessions,
)

JOBS_BY_AREA = {
    "orders": (
        monthly_activity,
        approx_active_customers,
        cohort_retention,
        source_audit,
        order_status_audit,
        payment_type_summary,
        key_integrity_audit,
        order_cadence,
        customer_base_build,
        customer_overview,
        customer_histograms,
        order_layer_build,
        rfm_bands,
        rfm_segment_summary,
    ),
    "features": (
        feature_encoding,
        churn_labels,
        label_rate_by_snapshot,
        snapshot_calendar,
        label_variant_benchmark,
        churn_feature_matrix,
        snapshot_lifetime_features,
        snapshot_window_features,
        approx_feature_drift,
        feature_matrix_audit,
        temporal_split,
    ),
    "models": (
        churn_explanations,
        feature_importance,
        batch_scoring,
        current_customer_scores,
        churn_model_selection,
        churn_logistic_model,
        label_variant_models,
    ),
    "scores": (
        sigmoid_calibration,
        isotonic_calibration,
        calibration_comparison,
        score_feed_validation,
        score_run_comparison,
        model_diagnostics,
        threshold_sweep,
        monthly_backtest,
        calibration_bins,
        roc_pr_curve,
        approx_tier_thresholds,
        feature_drift,
        score_drift,
        tier_stability,
        prediction_load,
        prediction_table_rebuild,
        top_risk_customers,
        explanation_sample,
    ),
    "offers": (
        monitoring_dashboard,
        campaign_readiness,
        driver_offers,
        latest_explanations,
        driver_summary,
        scoring_package_build,
        holdout_assignment,
        retention_payload_build,
        roi_scenarios,
        risk_tier_rules,
    ),
    "campaign": (
        cycle_tier_summary,
        push_event_ingest,
        opt_out_upsert,
        conversion_detection,
        coupon_issue,
        daily_dispatch,
        payload_dispatch_run,
        governed_dispatch,
        campaign_funnel_dashboard,
        action_evaluations,
        campaign_kpis,
        tier_holdout_lift,
        contact_policy_audit,
        retainable_customers,
        population_benchmark,
        incremental_value_by_segment,
    ),
    "experiments": (
        arm_rates,
        sample_size_plan,
        multiple_comparisons,
        multi_arm_verdicts,
        ab_significance,
        ab_test_verdicts,
    ),
    "evidence": (
        evidence_catalog_build,
        evidence_recommendations,
        experiment_launch_status,
        approved_action_export,
        proposal_history,
        proposal_approvals,
    ),
    "governance": (
        shadow_decision_cycle,
        agent_status,
        decision_log_append,
        decision_log_reconcile,
        governance_monitor,
        shadow_monitor,
        shadow_gate_status,
    ),
    "streaming": (
        stream_trailing_activity,
        stream_conversion_attribution,
        stream_closed_evaluations,
        stream_push_ingest,
        stream_daily_event_counts,
        stream_sessions,
    ),
    "plans": (
        daily_operations_run,
        orders_to_actions_run,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}

# Operational commands that run against an output directory that persists across daily runs.
OPERATIONS = (
    governance_cycle,
    set_configuration,
    choose_scoring_bundle,
    package_thresholds,
    published_explanations,
)

COMMANDS = JOBS | {operation.__name__: operation for operation in OPERATIONS}
