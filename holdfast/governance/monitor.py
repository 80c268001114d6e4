"""Run the governance drift and lift checks and report which retraining triggers fire."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, lit, sort_array, when

from holdfast.campaign.actions import AttributionWindows
from holdfast.campaign.kpis import (
    holdout_lift,
    compute_campaign_rates,
    build_rate_sections,
)
from holdfast.columns import CUSTOMER_SNAPSHOT, SCORE, SNAPSHOT, TIER
from holdfast.features.matrix import get_latest_feature_matrix
from holdfast.functions.tiers import HIGH, tier_order
from holdfast.functions.time import timestamp_literal
from holdfast.functions.values import or_zero
from holdfast.operators.frames import (
    constants,
    collect_as_array,
    scalar_aggregate,
    merge_single_rows,
    union_all,
)
from holdfast.runs import DEFAULT_AS_OF
from holdfast.scores.drift import (
    MONITORED_FEATURES,
    DriftSamples,
    TriggerThresholds,
    feature_shifts,
    score_shifts,
    tier_shifts,
)
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, require_columns

HIGH_TIER_SHARE = "high_tier_share"


def load_monitored_feed(tables: Tables, store: Store, as_of: datetime) -> DataFrame:
    """Load the score feed, joining any missing monitored features from the feature matrix."""
    feed = tables.stored("score_feed")
    require_columns(
        feed, [*CUSTOMER_SNAPSHOT, SCORE, TIER, "send_action_flag"], "score_feed"
    )
    missing_features = [name for name in MONITORED_FEATURES if name not in feed.columns]
    if not missing_features:
        return feed
    matrix = get_latest_feature_matrix(tables, store, as_of.date())
    return feed.join(
        matrix.select(*CUSTOMER_SNAPSHOT, *missing_features), CUSTOMER_SNAPSHOT, "left"
    )


@dataclass(frozen=True)
class MonitorResults:
    """Monitoring metrics. Each DataFrame holds a few rows per snapshot or tier."""

    feature_drift: DataFrame
    score_drift: DataFrame
    tier_stability: DataFrame
    conversion_rates: DataFrame
    thresholds: TriggerThresholds

    @classmethod
    def measure(
        cls,
        tables: Tables,
        store: Store,
        as_of: datetime,
        thresholds: TriggerThresholds,
        rates_fn: Callable[[], DataFrame] | None = None,
    ) -> MonitorResults:
        """Compute all metrics concurrently. `rates_fn` overrides the default conversion rate computation."""
        samples = DriftSamples(load_monitored_feed(tables, store, as_of))
        metrics = run_concurrently(
            store.spark,
            lambda: materialize(feature_shifts(samples, thresholds)),
            lambda: materialize(score_shifts(samples, thresholds)),
            lambda: materialize(tier_shifts(samples, thresholds)),
            lambda: materialize(
                rates_fn() if rates_fn else compute_campaign_rates(tables, store, as_of)
            ),
        )
        return cls(*metrics, thresholds)

    @cached_property
    def checks(self) -> DataFrame:
        """One row per compared snapshot and check. Lift is only checked for the latest snapshot."""
        limits = self.thresholds

        def build_check(
            df: DataFrame,
            name: Column,
            value: Column,
            threshold: float,
            triggered: Column,
        ) -> DataFrame:
            return df.select(
                SNAPSHOT,
                name.alias("check_name"),
                value.alias("value"),
                lit(float(threshold)).alias("threshold"),
                triggered.alias("triggered"),
            )

        high_tier_shares = self.score_drift.select(SNAPSHOT).join(
            self.tier_stability.filter(col(TIER) == HIGH), SNAPSHOT, "left"
        )
        lifts = (
            holdout_lift(self.conversion_rates)
            .withColumn(SNAPSHOT, scalar_aggregate(self.score_drift, F.max(SNAPSHOT)))
            .dropna(subset=SNAPSHOT)
        )
        triggered = col("triggered")
        share = or_zero("current_share")
        lift = col("holdout_lift")
        feature_check_name = concat(lit("feature_drift:"), "feature")
        lift_check_name = concat(lit("negative_holdout_lift:"), TIER)
        checks = union_all(
            [
                build_check(
                    self.feature_drift,
                    feature_check_name,
                    col("ks_stat"),
                    limits.feature_ks,
                    triggered,
                ),
                build_check(
                    self.score_drift,
                    lit("score_mean_shift"),
                    col("mean_shift"),
                    limits.score_mean_shift,
                    triggered,
                ),
                build_check(
                    high_tier_shares,
                    lit(HIGH_TIER_SHARE),
                    share,
                    limits.high_tier_share,
                    share > limits.high_tier_share,
                ),
                build_check(
                    lifts,
                    lift_check_name,
                    lift,
                    limits.min_holdout_lift,
                    lift < limits.min_holdout_lift,
                ),
            ]
        )
        return materialize(checks)

    def report(self, *extra_sections: DataFrame) -> DataFrame:
        """Build a single-row report with `extra_sections`, one section per metric, and the thresholds."""
        return merge_single_rows(
            *extra_sections,
            collect_as_array(self.feature_drift, "feature_drift"),
            collect_as_array(self.score_drift, "score_drift"),
            collect_as_array(
                self.tier_stability, "tier_stability", [SNAPSHOT, tier_order()]
            ),
            *build_rate_sections(self.conversion_rates),
        ).withColumn("thresholds", constants(asdict(self.thresholds)))

    def publish(self, store: Store, as_of: datetime) -> None:
        """Overwrite the latest governance report."""
        report = self.report(collect_as_array(self.checks, "triggers")).withColumn(
            "as_of", timestamp_literal(as_of)
        )
        store.table("governance_report", format="json").publish(report)


def active_triggers() -> Column:
    """Return an aggregate expression that collects the sorted names of triggered checks."""
    return sort_array(collect_list(when(col("triggered"), col("check_name"))))


def governance_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    thresholds: TriggerThresholds = TriggerThresholds(),
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Run all drift and lift checks, overwrite the latest JSON report, and return the checks."""
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    results = MonitorResults.measure(
        tables,
        store,
        as_of,
        thresholds,
        lambda: compute_campaign_rates(tables, store, as_of, windows),
    )
    results.publish(store, as_of)
    return results.checks
