"""The daily governance pipeline, from stored logs and configuration to the agent's logged decision."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from holdfast.campaign.actions import AttributionWindows
from holdfast.campaign.configuration import BLOCKED_DATE, PAUSED, Configuration
from holdfast.campaign.kpis import holdout_lift, compute_kpi_totals
from holdfast.columns import SNAPSHOT, TIER
from holdfast.functions.tiers import TIERS
from holdfast.functions.time import timestamp_literal
from holdfast.governance.agent import (
    cycle_signals,
    decision,
    operator_override_columns,
    publish_status,
)
from holdfast.governance.decision_log import RECORD, DecisionLog, sync_decision_log
from holdfast.governance.monitor import MonitorResults
from holdfast.governance.shadow import publish_gate_status, publish_shadow_monitor
from holdfast.operators.frames import filter_to_latest, merge_single_rows
from holdfast.plans.daily_operations import daily_operations_run
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.scores.drift import TriggerThresholds
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

_RECORD_PREFIX = "daily-cycle-"
_TOTALS = (
    "closed_evaluations",
    "treated_closed_evaluations",
    "holdout_closed_evaluations",
    "conversions",
)


def governance_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cycle_date: date = DEFAULT_RUN_DATE,
    thresholds: TriggerThresholds = TriggerThresholds(),
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Update the logs, compute KPIs, lift and drift as of the start of `cycle_date`, and log the agent's decision.

    The KPI, governance and status reports share the same monitor results. The decision log holds one
    record per date: a rerun refreshes the reports and returns current results, but does not overwrite
    that record. `shadow_log_count` excludes the current and later cycles, so it is stable across reruns.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    as_of = datetime.combine(cycle_date, time.min)
    configuration = Configuration.update(store)

    def compute_conversion_rates() -> DataFrame:
        return daily_operations_run(spark, input_dir, store.root, as_of, windows)

    monitor_results, decision_records = run_concurrently(
        spark,
        lambda: MonitorResults.measure(
            tables, store, as_of, thresholds, compute_conversion_rates
        ),
        lambda: sync_decision_log(tables, store),
    )
    is_current_or_later_cycle = col(RECORD).startswith(_RECORD_PREFIX) & (
        col("cycle_date") >= cycle_date
    )
    tier_lifts = {
        f"{tier.lower()}_lift": F.max(when(col(TIER) == tier, col("holdout_lift")))
        for tier in TIERS
    }
    inputs = merge_single_rows(
        compute_kpi_totals(monitor_results.conversion_rates).select(*_TOTALS),
        holdout_lift(monitor_results.conversion_rates).agg(
            *[lift.alias(name) for name, lift in tier_lifts.items()]
        ),
        filter_to_latest(monitor_results.checks, SNAPSHOT).agg(*cycle_signals()),
        decision_records.agg(
            count_if(~is_current_or_later_cycle).alias("shadow_log_count")
        ),
    ).select(
        lit(cycle_date).alias("cycle_date"),
        "*",
        *operator_override_columns(configuration),
    )
    hold_reason = configuration.hold(cycle_date)
    decision_struct = decision(
        lit(hold_reason == PAUSED), lit(hold_reason == BLOCKED_DATE), thresholds
    )
    cycle_record = materialize(
        inputs.select(
            "*",
            to_json(struct("*")).alias("input_snapshot"),
            inline(array(decision_struct)),
        )
    )

    decision_log = DecisionLog(store)
    record_metadata = {
        RECORD: lit(f"{_RECORD_PREFIX}{cycle_date}"),
        "decision_ts": timestamp_literal(as_of),
    }
    decision_log.append(cycle_record.withColumns(record_metadata))
    decision_records = materialize(decision_log.read())
    run_concurrently(
        spark,
        lambda: monitor_results.publish(store, as_of),
        lambda: publish_status(monitor_results, decision_records, tables, store),
        lambda: publish_shadow_monitor(decision_records, store),
        lambda: publish_gate_status(decision_records, store, cycle_date),
    )
    return cycle_record.select(
        "cycle_date",
        *_TOTALS,
        *tier_lifts,
        "active_triggers",
        "human_override",
        "blocklist_dates",
        "scenario",
        "agent_decision",
        "shadow_log_count",
    )
