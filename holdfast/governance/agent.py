"""Per-cycle decisions and operational status for the dispatch agent."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    format_string,
    lit,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from holdfast.campaign.actions import summarize_by_cycle_and_tier, full_action_log
from holdfast.campaign.configuration import PAUSED, Configuration, parse_dates
from holdfast.columns import SNAPSHOT
from holdfast.errors import InvalidDataError
from holdfast.functions.tiers import tier_order
from holdfast.functions.time import timestamp_literal
from holdfast.functions.values import first_match, or_zero
from holdfast.governance.decision_log import (
    CONFIRM,
    ESCALATION,
    PENDING,
    RECORD,
    SKIP,
    DecisionLog,
    sync_decision_log,
)
from holdfast.governance.monitor import HIGH_TIER_SHARE, MonitorResults, active_triggers
from holdfast.governance.shadow import count_in_state
from holdfast.operators.frames import (
    constants,
    filter_to_latest,
    collect_as_array,
    scalar_aggregate,
    merge_single_rows,
)
from holdfast.runs import DEFAULT_AS_OF
from holdfast.scores.drift import TriggerThresholds
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# Fraction of the HIGH-tier share threshold at or above which a confirmed dispatch includes a warning.
WARNING_THRESHOLD = 0.9


@dataclass(frozen=True)
class Overrides:
    """Cycles paused or blocked by operators, as comma-separated lists of dates."""

    paused_cycles: str = "2025-08-01"
    blocklist: str = "2025-09-01, 2026-03-01,"


def cycle_signals() -> list[Column]:
    """Return the expressions that aggregate one snapshot's checks into the inputs to `decision`."""
    high_share = F.max(when(col("check_name") == HIGH_TIER_SHARE, col("value")))
    return [
        active_triggers().alias("active_triggers"),
        or_zero(high_share).alias(HIGH_TIER_SHARE),
    ]


def decision(
    is_paused: Column, is_blocked: Column, thresholds: TriggerThresholds
) -> Column:
    """Derive the agent's decision from `cycle_signals`. Operator overrides take precedence over triggers."""

    def make_decision(
        scenario: str, decision_type: str, action: str, rationale: Column | str
    ) -> Column:
        return constants(
            {
                "scenario": scenario,
                "decision_type": decision_type,
                "agent_decision": action,
                "escalation_required": decision_type == ESCALATION,
                "rationale": rationale,
            }
        )

    high_share = col(HIGH_TIER_SHARE)
    trigger_msg = concat(lit("Triggers fired: "), array_join("active_triggers", ", "))
    warning_msg = format_string(
        "No trigger fired, but the HIGH share of %.4f is near its limit", high_share
    )
    return first_match(
        (
            is_paused,
            make_decision(
                "human_override_active", SKIP, SKIP, "An operator has paused execution"
            ),
        ),
        (
            is_blocked,
            make_decision(
                "dispatch_blocklist_date",
                SKIP,
                SKIP,
                "The date is blocked for dispatch",
            ),
        ),
        (
            size("active_triggers") > 0,
            make_decision("d2_trigger_active", ESCALATION, "investigate", trigger_msg),
        ),
        (
            high_share >= round(WARNING_THRESHOLD * thresholds.high_tier_share, 12),
            make_decision(
                "score_drift_near_threshold_but_below", CONFIRM, CONFIRM, warning_msg
            ),
        ),
        default=make_decision(
            "normal_cycle_no_anomalies", CONFIRM, CONFIRM, "No trigger fired"
        ),
    )


def decide_cycles(
    checks: DataFrame,
    overrides: Overrides,
    thresholds: TriggerThresholds,
    configuration: Configuration = Configuration({}),
) -> DataFrame:
    """Return one decision per monitored snapshot.

    A pause in the stored configuration reflects the current state, so it only applies to the latest snapshot.
    """
    cycle_date = col("cycle_date")
    is_paused = cycle_date.isin(parse_dates(overrides.paused_cycles))
    if configuration.override() == PAUSED:
        is_paused |= cycle_date == scalar_aggregate(checks, F.max(SNAPSHOT))
    is_blocked = cycle_date.isin(
        parse_dates(overrides.blocklist) + configuration.blocklist()
    )
    cycles = checks.groupBy(col(SNAPSHOT).alias("cycle_date")).agg(*cycle_signals())
    decisions = cycles.withColumn(
        "decision", decision(is_paused, is_blocked, thresholds)
    )
    return decisions.select(*cycles.columns, "decision.*")


def shadow_decision_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    thresholds: TriggerThresholds = TriggerThresholds(),
    overrides: Overrides = Overrides(),
) -> DataFrame:
    """Derive the agent's decision for each cycle and append it to the decision log.

    The record ID is a hash of the decision inputs, so a cycle gets a new record only when they change.
    """
    store = Store(spark, output_dir)
    checks = MonitorResults.measure(
        Tables(spark, input_dir), store, as_of, thresholds
    ).checks
    decisions = materialize(
        decide_cycles(checks, overrides, thresholds, Configuration.read(store))
    )
    inputs_json = to_json(
        struct("cycle_date", "active_triggers", HIGH_TIER_SHARE, "scenario")
    )
    records = decisions.withColumns(
        {
            RECORD: sha2(inputs_json, 256).substr(1, 32),
            "decision_ts": timestamp_literal(as_of),
            "input_snapshot": inputs_json,
        }
    )
    log = DecisionLog(store)
    log.append(records)
    missing_record = records.join(log.records(), RECORD, "left_anti").first()
    if missing_record is not None:
        raise InvalidDataError(
            f"the decision for cycle {missing_record['cycle_date']} was not logged"
        )
    return decisions.drop(HIGH_TIER_SHARE, "rationale")


def operator_override_columns(configuration: Configuration) -> list[Column]:
    """Return the stored override and blocked dates as report columns."""
    return [
        lit(configuration.override()).cast("string").alias("human_override"),
        lit(configuration.blocklist()).cast("array<string>").alias("blocklist_dates"),
    ]


def publish_status(
    monitor_results: MonitorResults, log: DataFrame, tables: Tables, store: Store
) -> DataFrame:
    """Publish the agent's status report with its detail sections, and return the one-row status."""
    configuration = Configuration.read(store)
    cycle = materialize(
        summarize_by_cycle_and_tier(
            filter_to_latest(full_action_log(tables, store), "campaign_cycle")
        )
    )
    is_paused = lit(configuration.override() == PAUSED)
    action_required = size(active_triggers()) > 0
    recommendation = first_match(
        (is_paused, SKIP), (action_required, ESCALATION), default=CONFIRM
    )
    cycle_totals = {
        "actions": "actions_n",
        "dispatched": "dispatched",
        "holdouts": "holdouts",
    }
    status = materialize(
        merge_single_rows(
            filter_to_latest(monitor_results.checks, SNAPSHOT).agg(
                F.max(SNAPSHOT).alias("governance_date"),
                active_triggers().alias("active_triggers"),
                action_required.alias("agent_action_required"),
                recommendation.alias("recommended_decision_type"),
            ),
            log.agg(
                count("*").alias("shadow_log_count"),
                count_in_state(PENDING).alias("pending_human_decision_count"),
            ),
            cycle.agg(
                F.max("campaign_cycle").alias("latest_cycle"),
                *[
                    or_zero(F.sum(column)).alias(f"latest_cycle_{name}")
                    for name, column in cycle_totals.items()
                ],
            ),
        )
    )
    tiers = collect_as_array(
        cycle.drop("is_latest"), "latest_cycle_tiers", [tier_order()]
    )
    report = monitor_results.report(status, tiers).select(
        "*", *operator_override_columns(configuration)
    )
    store.table("agent_status", format="json").publish(report)
    return status


def agent_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    thresholds: TriggerThresholds = TriggerThresholds(),
) -> DataFrame:
    """Summarize the triggers, the latest cycle and pending human decisions in one status row.

    While the stored configuration pauses execution, the recommendation is to skip. The published
    JSON also includes the operator overrides and the drift, tier and lift sections.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    monitor_results, log = run_concurrently(
        spark,
        lambda: MonitorResults.measure(tables, store, as_of, thresholds),
        lambda: sync_decision_log(tables, store),
    )
    return publish_status(monitor_results, log, tables, store)
