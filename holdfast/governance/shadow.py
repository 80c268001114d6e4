"""Monitor the agent's performance in shadow mode and its readiness for promotion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    least,
    lit,
    try_divide,
)

from holdfast.functions.values import first_match, or_false
from holdfast.governance.decision_log import (
    CRITICAL,
    CYCLE_STATES,
    DIVERGENCE,
    MATCH,
    RECORD,
    sync_decision_log,
)
from holdfast.operators.frames import explode_records, insert_after
from holdfast.session import meanwhile
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

GATE_CYCLES = 14
MAX_GAP_DAYS = 1
DEFAULT_STATUS_DATE = date(2026, 5, 31)

_RECENT_RECORDS = 10


def count_in_state(*states: str) -> Column:
    return count_if(col("cycle_state").isin(*states))


def compute_agreement(decision_log: DataFrame) -> DataFrame:
    """Compute record counts per state and the match rate by cycle, by decision type and overall."""
    labels = {
        "cycle": col("cycle_date").cast("string"),
        "decision_type": col("decision_type"),
        "total": "all",
    }
    grouping_keys = explode_records(
        {"section": section, "label": label} for section, label in labels.items()
    )
    decided_count = count_in_state(MATCH, DIVERGENCE, CRITICAL)
    summary = (
        decision_log.select("cycle_state", grouping_keys)
        .groupBy("section", "label")
        .agg(
            count("*").alias("records_n"),
            *[count_in_state(state).alias(f"{state}_n") for state in CYCLE_STATES],
            try_divide(count_in_state(MATCH), decided_count).alias("match_rate"),
        )
    )
    share = col("records_n") / F.sum("records_n").over(Window.partitionBy("section"))
    return insert_after(summary, "records_n", share.alias("share"))


def publish_shadow_monitor(decision_log: DataFrame, store: Store) -> DataFrame:
    """Publish agreement metrics, divergences and the latest records from a reconciled decision log."""
    decision_log = decision_log.drop("input_snapshot")
    newest_first = [desc("cycle_date"), desc("decision_ts"), desc(RECORD)]
    divergences = decision_log.filter(col("cycle_state").isin(DIVERGENCE, CRITICAL))
    recent_records = decision_log.orderBy(newest_first).limit(_RECENT_RECORDS)
    with meanwhile(
        store.spark,
        lambda: store.table("shadow_divergences", format="json").publish(divergences),
        lambda: store.table("shadow_recent_records", format="json").publish(
            recent_records
        ),
    ):
        return store.table("shadow_monitor", format="json").publish(
            compute_agreement(decision_log)
        )


def shadow_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how often humans agree with the agent, with all divergences and the latest records."""
    store = Store(spark, output_dir)
    return publish_shadow_monitor(
        sync_decision_log(Tables(spark, input_dir), store), store
    )


def compute_gate_status(decision_log: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize progress towards the shadow gate in a single row. Each record counts as one cycle."""
    total_cycles = count("*")
    divergence_cycles = count_in_state(DIVERGENCE, CRITICAL)
    gap_days = datediff(lit(as_of_date), F.max("cycle_date"))
    gate_state = first_match(
        (count_in_state(CRITICAL) > 0, "critical_divergence_open"),
        (total_cycles >= GATE_CYCLES, "gate_reached_pending_review"),
        default="accumulating_shadow_days",
    )
    quality_state = first_match(
        (total_cycles == 0, "not_ready"),
        (divergence_cycles > 0, "mixed_or_divergent"),
        (total_cycles < GATE_CYCLES, "partial_routine_alignment"),
        default="ready_for_gate_review",
    )
    return decision_log.agg(
        total_cycles.alias("total_cycles"),
        divergence_cycles.alias("divergence_cycles"),
        count_in_state(CRITICAL).alias("critical_cycles"),
        greatest(GATE_CYCLES - total_cycles, lit(0)).alias("remaining_cycles"),
        least(total_cycles / GATE_CYCLES, lit(1.0)).alias("progress"),
        gate_state.alias("gate_state"),
        quality_state.alias("quality_state"),
        F.max("cycle_date").alias("latest_cycle_date"),
        gap_days.alias("gap_days"),
        or_false(gap_days > MAX_GAP_DAYS).alias("stale"),
    )


def publish_gate_status(
    decision_log: DataFrame, store: Store, as_of_date: date
) -> DataFrame:
    return store.table("shadow_gate_status", format="json").publish(
        compute_gate_status(decision_log, as_of_date)
    )


def shadow_gate_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of_date: date = DEFAULT_STATUS_DATE,
) -> DataFrame:
    """Report whether the agent has passed its 14-cycle shadow gate and whether the log is stale."""
    store = Store(spark, output_dir)
    return publish_gate_status(
        sync_decision_log(Tables(spark, input_dir), store), store, as_of_date
    )
