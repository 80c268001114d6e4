"""A/B test launches for approved proposals, and their export to the dispatch workflow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, when

from holdfast.evidence.catalog import ELEMENTS
from holdfast.evidence.proposals import (
    APPROVED,
    DECISION_EVENT,
    LAUNCH_EVENT,
    PROPOSAL,
    ProposalHistory,
    decide_proposals,
    reject_duplicate_requests,
)
from holdfast.experiments.arms import CONTROL, EXPERIMENT, count_by_arm
from holdfast.experiments.verdicts import compute_verdicts
from holdfast.functions.values import or_false
from holdfast.operators.keys import keep_first
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.session import run_concurrently, materialize, meanwhile
from holdfast.sources.requests import (
    REQUEST_KEY,
    REQUEST_ORDER,
    accepted_requests,
    reject_when,
    request_fields,
)
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# The treatment arm, which receives a proposal's intervention.
TESTED_ARM = "variant_1"


def compute_experiment_kpis(users: DataFrame) -> DataFrame:
    """Compute the rates and verdict of each experiment, comparing its treatment arm with control."""
    counts = count_by_arm(users.filter(col("arm").isin(CONTROL, TESTED_ARM)))
    rate_cols = [
        col(f"{arm}.{rate}").alias(f"{prefix}_{rate}")
        for rate in ("conversion_rate", "opt_out_rate")
        for prefix, arm in (("control", "a"), ("variant", "b"))
    ]
    return compute_verdicts(counts).select(
        EXPERIMENT,
        *rate_cols,
        "conversion_lift",
        "p_value",
        "guardrail_breach",
        "verdict",
    )


def _parse_launch_requests(
    requests: DataFrame, approved: DataFrame, kpis: DataFrame
) -> DataFrame:
    launch_requests = request_fields(
        requests, "test_launch", [PROPOSAL, EXPERIMENT, "launched_by"]
    )
    approval_times = approved.select(PROPOSAL, "decision_ts")
    return reject_when(
        launch_requests.join(approval_times, PROPOSAL, "left").join(
            kpis, EXPERIMENT, "left"
        ),
        (~or_false(col("decision_ts") <= col("received_at")), "proposal_not_approved"),
        (isnull("verdict"), "experiment_has_no_result"),
    )


def launch_tests(
    tables: Tables, store: Store, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Record each approved proposal's first valid launch; return the approved proposals and all test runs."""
    proposals, kpis = run_concurrently(
        store.spark,
        lambda: decide_proposals(tables, store, run_date),
        lambda: materialize(compute_experiment_kpis(tables["experiment_arms"])),
    )
    approved = proposals.filter(col("decision_status") == APPROVED)
    requests = materialize(
        _parse_launch_requests(tables["service_requests"], approved, kpis)
    )
    launches = keep_first(
        accepted_requests(requests), [PROPOSAL], REQUEST_ORDER
    ).select(
        PROPOSAL,
        EXPERIMENT,
        "launched_by",
        col("received_at").alias("launch_ts"),
        *kpis.drop(EXPERIMENT).columns,
        "request_id",
    )
    run_log = store.log("ab_test_runs")
    run_log.append_new(launches, [PROPOSAL])
    runs = run_log.read(launches.schema)

    rejected = reject_duplicate_requests(requests, runs, "already_launched")
    with meanwhile(
        store.spark, lambda: store.set_aside("test_launches", rejected, REQUEST_KEY)
    ):
        ProposalHistory(store).record(
            LAUNCH_EVENT,
            runs,
            event_ts="launch_ts",
            actor="launched_by",
            outcome="verdict",
            note=EXPERIMENT,
        )
    return approved, runs.drop("request_id")


def experiment_launch_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Record one A/B test per approved proposal and publish the test KPIs, latest launch first."""
    store = Store(spark, output_dir)
    _, runs = launch_tests(Tables(spark, input_dir), store, run_date)
    store.table("launch_status", run_date, "json").publish(
        runs.orderBy(desc("launch_ts"), PROPOSAL)
    )
    return runs


def approved_action_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export the approved proposals with their hypotheses and test results as JSON Lines under the run date.

    Each record includes `action_count` so the downstream consumer can verify that the export is complete.
    """
    store = Store(spark, output_dir)
    approved, runs = launch_tests(Tables(spark, input_dir), store, run_date)
    actions = approved.join(runs, PROPOSAL, "left").select(
        PROPOSAL,
        "intervention_id",
        *[
            col("actionable_elements")[name].alias(f"{name}_hypothesis")
            for name in ELEMENTS
        ],
        when(isnull("verdict"), "not_started")
        .otherwise("completed")
        .alias("ab_test_status"),
        EXPERIMENT,
        col("verdict").alias("latest_verdict"),
    )
    export = actions.withColumn("action_count", lit(approved.count()))
    return (
        store.table("approved_actions", run_date, "json")
        .publish(export)
        .drop("action_count")
    )


def proposal_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the proposal audit trail: the actor, timestamp and outcome of each decision and launch."""
    store = Store(spark, output_dir)
    launch_tests(Tables(spark, input_dir), store, run_date)
    return ProposalHistory(store).read(DECISION_EVENT, LAUNCH_EVENT).drop("request_id")
