"""Proposals generated from the catalog, and their manual approval decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, lower

from holdfast.evidence.catalog import (
    CATALOG,
    ELIGIBLE,
    publish_catalog,
    read_catalog,
    with_priority,
)
from holdfast.operators.frames import conform_to_schema
from holdfast.operators.keys import keep_first
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.session import materialize, meanwhile
from holdfast.sources.requests import (
    REQUEST_KEY,
    REQUEST_ORDER,
    accepted_requests,
    reject_when,
    rejected_requests,
    request_fields,
)
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

PROPOSAL = "proposal_id"
PENDING, APPROVED = "pending", "approved"
DECISIONS = (APPROVED, "rejected", "postponed")
DECISION_EVENT = "decision"
LAUNCH_EVENT = "launch"

# Interventions whose risk can be measured by an A/B test's opt-out guardrail.
TESTABLE_INTERVENTIONS = ("INT-01", "INT-02", "INT-04")

_HISTORY_SCHEMA = """
    proposal_id string, event string, request_id bigint, event_ts timestamp_ntz, actor string,
    outcome string, note string"""


class ProposalHistory:
    """Append-only event log with at most one entry per proposal and event type."""

    def __init__(self, store: Store):
        self._log = store.log("proposal_history")

    def read(self, *events: str) -> DataFrame:
        return self._log.read(_HISTORY_SCHEMA).filter(col("event").isin(*events))

    def record(self, event: str, df: DataFrame, **column_mapping: str) -> None:
        """Append `df` (one row per proposal). `column_mapping` maps history fields to source columns."""
        columns: dict[str, Column] = {
            field: col(name) for field, name in column_mapping.items()
        }
        entries = conform_to_schema(
            df.withColumns({"event": lit(event), **columns}), _HISTORY_SCHEMA
        )
        self._log.append_new(entries, [PROPOSAL, "event"])


def reject_duplicate_requests(
    requests: DataFrame, applied_requests: DataFrame, reason: str
) -> DataFrame:
    """Return rejected requests, including otherwise valid ones missing from `applied_requests`."""
    applied_ids = applied_requests.select("request_id", lit(True).alias("stands"))
    return rejected_requests(
        reject_when(
            requests.join(applied_ids, "request_id", "left"), (isnull("stands"), reason)
        )
    )


def build_eligible_proposals(catalog: DataFrame) -> DataFrame:
    """Build one proposal per entry ID that passes the confidence gate and is testable."""
    eligible = with_priority(catalog).filter(
        (col("readiness") == ELIGIBLE)
        & col("intervention_id").isin(*TESTABLE_INTERVENTIONS)
    )
    proposals = eligible.select(
        col("entry_id").alias(PROPOSAL),
        "intervention_id",
        "priority_score",
        "actionable_elements",
        "entry_no",
    )
    return keep_first(proposals, [PROPOSAL], ["entry_no"]).drop("entry_no")


def _with_decisions(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    return proposals.join(decisions, PROPOSAL, "left").select(
        PROPOSAL,
        "intervention_id",
        "priority_score",
        coalesce("outcome", lit(PENDING)).alias("decision_status"),
        col("note").alias("decision_reason"),
        col("actor").alias("decided_by"),
        col("event_ts").alias("decision_ts"),
        "actionable_elements",
    )


def _parse_decision_requests(requests: DataFrame, proposals: DataFrame) -> DataFrame:
    parsed_requests = request_fields(
        requests,
        "proposal_decision",
        [PROPOSAL, "decision_status", "decision_reason", "decided_by"],
    ).withColumn("decision_status", lower("decision_status"))
    return reject_when(
        parsed_requests.join(
            proposals.select(PROPOSAL, lit(True).alias("is_proposed")), PROPOSAL, "left"
        ),
        (~col("decision_status").isin(*DECISIONS), "unknown_decision_status"),
        (isnull("is_proposed"), "unknown_proposal"),
    )


def decide_proposals(tables: Tables, store: Store, run_date: date) -> DataFrame:
    """Publish the run date's proposals as pending, then republish and return them with decisions.

    Builds the run date's catalog if it is missing. Decisions already in the history are final.
    """
    table = store.table("proposals", run_date)
    history = ProposalHistory(store)
    if table.exists():
        proposals = table.read()
    else:
        if not store.table(CATALOG, run_date).exists():
            publish_catalog(tables, store, run_date)
        eligible = build_eligible_proposals(read_catalog(store, run_date))
        proposals = table.publish(
            _with_decisions(eligible, history.read(DECISION_EVENT))
        )

    requests = materialize(
        _parse_decision_requests(tables["service_requests"], proposals)
    )
    history.record(
        DECISION_EVENT,
        keep_first(accepted_requests(requests), [PROPOSAL], REQUEST_ORDER),
        event_ts="received_at",
        actor="decided_by",
        outcome="decision_status",
        note="decision_reason",
    )
    decisions = history.read(DECISION_EVENT)
    rejected = reject_duplicate_requests(requests, decisions, "already_decided")
    with meanwhile(
        store.spark,
        lambda: store.set_aside("proposal_decisions", rejected, REQUEST_KEY),
    ):
        return table.publish(_with_decisions(proposals, decisions))


def proposal_approvals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Turn eligible recommendations into proposals and apply the first valid decision to each."""
    proposals = decide_proposals(
        Tables(spark, input_dir), Store(spark, output_dir), run_date
    )
    return proposals.drop("actionable_elements")
