"""Log of the dispatch agent's shadow decisions and the corresponding human decisions.

The agent runs in shadow mode: it records a decision but does not act on it. It is evaluated on
its agreement with the human decisions, which arrive later.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
)

from holdfast.functions.time import parse_iso_date
from holdfast.functions.values import first_match, or_false
from holdfast.operators.frames import conform_to_schema, union_all
from holdfast.operators.joins import as_of_join, broadcast_if_small
from holdfast.operators.keys import keep_first, keep_last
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

RECORD = "record_id"
MATCH, DIVERGENCE, CRITICAL, PENDING = CYCLE_STATES = (
    "match",
    "divergence",
    "critical_divergence",
    "pending",
)
CONFIRM = "dispatch_confirm"
SKIP = "skip"
ESCALATION = "escalation"

_NO_RECORD_REASON = "no_such_record"
_RECORD_SCHEMA = """
    record_id string, decision_ts timestamp_ntz, cycle_date date, decision_type string,
    agent_decision string, rationale string, input_snapshot string"""
_HUMAN_DECISION_SCHEMA = "request_id bigint, received_at timestamp_ntz, record_id string, human_decision string"


def cycle_state() -> Column:
    """Classify the agreement between the agent and human decisions.

    A divergence is critical if one confirms the dispatch and the other skips or escalates.
    """
    agent = col("agent_decision")
    human = col("human_decision")
    decisions = array(lower(agent), lower(human))
    is_critical = array_contains(decisions, CONFIRM) & arrays_overlap(
        decisions, lit([SKIP, ESCALATION])
    )
    return first_match(
        (human.isNull(), PENDING),
        (agent == human, MATCH),
        (is_critical, CRITICAL),
        default=DIVERGENCE,
    )


def parse_agent_decisions(requests: DataFrame) -> DataFrame:
    """Parse each agent decision request into one row, with a rejection `reason` if it is invalid."""
    required_fields = [
        RECORD,
        "cycle_date",
        "decision_type",
        "agent_decision",
        "rationale",
    ]
    parsed = request_fields(
        requests, "agent_decision", required_fields, ["input_snapshot"]
    )
    return reject_when(
        parsed.withColumn("cycle_date", parse_iso_date("cycle_date")),
        (isnull("cycle_date"), "invalid_cycle_date"),
    )


def match_human_decisions(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per human decision with its matching `record_id` or a rejection `reason`.

    A decision can only match a record that existed when it was received. It is matched by
    `record_id` if one is given, and otherwise to the latest record for its cycle.
    """
    parsed = materialize(
        request_fields(
            requests, "human_decision", ["human_decision"], [RECORD, "cycle_date"]
        ).withColumn("cycle_date", parse_iso_date("cycle_date"))
    )
    needs_cycle_lookup = isnull(RECORD) & isnotnull("cycle_date")
    joined_by_cycle = as_of_join(
        parsed.filter(needs_cycle_lookup).drop(RECORD),
        records,
        ["cycle_date"],
        at="received_at",
        fact_time="decision_ts",
        value=struct(RECORD, "decision_ts"),
        name="record",
    ).select("*", "record.*")
    joined_by_id = parsed.filter(~needs_cycle_lookup).join(
        records.select(RECORD, "decision_ts"), RECORD, "left"
    )
    record_existed = or_false(col("decision_ts") <= col("received_at"))
    return reject_when(
        union_all([joined_by_id, joined_by_cycle]), (~record_existed, _NO_RECORD_REASON)
    )


class _RequestCheckpoint:
    """Checkpoint of one endpoint's processed request IDs, which later runs can skip.

    Progress is tracked by ID rather than by timestamp, so late-arriving requests are never missed.
    """

    def __init__(self, store: Store, endpoint: str):
        self._log = store.log(f"settled_requests/{endpoint}")
        self._endpoint = endpoint

    def others(self, requests: DataFrame) -> DataFrame | None:
        """Return the unprocessed requests, or None if the checkpoint already covers every request.

        Filtering on the minimum unprocessed ID limits the scan of the request bodies.
        """
        if not self._log.exists():
            return requests
        ids = requests.filter(col("endpoint") == self._endpoint).select(REQUEST_KEY)
        unprocessed_ids = broadcast_if_small(
            ids.join(self._log.read(ids.schema), REQUEST_KEY, "left_anti")
        )
        (min_id,) = unprocessed_ids.agg(F.min("request_id")).first()
        if min_id is None:
            return None
        return requests.filter(col("request_id") >= min_id).join(
            unprocessed_ids, REQUEST_KEY, "left_semi"
        )

    def add(self, requests: DataFrame) -> None:
        ids = requests.select(REQUEST_KEY)
        self._log.compact(ids.schema)
        self._log.append(ids)


class DecisionLog:
    """Persistent log of agent records and human decisions.

    Both are append-only, skip rows already stored and are reconciled on read, so nothing is rewritten.
    A request is checkpointed only after its outcome is stored, so an interrupted run loses no requests.
    """

    def __init__(self, store: Store):
        self._store = store
        self._records = store.log("agent_decisions")
        self._human_decisions = store.log("human_decisions")

    def records(self) -> DataFrame:
        return self._records.read(_RECORD_SCHEMA)

    def append(self, records: DataFrame) -> DataFrame:
        """Append and return the records whose ID is not already in the log."""
        return self._records.append_new(
            conform_to_schema(records, _RECORD_SCHEMA), [RECORD]
        )

    def ingest(self, requests: DataFrame) -> None:
        """Append the first valid request for each record ID and quarantine invalid requests."""
        checkpoint = _RequestCheckpoint(self._store, "agent_decision")
        if (requests := checkpoint.others(requests)) is None:
            return
        validated = materialize(parse_agent_decisions(requests))
        deduplicated = keep_first(accepted_requests(validated), [RECORD], REQUEST_ORDER)
        with self._setting_aside("agent_decisions", validated):
            self.append(deduplicated.withColumnRenamed("received_at", "decision_ts"))
        checkpoint.add(validated)

    def reconcile(self, requests: DataFrame) -> None:
        """Append new human decisions that match a record, and quarantine invalid or unmatched ones.

        Unmatched decisions are retried in later runs, since their record may arrive late.
        """
        checkpoint = _RequestCheckpoint(self._store, "human_decision")
        if (requests := checkpoint.others(requests)) is None:
            return
        validated = materialize(match_human_decisions(requests, self.records()))
        with self._setting_aside("human_decisions", validated):
            self._human_decisions.append_new(
                conform_to_schema(accepted_requests(validated), _HUMAN_DECISION_SCHEMA),
                REQUEST_KEY,
            )
        checkpoint.add(validated.filter(~col("reason").eqNullSafe(_NO_RECORD_REASON)))

    def read(self) -> DataFrame:
        """Return every record with its latest human decision and their agreement state."""
        latest_decisions = keep_last(
            self._human_decisions.read(_HUMAN_DECISION_SCHEMA), [RECORD], REQUEST_ORDER
        )
        joined = self.records().join(
            latest_decisions.select(RECORD, "human_decision"), RECORD, "left"
        )
        is_match = col("agent_decision") == col("human_decision")
        return joined.withColumns({"is_match": is_match, "cycle_state": cycle_state()})

    def _setting_aside(self, name: str, validated: DataFrame) -> AbstractContextManager:
        return meanwhile(
            self._store.spark,
            lambda: self._store.set_aside(
                name, rejected_requests(validated), REQUEST_KEY
            ),
        )


def sync_decision_log(tables: Tables, store: Store) -> DataFrame:
    """Bring the stored log up to date with all service requests and return it."""
    log = DecisionLog(store)
    log.ingest(tables["service_requests"])
    log.reconcile(tables["service_requests"])
    return log.read()


def decision_log_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the agent's shadow decisions, append the new ones, and return all records."""
    log = DecisionLog(Store(spark, output_dir))
    log.ingest(Tables(spark, input_dir)["service_requests"])
    return log.records().drop("input_snapshot")


def decision_log_reconcile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving human decisions into the log and classify their agreement with the agent."""
    log = sync_decision_log(Tables(spark, input_dir), Store(spark, output_dir))
    return log.drop("decision_ts", "rationale", "input_snapshot")
