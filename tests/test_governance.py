from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from holdfast.governance import decision_log
from holdfast.governance.agent import shadow_decision_cycle
from holdfast.governance.decision_log import DecisionLog, decision_log_reconcile
from holdfast.governance.shadow import compute_gate_status, shadow_monitor
from tests.support import (
    collect_by_key,
    report,
    make_requests,
    statement_rows,
    stopping_at,
)


def test_each_cycle_is_logged_once_with_input_snapshot(spark, awkward_dir, store):
    shadow_decision_cycle(spark, awkward_dir, store.root)
    decisions = shadow_decision_cycle(spark, awkward_dir, store.root)
    snapshots = collect_by_key(
        store.log("agent_decisions").read().filter("rationale != ''"),
        "cycle_date",
        "input_snapshot",
    )
    logged_triggers = {
        cycle: json.loads(snapshot_json)["active_triggers"]
        for cycle, snapshot_json in snapshots.items()
    }
    assert logged_triggers == collect_by_key(decisions, "cycle_date", "active_triggers")


def agent_decision(record_id: str, **overrides) -> dict:
    return {
        "record_id": record_id,
        "cycle_date": "2026-05-01",
        "decision_type": "dispatch_confirm",
        "agent_decision": "dispatch_confirm",
        "rationale": "all quiet",
        "input_snapshot": {"queue_depth": 3},
        **overrides,
    }


def test_reconcile_applies_out_of_order_human_decisions(spark, input_of, store):
    agent_decisions = [
        agent_decision("a"),
        agent_decision("b"),
        agent_decision("c", cycle_date="2026-02-30"),
    ]
    human_requests = make_requests(
        "human_decision",
        [
            {"record_id": "a", "human_decision": "skip"},
            {"record_id": "c", "cycle_date": "2026-05-01", "human_decision": "skip"},
            {"record_id": "a", "human_decision": "dispatch_confirm"},
            {"cycle_date": "2026-05-01", "human_decision": "ESCALATION"},
        ],
        first_id=10,
    )
    for requests in (
        make_requests("agent_decision", agent_decisions) + human_requests[1:],
        human_requests[:2],
    ):
        log = decision_log_reconcile(
            spark, input_of(service_requests=requests), store.root
        )
        assert collect_by_key(log, "record_id", "cycle_state") == {
            "a": "match",
            "b": "critical_divergence",
        }
    assert json.loads(DecisionLog(store).read().first().input_snapshot) == {
        "queue_depth": 3
    }
    for source, expected in {
        "agent": {3: "invalid_cycle_date"},
        "human": {11: "no_such_record"},
    }.items():
        assert (
            collect_by_key(
                store.log(f"rejected/{source}_decisions").read(), "request_id", "reason"
            )
            == expected
        )


def test_rerun_parses_only_pending_requests(spark, input_of, store, monkeypatch):
    agent_requests = make_requests(
        "agent_decision",
        [agent_decision("late"), agent_decision("a"), agent_decision("a"), "{"],
    )
    human_decisions = [
        {"record_id": record_id, "human_decision": "skip"}
        for record_id in ("a", "late")
    ]
    requests = agent_requests + make_requests("human_decision", human_decisions, 10)
    original_request_fields = decision_log.request_fields
    parsed_ids = []

    def request_fields_spy(*args):
        parsed_ids.extend(
            collect_by_key(original_request_fields(*args), "request_id", "reason")
        )
        return original_request_fields(*args)

    with stopping_at("settled_requests/human_decision"):
        decision_log_reconcile(
            spark, input_of(service_requests=requests[1:]), store.root
        )
    monkeypatch.setattr(decision_log, "request_fields", request_fields_spy)
    for batch, expected in [
        (requests[1:], [10, 11]),
        (requests, [1, 11]),
        (requests, []),
    ]:
        parsed_ids.clear()
        log = decision_log_reconcile(
            spark, input_of(service_requests=batch), store.root
        )
        assert sorted(parsed_ids) == expected
    assert collect_by_key(log, "record_id", "human_decision") == {
        "a": "skip",
        "late": "skip",
    }


def test_shadow_monitor_lists_divergences_and_latest_records(spark, sample_dir, store):
    shadow_monitor(spark, sample_dir, store.root)
    divergent_ids = {
        row[0]
        for row in statement_rows("decision_log_reconcile", sample_dir)
        if "divergence" in row[-1]
    }
    sorted_records = sorted(
        (cycle, ts, record_id)
        for record_id, ts, cycle, *_ in statement_rows(
            "decision_log_append", sample_dir
        )
    )

    def read_record_ids(table_name: str) -> list[str]:
        return [
            row.record_id
            for row in store.table(table_name, format="json").read().collect()
        ]

    assert set(read_record_ids("shadow_divergences")) == divergent_ids
    assert read_record_ids("shadow_recent_records") == [
        record_id for *_, record_id in reversed(sorted_records[-10:])
    ]


@pytest.mark.parametrize(
    ("states", "gate", "quality"),
    [
        (["match"] * 13, "accumulating_shadow_days", "partial_routine_alignment"),
        (
            ["match"] * 13 + ["pending"],
            "gate_reached_pending_review",
            "ready_for_gate_review",
        ),
        (
            ["match"] * 14 + ["divergence"],
            "gate_reached_pending_review",
            "mixed_or_divergent",
        ),
        (["critical_divergence"], "critical_divergence_open", "mixed_or_divergent"),
    ],
)
def test_gate_requires_fourteen_cycles_and_no_critical_divergence(
    spark, states, gate, quality
):
    log = spark.createDataFrame(
        [(date(2026, 5, 1), state) for state in states], ["cycle_date", "cycle_state"]
    )
    after_one_day, after_two_days = (
        compute_gate_status(log, date(2026, 5, day)).first() for day in (2, 3)
    )
    assert (after_one_day.gate_state, after_one_day.quality_state) == (gate, quality)
    assert (after_one_day.stale, after_two_days.stale) == (False, True)
