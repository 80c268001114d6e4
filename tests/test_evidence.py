from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from holdfast.errors import AlreadyPublishedError, ConfigurationError, MissingDataError
from holdfast.evidence.catalog import evidence_catalog_build, evidence_recommendations
from holdfast.evidence.launches import approved_action_export, experiment_launch_status
from holdfast.evidence.proposals import proposal_approvals
from holdfast.runs import DEFAULT_RUN_DATE
from tests.rows import make_experiment_arm, make_evidence_entry
from tests.support import collect_by_key, make_requests, collect_rows

JUNE, JULY = date(2026, 6, 21), date(2026, 7, 21)


def decision(proposal_id: str, status: str) -> dict:
    return {
        "proposal_id": proposal_id,
        "decision_status": status,
        "decision_reason": "test",
        "decided_by": "someone",
    }


def test_catalog_is_summarized_and_immutable(spark, input_of, store):
    entries = [
        make_evidence_entry(1, "trial"),
        make_evidence_entry(
            2, "draft", peer_review_status="preprint", intervention_id="INT-02"
        ),
        make_evidence_entry(3, "rumour", source_level="Z"),
        make_evidence_entry(4, "uncited", ref_id=None),
    ]
    input_dir = input_of(evidence_entries=entries)
    evidence_catalog_build(spark, input_dir, store.root, JUNE)
    summary_df = store.table("evidence_confidence", JUNE, "json").read()
    assert set(
        summary_df.select(
            "intervention_id", "entries", "high", "medium", "low"
        ).collect()
    ) == {
        ("INT-01", 1, 1, 0, 0),
        ("INT-02", 1, 0, 1, 0),
        (None, 2, 1, 1, 0),
    }
    rejected_df = store.table("rejected/evidence_entries", JUNE).read()
    assert collect_by_key(rejected_df, "entry_no", "reason") == {
        3: "unknown_source_level",
        4: "missing_ref_id",
    }
    with pytest.raises(AlreadyPublishedError):
        evidence_catalog_build(spark, input_dir, store.root, JUNE)


@pytest.mark.parametrize("ceilings", [{}, {"A": "certain"}])
def test_source_levels_are_validated(spark, empty_dir, ceilings):
    with pytest.raises(ConfigurationError):
        evidence_catalog_build(spark, empty_dir, ceilings=ceilings)


def test_recommendations_read_requested_or_latest_catalog(
    spark, input_of, empty_dir, store
):
    with pytest.raises(MissingDataError):
        evidence_recommendations(spark, empty_dir, store.root)
    for run_date in (JULY, JUNE):
        entries = [make_evidence_entry(1, f"{run_date:%m}")]
        evidence_catalog_build(
            spark, input_of(evidence_entries=entries), store.root, run_date
        )
    assert (
        evidence_recommendations(spark, empty_dir, store.root).first().entry_id == "07"
    )
    assert (
        evidence_recommendations(spark, empty_dir, store.root, JUNE).first().entry_id
        == "06"
    )
    assert store.run_dates("evidence_recommendations") == [JUNE, JULY]
    with pytest.raises(MissingDataError):
        evidence_recommendations(spark, empty_dir, store.root, date(2026, 1, 1))


def test_first_valid_decision_is_final_and_recorded_once(spark, input_of, store):
    entries = [make_evidence_entry(1, "one"), make_evidence_entry(2, "two")]
    decisions = [
        decision("one", "maybe"),
        decision("one", "Postponed"),
        decision("one", "approved"),
    ]
    requests = make_requests(
        "proposal_decision", [*decisions, decision("three", "approved")]
    )
    proposal_approvals(
        spark, input_of(evidence_entries=entries, service_requests=requests), store.root
    )
    initial_proposals_df = store.table("proposals", DEFAULT_RUN_DATE).read(back=1)
    assert collect_by_key(initial_proposals_df, "proposal_id", "decision_status") == {
        "one": "pending",
        "two": "pending",
    }

    late_requests = make_requests(
        "proposal_decision", [decision("one", "rejected")], first_id=0
    )
    input_dir = input_of(
        evidence_entries=entries, service_requests=requests + late_requests
    )
    proposals_df = proposal_approvals(spark, input_dir, store.root)
    assert collect_by_key(proposals_df, "proposal_id", "decision_status") == {
        "one": "postponed",
        "two": "pending",
    }
    assert collect_by_key(
        store.log("proposal_history").read(), "proposal_id", "request_id"
    ) == {"one": 2}
    assert collect_by_key(
        store.log("rejected/proposal_decisions").read(), "request_id", "reason"
    ) == {
        0: "already_decided",
        1: "unknown_decision_status",
        3: "already_decided",
        4: "unknown_proposal",
    }


def test_each_approved_proposal_is_launched_once_and_exported(spark, input_of, store):
    def make_launch(proposal_id: str, experiment_id: str = "e1") -> dict:
        return {
            "proposal_id": proposal_id,
            "experiment_id": experiment_id,
            "launched_by": "someone",
        }

    proposal_ids = ["one", "two", "three"]
    input_dir = input_of(
        evidence_entries=[
            make_evidence_entry(entry_no, proposal_id)
            for entry_no, proposal_id in enumerate(proposal_ids)
        ],
        experiment_arms=make_experiment_arm("e1", "control", 1200, 108, 14)
        + make_experiment_arm("e1", "variant_1", 1200, 144, 18),
        service_requests=[
            *make_requests("test_launch", [make_launch("one")]),
            *make_requests(
                "proposal_decision",
                [decision(proposal_id, "approved") for proposal_id in proposal_ids],
                2,
            ),
            *make_requests(
                "test_launch",
                [
                    make_launch("one", "e2"),
                    make_launch("one"),
                    make_launch("two"),
                    make_launch("one"),
                ],
                5,
            ),
        ],
    )
    experiment_launch_status(spark, input_dir, store.root)
    part_files = sorted(Path(store.root, "launch_status").rglob("part-*.json"))
    records = [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert [record["proposal_id"] for record in records] == ["two", "one"]

    approved_action_export(spark, input_dir, store.root)
    exported_df = store.table("approved_actions", DEFAULT_RUN_DATE, "json").read()
    assert collect_by_key(exported_df, "proposal_id", "latest_verdict") == {
        "one": "B_wins",
        "two": "B_wins",
        "three": None,
    }
    assert {row["action_count"] for row in collect_rows(exported_df)} == {3}
    assert collect_by_key(
        store.log("ab_test_runs").read(), "proposal_id", "request_id"
    ) == {"one": 6, "two": 7}
    assert store.log("proposal_history").read().count() == 5
    assert collect_by_key(
        store.log("rejected/test_launches").read(), "request_id", "reason"
    ) == {
        1: "proposal_not_approved",
        5: "experiment_has_no_result",
        8: "already_launched",
    }
