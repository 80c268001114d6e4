"""Input row factories with sensible defaults, so tests specify only the relevant fields."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from tests.support import parse_ts


def _with_sequential_ids(rows: Iterable[dict], id_column: str) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_feed(predictions: Iterable[dict]) -> list[dict]:
    return _with_sequential_ids(predictions, "feed_row_id")


def with_log_ids(rows: Iterable[dict]) -> list[dict]:
    """Assign sequential IDs, starting at 1, to action or event rows."""
    return _with_sequential_ids(rows, "id")


def make_prediction(customer: str, score: float | None, **overrides) -> dict:
    return {
        "customer_unique_id": customer,
        "snapshot_key": "20260501",
        "snapshot_date": date(2026, 5, 1),
        "churn_probability": score,
        "risk_tier": "HIGH",
        "top_feature": "recency_days",
        "send_action_flag": True,
        "version_name": "v2",
        "run_date_tag": "20260503",
        "written_at": parse_ts("2026-05-03"),
        **overrides,
    }


def make_action(customer: str, tier: str | None, executed_at: str, **overrides) -> dict:
    return {
        "customer_unique_id": customer,
        "risk_tier": tier,
        "action_type": "winback",
        "channel": "email",
        "execution_status": "sent",
        "executed_at": parse_ts(executed_at),
        "run_date_tag": "20260501",
        **overrides,
    }


def make_event(customer: str, event_type: str, event_ts: str, **overrides) -> dict:
    return {
        "customer_unique_id": customer,
        "run_date_tag": "20260501",
        "channel": "email",
        "event_type": event_type,
        "event_ts": parse_ts(event_ts),
        **overrides,
    }


def make_experiment_arm(
    experiment_id: str, arm: str, n_users: int, n_converted: int, n_opted_out: int = 0
) -> list[dict]:
    return [
        {
            "experiment_id": experiment_id,
            "arm": arm,
            "converted": int(i < n_converted),
            "opt_out": int(i < n_opted_out),
        }
        for i in range(n_users)
    ]


def make_evidence_entry(entry_no: int, entry_id: str, **overrides) -> dict:
    """Build a synthetic entry for the evidence list."""
    return {
        "entry_no": entry_no,
        "entry_id": entry_id,
        "ref_id": "ref-1",
        "intervention_id": "INT-01",
        "source_name": "Made-up Papers",
        "source_level": "A",
        "peer_review_status": "published",
        "study_design": "rct",
        "actionable_elements": {
            "copy": "we miss you",
            "channel": "email",
            "timing": "",
            "incentive": None,
        },
        "applicability": "high",
        "quote_or_anchor": "it worked",
        **overrides,
    }
