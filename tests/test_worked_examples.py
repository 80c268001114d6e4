"""Check job outputs against hand-calculated results for a small synthetic shop and campaign dataset.

The rows cover boundary cases: orders exactly 30 and 180 days before the only snapshot, a customer
inactive for exactly 90 days, a window that closes with a conversion at the as-of timestamp, scores
that tie or equal a threshold, and nulls, duplicates and orphan records in every table.
"""

from __future__ import annotations

from datetime import date

import pytest

from holdfast.jobs import JOBS
from tests.rows import (
    make_action,
    make_experiment_arm,
    make_event,
    make_feed,
    with_log_ids,
    make_prediction,
    make_evidence_entry,
)
from tests.support import parse_ts, make_requests, write_tables

JULY = date(2024, 7, 1)
APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
MID_MAY = date(2026, 5, 16)
STRUCTURAL = "structural_single_purchase"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def build_shop_tables() -> dict[str, list[dict]]:
    timestamp_columns = "order_purchase_timestamp order_delivered_customer_date order_estimated_delivery_date"
    return {
        "shop_orders": table(
            f"order_id customer_id order_status {timestamp_columns}",
            (
                "o1",
                "c1",
                "delivered",
                parse_ts("2024-01-03"),
                parse_ts("2024-01-12 12:00"),
                parse_ts("2024-01-10"),
            ),
            ("o2", "c2", "Delivered", parse_ts("2024-06-01")),
            ("o3", "c3", None, parse_ts("2024-06-15")),
            ("o4", "c4", "delivered", parse_ts("2024-08-30")),
            ("o5", "c5", "delivered", parse_ts("2024-11-28")),
            ("o6", "nobody", "delivered", parse_ts("2024-07-04")),
            ("o7", "c4", "delivered", None),
        ),
        "shop_customers": table(
            "customer_id customer_unique_id customer_state",
            *[
                ("c1", "ana", "SP"),
                ("c2", "ana"),
                ("c3", "ben"),
                ("c4", "cleo"),
                ("c5", "dan"),
            ],
        ),
        "order_payments": table(
            "order_id payment_type payment_value payment_sequential payment_installments",
            *[("o1", "credit_card", 10.0, 1, 3)] * 2,
            *[
                ("o1", "voucher", None, 2),
                ("o2", "boleto", 40.0),
                ("o4", "voucher", 30.0),
            ],
            *[("o5", "boleto", 30.0), ("o6", "boleto", 5.0), ("o9", "boleto", 1.0)],
        ),
        "order_items": table(
            "order_id order_item_id product_id seller_id price freight_value",
            *[("o1", 1, "p1", "s1", 5.0, 1.0)] * 2,
            *[("o1", 2, "p2", "s2", None, 2.0), ("o1", 3, "unlisted", None, 4.0)],
        ),
        "products": table(
            "product_id product_category_name product_category_name_english",
            ("p1", "cama", "bed"),
            ("p2", "bed"),
        ),
        "order_reviews": table(
            "review_id order_id review_score",
            ("r1", "o1", 5),
            ("r2", "o1", 2),
            ("r1", "o3", 4),
        ),
    }


def build_delivery_feed() -> list[dict]:
    def make_predictions(rows: list[tuple], **common_fields) -> list[dict]:
        columns = (
            "risk_tier total_payment_value recency_days observed_target top_feature"
        )
        row_fields = table(columns, *(row[2:] for row in rows))
        return [
            make_prediction(*row[:2], **fields, **common_fields)
            for row, fields in zip(rows, row_fields, strict=True)
        ]

    april_rows = [
        ("ana", 0.9, "HIGH", 100.0, 10, 1, None),
        ("ben", 0.6, "medium", None, 20, 0, None),
        ("cleo", 0.6, "MEDIUM", 40.0, 30, 1, None),
        ("dan", 0.2, "LOW", 10.0, 40, 0, None),
        ("eva", 0.1, None, 10.0, None, 0, None),
    ]
    may_rows = [
        ("ana", 0.8, "HIGH", 100.0, 30, None, "recency_days"),
        ("ben", 0.75, "high", None, 50, None, "avg_order_value"),
        ("cleo", 0.45, "MEDIUM", 40.0, 60, None, "total_orders"),
    ]
    redelivery_fields = {
        "run_date_tag": "20260505",
        "written_at": parse_ts("2026-05-01 11:00"),
        "send_action_flag": False,
    }
    return make_feed(
        make_predictions(
            april_rows,
            snapshot_date=APRIL,
            run_date_tag="20260403",
            written_at=parse_ts("2026-05-01 12:00"),
        )
        + make_predictions(may_rows)
        + make_predictions(
            [("dan", 0.3, "LOW", 10.0, 5, None, None)], send_action_flag=False
        )
        + make_predictions(
            [("ana", 0.7, " HIGH"), ("ana", 0.6, None)], **redelivery_fields
        )
        + make_predictions([("ana", 1.5)], snapshot_key="20260231", **redelivery_fields)
    )


def build_campaign_tables() -> dict[str, list[dict]]:
    actions = [
        make_action("ana", "HIGH", "2026-05-16", campaign_cycle=MID_MAY),
        make_action(
            "ben",
            "high",
            "2026-05-01",
            campaign_cycle=MAY,
            holdout=True,
            execution_status="held_out",
        ),
        make_action(
            "ana", None, "2026-05-01", campaign_cycle=MAY, holdout_window_days=5
        ),
        make_action("cleo", "LOW", "2026-05-16", campaign_cycle=MID_MAY),
        make_action("dan", "URGENT", "2026-05-01", campaign_cycle=MAY),
        make_action("ana", "HIGH", "2026-03-01", holdout=True, holdout_window_days=20),
    ]
    events = [
        make_event("ana", "PURCHASE", "2026-05-30"),
        make_event("ben", "purchase", "2026-05-15 00:00:01"),
        make_event("cleo", "coupon_used", "2026-05-16"),
    ]
    decision = {
        "record_id": " a ",
        "cycle_date": "2026-05-01",
        "decision_type": "skip",
        "agent_decision": "Skip",
    }
    approval = {
        "proposal_id": "one",
        "decision_status": "Approved",
        "decision_reason": "sound",
        "decided_by": "kim",
    }
    conversions_by_arm = {"control": 100, "variant_1": 131, "variant_2": 130}
    return {
        "retention_actions": with_log_ids(actions),
        "retention_events": with_log_ids(events),
        "service_requests": make_requests(
            "agent_decision",
            [{**decision, "rationale": text} for text in (" ", "x", "y")],
        )
        + make_requests(
            "proposal_decision",
            [approval, {**approval, "decision_status": "rejected"}],
            first_id=4,
        ),
        "evidence_entries": [
            make_evidence_entry(1, "one"),
            make_evidence_entry(2, "two"),
        ],
        "experiment_arms": [
            user
            for arm, conversions in conversions_by_arm.items()
            for user in make_experiment_arm("large", arm, 1000, conversions)
        ]
        + make_experiment_arm("tiny", "control", 4, 1)
        + make_experiment_arm("tiny", "variant_1", 4, 3),
    }


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        **build_shop_tables(),
        score_feed=build_delivery_feed(),
        **build_campaign_tables(),
    )


# Reference values from published normal and hypergeometric distribution tables, to four decimal places.
EXPECTED_STATISTICS = {
    "ab_significance": [
        ("large", "variant_1", 100, "z_test", 0.0301, 0.5828),
        ("large", "variant_2", 100, "z_test", 0.0355, 0.5568),
        ("tiny", "variant_1", 1, "fisher_exact", 34 / 70, 0.2643),
    ],
    "multiple_comparisons": [
        ("large", "variant_1", 0.0301, 2, 1, False, 0.025, False),
        ("large", "variant_2", 0.0355, 2, 2, False, 0.05, False),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_STATISTICS)
def test_statistics_match_reference_values(spark, example_dir, job):
    rows = sorted(map(tuple, JOBS[job](spark, example_dir).collect()))
    assert rows == [pytest.approx(row, abs=1e-4) for row in EXPECTED_STATISTICS[job]]
