"""Integration tests for jobs that read each other's results from a shared output directory."""

from __future__ import annotations

import json
from datetime import date, time

import pytest

from holdfast.campaign import conversions
from holdfast.campaign.callbacks import push_event_ingest
from holdfast.campaign.configuration import (
    BLOCKLIST,
    OVERRIDE,
    PAUSED,
    Configuration,
    ContactPolicy,
    set_configuration,
)
from holdfast.campaign.consent import opt_out_upsert
from holdfast.campaign.dispatch import daily_dispatch, governed_dispatch
from holdfast.campaign.kpis import tier_holdout_lift
from holdfast.errors import ConfigurationError
from tests.rows import make_action, make_event, make_feed, with_log_ids, make_prediction
from tests.support import (
    parse_ts,
    collect_by_key,
    purchase_tables,
    report,
    make_requests,
)

CUSTOMER = "customer_unique_id"


def callback(
    customer: str, event_type: str, event_time: str = "2026-05-20T10:00:00Z"
) -> dict:
    return {"event": event_type, "event_time": event_time, "external_id": customer}


def test_ingested_opt_out_suppresses_channel(spark, input_of, store):
    callbacks = [callback("ana", "opt_out"), callback("ana", "opt_in")]
    score_feed = make_feed([make_prediction("ana", 0.9), make_prediction("ben", 0.8)])
    input_dir = input_of(
        score_feed=score_feed, service_requests=make_requests("push_events", callbacks)
    )
    push_event_ingest(spark, input_dir, store.root)
    decisions_df = daily_dispatch(spark, input_dir, store.root)
    assert collect_by_key(decisions_df, CUSTOMER, "channel") == {
        "ana": "email",
        "ben": "email_push",
    }


def test_stored_opt_out_applies_without_source_event(spark, input_of, store):
    opt_out = with_log_ids([make_event("ana", "opt_out", "2026-05-01", channel="all")])
    opt_out_upsert(spark, input_of(retention_events=opt_out), store.root)
    outcomes_df = governed_dispatch(
        spark, input_of(score_feed=make_feed([make_prediction("ana", 0.9)])), store.root
    )
    assert outcomes_df.first().outcome == "opted_out"


def test_daily_cap_counts_actual_sends_across_runs(spark, input_of, store):
    predictions = [
        make_prediction("unexplained", 0.99, top_feature=None),
        make_prediction("ana", 0.5),
    ]
    external_actions = with_log_ids(
        [make_action("dan", "high", "2026-05-30 13:00", run_date_tag="20260530")]
    )
    for batch in (predictions, [*predictions, make_prediction("ben", 0.9)]):
        input_dir = input_of(
            score_feed=make_feed(batch), retention_actions=external_actions
        )
        decisions_df = daily_dispatch(
            spark, input_dir, store.root, policy=ContactPolicy(daily_cap_high=2)
        )
    assert collect_by_key(decisions_df, CUSTOMER, "reason_code") == {
        "ana": None,
        "ben": "over_daily_cap",
    }
    assert store.log("outbox").read().count() == 1


def test_config_seeds_only_missing_keys_and_rejects_invalid_updates(spark, store):
    set_configuration(spark, store.root, "WINDOW_END", "18:30")
    for key, value in [
        ("WINDOW_START", "19:00"),
        ("DAILY_CAP_LOW", "many"),
        (BLOCKLIST, "today"),
        ("COLOUR", "red"),
    ]:
        with pytest.raises(ConfigurationError):
            set_configuration(spark, store.root, key, value)
    assert Configuration.update(store).policy() == ContactPolicy(
        window_end=time(18, 30)
    )
    assert len(store.table("governance_config").versions()) == 1


def test_governed_dispatch_applies_stored_config(spark, input_of, store):
    input_dir = input_of(score_feed=make_feed([make_prediction("ana", 0.9)]))
    for key, value, expected_outcome in [
        (BLOCKLIST, " 2026-05-30,,", "dispatch_blocklist_date"),
        (OVERRIDE, PAUSED, PAUSED),
        (BLOCKLIST, "2026-05-31", PAUSED),
        (OVERRIDE, "", "send"),
        ("DAILY_CAP_HIGH", "0", "over_daily_cap"),
    ]:
        set_configuration(spark, store.root, key, value)
        assert (
            governed_dispatch(spark, input_dir, store.root).first().outcome
            == expected_outcome
        )


def test_holdout_lift_includes_detected_conversions(spark, input_of, store):
    actions = with_log_ids(
        [
            make_action("ana", "HIGH", "2026-05-01"),
            make_action("ben", "HIGH", "2026-05-01", holdout=True),
        ]
    )
    input_dir = input_of(
        retention_actions=actions,
        **purchase_tables([("ana", parse_ts("2026-05-02"), 1e8)]),
    )
    conversions.conversion_detection(spark, input_dir, store.root)
    assert (
        tier_holdout_lift(spark, input_dir, output_dir=store.root).first().holdout_lift
        == 1
    )
    assert (
        json.loads(store.log("retention_events").read().first().metadata)["order_value"]
        == 1e8
    )


def test_conversion_detection_processes_late_arriving_data_incrementally(
    spark, input_of, store, monkeypatch
):
    original_attribute_orders = conversions.attribute_orders
    customers_per_call = []

    def spy_attribute_orders(actions, orders):
        customers_per_call.append(
            [sorted(row[CUSTOMER] for row in df.collect()) for df in (actions, orders)]
        )
        return original_attribute_orders(actions, orders)

    def detect_new_conversions(contacted: list[str], buyers: list[str]) -> list[str]:
        actions = with_log_ids(
            make_action(customer, "HIGH", "2026-05-01") for customer in contacted
        )
        input_dir = input_of(
            retention_actions=actions,
            **purchase_tables((buyer, parse_ts("2026-05-02"), 1.0) for buyer in buyers),
        )
        return sorted(
            row[CUSTOMER]
            for row in conversions.conversion_detection(
                spark, input_dir, store.root
            ).collect()
        )

    monkeypatch.setattr(conversions, "attribute_orders", spy_attribute_orders)
    late_customers = ["late_action", "late_order"]
    assert detect_new_conversions(["ana", "late_order"], ["ana", "late_action"]) == [
        "ana"
    ]
    assert (
        detect_new_conversions(
            ["ana", *reversed(late_customers)], ["ana", *late_customers]
        )
        == late_customers
    )
    assert customers_per_call[1] == [late_customers, late_customers]
