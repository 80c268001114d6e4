from __future__ import annotations

import json
import re
from datetime import date, time
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from holdfast.campaign import coupons
from holdfast.campaign.actions import AttributionWindows, standardize_actions
from holdfast.campaign.callbacks import push_event_ingest
from holdfast.campaign.consent import opt_out_upsert
from holdfast.campaign.conversions import conversion_detection
from holdfast.campaign.coupons import coupon_issue, with_unique_codes
from holdfast.campaign.dispatch import daily_dispatch, governed_dispatch
from holdfast.campaign.funnel import campaign_funnel_dashboard
from holdfast.campaign.kpis import campaign_kpis
from holdfast.campaign.policy import ContactPolicy, contact_policy_audit
from holdfast.campaign.population import SegmentThresholds, population_benchmark
from holdfast.errors import ConfigurationError, MissingDataError
from holdfast.plans.daily_operations import daily_operations_run
from holdfast.runs import DEFAULT_RUN_DATE
from tests.awkward_data import make_edge_case_tables
from tests.rows import make_action, make_event, make_feed, with_log_ids, make_prediction
from tests.support import (
    assert_matches_statement,
    parse_ts,
    collect_by_key,
    purchase_tables,
    report,
    make_requests,
    collect_rows,
    statement_rows,
    stopping_at,
)

CODE_FORMAT = re.compile(r"CPN-[A-HJ-NP-Z2-9]{4}-[A-HJ-NP-Z2-9]{4}")


def test_push_ingest_deduplicates_events_and_preserves_json_payload(
    spark, input_of, store
):
    opened = {
        "event": "Opened",
        "event_time": "2026-05-28T14:30:00Z",
        "external_id": "ana",
        "id": "n1",
        "os": "x",
    }
    click_without_id = {
        "event": "clicked",
        "timestamp": "2026-05-28 15:00:00",
        "external_user_id": "ben",
    }
    bodies = [
        {"events": [opened, click_without_id]},
        {**opened, "event_time": "2026-05-28T11:30:00-03:00"},
        click_without_id,
        {"events": [{**opened, "id": "n2"}, {"event": "opened"}]},
    ]
    input_dir = input_of(service_requests=make_requests("push_events", bodies))

    assert push_event_ingest(spark, input_dir, store.root).count() == 3
    assert report(store, "run_reports/push_event_ingest") == {
        "received": 4,
        "inserted": 3,
        "duplicates": 1,
    }
    assert push_event_ingest(spark, input_dir, store.root).count() == 0

    stored_events = collect_rows(
        store.log("retention_events").read(), "request_id", "event_index"
    )
    assert [json.loads(row["metadata"]) for row in stored_events] == [
        opened,
        click_without_id,
        click_without_id,
    ]
    rejected_df = store.log("rejected/push_requests").read()
    assert collect_by_key(rejected_df, "request_id", "reason") == {
        4: "event_without_customer"
    }


def test_push_ingest_rejects_malformed_bodies(spark, input_of, store):
    opened = {
        "event": "opened",
        "event_time": "2026-05-28T14:30:00Z",
        "external_id": "ana",
    }
    # Synthetic malformed bodies: neither a list of event objects nor a single valid event.
    invalid_events = [
        [],
        "x",
        7,
        {},
        opened,
        [7],
        [opened, None],
        [7, opened],
        [opened, [opened]],
        [json.dumps(opened)],
    ]
    bodies = [{"events": events, **opened} for events in invalid_events] + [
        {**opened, "events": events} for events in invalid_events
    ]
    bodies += [
        {**opened, "event": " ", "event_type": "opened"},
        json.dumps(opened) + '],"x":[1',
    ]
    input_dir = input_of(
        service_requests=make_requests(
            "push_events", [{**opened, "events": None}, *bodies]
        )
    )
    assert [
        row.request_id
        for row in push_event_ingest(spark, input_dir, store.root).collect()
    ] == [1]
    assert store.log("rejected/push_requests").read().count() == len(bodies)


def test_push_ingest_handles_min_and_max_timestamps(spark, input_of, store):
    timestamps = [
        "0001-01-01T00:00:00+05:00",
        "2026-05-28T14:30:00Z",
        "9999-12-31T23:59:59-03:00",
    ]
    bodies = [
        {"event": "opened", "event_time": ts, "external_id": "ana", "id": "n1"}
        for ts in timestamps
    ]
    input_dir = input_of(service_requests=make_requests("push_events", bodies))
    assert [
        push_event_ingest(spark, input_dir, store.root).count() for _ in range(2)
    ] == [3, 0]


def test_conversions_use_tier_attribution_windows_and_are_logged_once(
    spark, input_of, store
):
    actions = [
        make_action("ana", "HIGH", "2026-05-01 09:00", coupon_code="CPN-TEST-0001"),
        make_action("ben", None, "2026-05-01 09:00", holdout=True),
        make_action("cleo", "CRITICAL", "2026-05-01 09:00"),
    ]
    purchases = [
        (customer, parse_ts("2026-05-16 09:00"), 123.45)
        for customer in ("ana", "ben", "cleo")
    ]
    input_dir = input_of(
        retention_actions=with_log_ids(actions), **purchase_tables(purchases)
    )

    def detect_new_conversions(windows: AttributionWindows) -> list[str]:
        return [
            row[0]
            for row in conversion_detection(
                spark, input_dir, store.root, windows
            ).collect()
        ]

    assert detect_new_conversions(AttributionWindows()) == ["ben"]
    assert detect_new_conversions(AttributionWindows(high_days=15)) == ["ana"]
    assert report(store, "run_reports/conversion_detection") == {"inserted": 1}

    ana_event, _ = collect_rows(
        store.log("retention_events").read(), "customer_unique_id"
    )
    assert (ana_event["event_type"], str(ana_event["order_value"])) == (
        "converted",
        "123.45",
    )
    assert json.loads(ana_event["metadata"]) == {
        "conversion_window_days": 15,
        "coupon_code": "CPN-TEST-0001",
        "risk_tier": "HIGH",
        "holdout": False,
    }
    assert collect_by_key(
        store.log("rejected/actions").read(), "action_id", "reason"
    ) == {3: "unknown_tier"}


def test_attribution_windows_cannot_be_negative():
    with pytest.raises(ConfigurationError):
        AttributionWindows(low_days=-1)


def test_kpis_read_catalog_table_with_column_aliases(spark, input_of, store):
    exported_actions = [
        (1, "ana", "high", "2026-05-01T06:00:00-03:00", None, False),
        (2, "ben", "HIGH", "2026-05-01 09:00:00", 20, True),
        (3, "cleo", "LOW", "2026-05-25 09:00:00", None, None),
    ]
    schema = "action_id int, customer_unique_id string, tier string, action_ts string, attr_window_days int"
    spark.createDataFrame(
        exported_actions, f"{schema}, holdout boolean"
    ).createOrReplaceTempView("exported_actions")
    input_dir = input_of(
        retention_events=with_log_ids(
            [make_event("ana", "converted", "2026-05-15 09:00")]
        )
    )

    campaign_kpis(
        spark,
        input_dir,
        store.root,
        parse_ts("2026-05-29"),
        actions_source="exported_actions",
    )
    kpis = report(store, "campaign_kpis", date(2026, 5, 29))
    totals = [
        kpis[name]
        for name in (
            "actions",
            "closed_evaluations",
            "treated_actions",
            "holdout_actions",
        )
    ]
    assert totals == [3, 2, 2, 1]
    (lift,) = kpis["holdout_lift"]
    assert (lift["risk_tier"], lift["holdout_days"], lift["holdout_lift"]) == (
        "HIGH",
        20,
        1.0,
    )


def test_standardize_actions_raises_on_missing_required_columns(spark):
    with pytest.raises(
        MissingDataError, match="customer_unique_id, risk_tier, executed_at"
    ):
        standardize_actions(spark.range(1))


def test_funnel_dashboard_writes_holdout_lift(spark, awkward_dir, store):
    campaign_funnel_dashboard(spark, awkward_dir, store.root)
    lift_df = store.table("dashboard_holdout_lift", DEFAULT_RUN_DATE).read()
    assert_matches_statement(lift_df, "tier_holdout_lift", awkward_dir)


def test_responsive_segment_supports_population_redesign(spark, input_of, store):
    customers = [f"c{i:02}" for i in range(20)]
    actions = [
        make_action(customer, "HIGH", "2026-03-01", churn_probability=0.5)
        for customer in customers
    ]
    actions += [
        make_action(customer, "HIGH", "2026-04-01", holdout=True)
        for customer in customers[1:]
    ]
    events = [
        make_event(customer, "purchase", "2026-03-02") for customer in customers[:12]
    ]
    events.append(make_event("c01", "purchase", "2026-04-02"))
    input_dir = input_of(
        retention_actions=with_log_ids(actions), retention_events=with_log_ids(events)
    )

    thresholds = SegmentThresholds(min_closed_evaluations=1)
    segments_df = population_benchmark(
        spark, input_dir, store.root, thresholds=thresholds
    )
    assert {row.decision for row in segments_df.collect()} == {
        "support_population_redesign_candidate"
    }
    benchmark_report = report(store, "population_benchmark", DEFAULT_RUN_DATE)
    assert [
        row["customer_unique_id"]
        for row in benchmark_report["top_retainable_customers"]
    ] == customers[2:12]
    assert [segment["avg_score"] for segment in benchmark_report["segments"]] == [
        0.5,
        0.5,
    ]
    assert benchmark_report["thresholds"]["min_closed_evaluations"] == 1


def test_opt_out_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, input_of, store
):
    events_desc = sorted(
        make_edge_case_tables(seed=1)["retention_events"],
        key=lambda e: e["event_ts"],
        reverse=True,
    )
    for batch in (
        events_desc[:300],
        events_desc[600:],
        events_desc[300:600],
        events_desc[600:],
    ):
        suppressions_df = opt_out_upsert(
            spark, input_of(retention_events=batch), store.root
        )
    assert_matches_statement(suppressions_df, "opt_out_upsert", awkward_dir)


@pytest.mark.parametrize(
    ("run_at", "within_cap"),
    [
        ("11:59:59", "outside_send_window"),
        ("12:00", "send"),
        ("23:00", "outside_send_window"),
    ],
)
def test_governed_dispatch_enforces_consent_caps_and_send_window(
    spark, input_of, store, run_at, within_cap
):
    predictions = [
        make_prediction("ana", 0.9),
        make_prediction("ben", 0.8),
        make_prediction("cleo", 0.7),
    ]
    opt_outs = [
        make_event("ana", "opt_out", "2026-05-01", channel="all"),
        make_event("ben", "opt_out", "2026-05-01"),
    ]
    input_dir = input_of(
        score_feed=make_feed(predictions), retention_events=with_log_ids(opt_outs)
    )
    outcomes_df = governed_dispatch(
        spark,
        input_dir,
        store.root,
        parse_ts(f"2026-05-30 {run_at}"),
        ContactPolicy(daily_cap_high=1),
    )
    expected = {"ana": "opted_out", "ben": within_cap, "cleo": "over_daily_cap"}
    assert collect_by_key(outcomes_df, "customer_unique_id", "outcome") == expected
    skip_reasons = collect_by_key(
        store.log("skipped_actions").read(), "customer_unique_id", "reason_code"
    )
    assert skip_reasons == {
        customer: outcome for customer, outcome in expected.items() if outcome != "send"
    }


def test_daily_dispatch_enforces_contact_policy(spark, input_of, store):
    predictions = [
        make_prediction("ana", 0.9),
        make_prediction("ben", 0.8),
        make_prediction("cleo", 0.7),
        make_prediction("dan", 0.6),
    ]
    opt_outs = [
        make_event("ana", "opt_out", "2026-05-01", channel="all"),
        make_event("ben", "opt_out", "2026-05-01"),
    ]
    input_dir = input_of(
        score_feed=make_feed(predictions), retention_events=with_log_ids(opt_outs)
    )
    for _ in range(2):
        daily_dispatch(
            spark, input_dir, store.root, policy=ContactPolicy(daily_cap_high=2)
        )
    assert collect_by_key(
        store.log("outbox").read(), "customer_unique_id", "channel"
    ) == {"ben": "push", "cleo": "email_push"}
    skip_reasons = collect_by_key(
        store.log("skipped_actions").read(), "customer_unique_id", "reason_code"
    )
    assert skip_reasons == {"ana": "opted_out", "dan": "over_daily_cap"}


def test_policy_audit_counts_sends_per_local_day(spark, input_of):
    timestamps = ["2026-05-01 12:30", "2026-05-02 02:59", "2026-05-02 03:00"]
    input_dir = input_of(
        retention_actions=with_log_ids(
            make_action("ana", "HIGH", ts, channel="email_push") for ts in timestamps
        ),
        retention_events=with_log_ids(
            [make_event("ana", "opt_out", timestamps[1], channel="push")]
        ),
    )
    policy = ContactPolicy(daily_cap_high=1, window_start=time(9, 30))
    audit_df = contact_policy_audit(spark, input_dir, policy).orderBy("action_id")
    assert audit_df.select("outside_window", "opted_out", "over_cap").collect() == [
        (False, False, False),
        (True, False, True),
        (True, True, False),
    ]


def make_coupon_requests(count: int) -> list[dict]:
    valid_bodies = [
        {"customer_id": "ana", "risk_level": "low", "discount_pct": "10"}
    ] * count
    return make_requests(
        "coupon",
        [
            {"customer_id": "ana", "risk_tier": "LOW", "discount_pct": 101},
            *valid_bodies,
        ],
    )


def test_coupon_codes_are_stable_across_reruns_and_never_reused(spark, input_of, store):
    def issue_codes(output_dir, count: int, **tables) -> dict:
        issued_df = coupon_issue(
            spark,
            input_of(service_requests=make_coupon_requests(count), **tables),
            output_dir,
        )
        return collect_by_key(issued_df, "request_id", "coupon_code")

    first_attempt_codes = issue_codes(None, 2)
    # Seed the registry with an earlier load that includes a deliberately corrupt JSON line.
    earlier_load_dir = Path(store.root, "coupon_registry", "load=000001")
    earlier_load_dir.mkdir(parents=True)
    (earlier_load_dir / "codes.json").write_text(
        '{"coupon_co\n' + json.dumps({"coupon_code": first_attempt_codes[2]})
    )
    (earlier_load_dir / "_SUCCESS").touch()
    existing_actions = with_log_ids(
        [make_action("ben", "LOW", "2026-05-01", coupon_code=first_attempt_codes[3])]
    )

    issued_codes = issue_codes(store.root, 2, retention_actions=existing_actions)
    assert not set(issued_codes.values()) & set(first_attempt_codes.values())
    rerun_codes = issue_codes(store.root, 3)
    assert rerun_codes.items() > issued_codes.items()
    assert all(CODE_FORMAT.fullmatch(code) for code in rerun_codes.values())
    rejected_df = store.log("rejected/coupon_requests").read()
    assert collect_by_key(rejected_df, "request_id", "reason") == {
        1: "discount_out_of_range"
    }


def test_coupon_codes_stay_unique_after_collisions(spark, monkeypatch):
    original_draw = coupons._draw
    monkeypatch.setattr(
        coupons,
        "_draw",
        lambda secret, attempt: original_draw(secret, attempt).substr(1, 6),
    )
    requests_df = spark.range(150).select(col("id").cast("string").alias("issued_for"))
    existing_codes_df = spark.createDataFrame(
        [(f"CPN-A{x}",) for x in coupons.CODE_ALPHABET], "coupon_code string"
    )
    codes = collect_by_key(
        with_unique_codes(requests_df, existing_codes_df), "issued_for", "coupon_code"
    ).values()
    assert len(set(codes)) == 150
    assert not any(code.startswith("CPN-A") for code in codes)


@pytest.mark.parametrize("stop", ["dispatch_decisions", "outbox"])
def test_daily_dispatch_is_idempotent_after_restart(spark, sample_dir, store, stop):
    with stopping_at(stop):
        daily_dispatch(spark, sample_dir, store.root)
    daily_dispatch(spark, sample_dir, store.root)
    decisions_df = daily_dispatch(spark, sample_dir, store.root)

    assert_matches_statement(
        decisions_df.drop("coupon_code"), "dispatch_routes", sample_dir
    )
    sent_codes = collect_by_key(
        decisions_df.filter("route = 'send'"), "customer_unique_id", "coupon_code"
    )
    assert len(set(sent_codes.values())) == len(sent_codes)
    assert all(CODE_FORMAT.fullmatch(code) for code in sent_codes.values())
    for log in (
        store.log("outbox"),
        store.log("retention_actions"),
        store.log("coupon_registry", "json"),
    ):
        assert (
            collect_by_key(log.read(), "customer_unique_id", "coupon_code")
            == sent_codes
        )
    skipped_df = decisions_df.filter("route = 'skipped' AND coupon_code IS NULL")
    assert collect_by_key(
        store.log("skipped_actions").read(), "customer_unique_id", "reason_code"
    ) == collect_by_key(skipped_df, "customer_unique_id", "reason_code")


def test_daily_operations_resume_without_duplicate_inserts(spark, awkward_dir, store):
    for output in ("retention_events", "campaign_kpis"):
        with stopping_at(output, after_write=True):
            daily_operations_run(spark, awkward_dir, store.root)
    kpis_df = daily_operations_run(spark, awkward_dir, store.root)
    assert_matches_statement(kpis_df, "daily_operations_run", awkward_dir)
    expected = [
        statement_rows(name, awkward_dir)
        for name in ("push_event_ingest", "conversion_detection")
    ]
    assert store.log("retention_events").read().count() == sum(map(len, expected))


def test_daily_operations_kpis_include_dispatched_actions(spark, input_of, store):
    order_tables = purchase_tables([("ana", parse_ts("2026-06-02"), 50.0)])
    input_dir = input_of(
        score_feed=make_feed(
            [make_prediction("ana", 0.9), make_prediction("ben", 0.8)]
        ),
        **order_tables,
    )
    daily_dispatch(spark, input_dir, store.root, date(2026, 6, 1))
    kpis_df = daily_operations_run(spark, input_dir, store.root, parse_ts("2026-07-01"))
    assert kpis_df.collect() == [("HIGH", 14, False, 2, 2, 1, 0.5)]
