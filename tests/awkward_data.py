"""A small synthetic dataset with ties, boundary values and malformed records.

Values are drawn from short lists, so duplicate timestamps, tied scores and events exactly on a window
boundary are common. The data is skewed: one account holds a third of the orders, actions and events.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN = float("nan")
GUEST = "guest"
PERSONS = [f"p{i:02}" for i in range(40)] + [
    "",
    "P01",
    "p 01 ",
    "ünï",
    "😀",
    "￮",
    "a,'b\"",
]
TIERS = ["HIGH", "MEDIUM", "LOW"] * 4 + ["high", "Low", None]
BAD_TIERS = ["HIGH ", "", "URGENT"]
CAMPAIGN_START = datetime(2026, 3, 1)

# Covers midnight +/- 1 microsecond, and 02:30, which falls in the DST gap in some time zones.
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    *(timedelta(hours=hours) for hours in (2.5, 11.5, 12, 12.5, 23)),
]


class _EdgeCaseGenerator(random.Random):
    def person(self) -> str:
        return GUEST if self.random() < 1 / 3 else self.choice(PERSONS)

    def moment(self, start: datetime, days: int) -> datetime:
        return start + timedelta(self.randrange(days)) + self.choice(TIMES_OF_DAY)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases or [None])

    def amount(self) -> float | None:
        return self.mostly(self.randrange(40) * 12.25, None, 0.0, -7.5)

    def order_tables(self) -> dict[str, list[dict]]:
        orders, customers = [], []
        for i in range(420):
            month_start = datetime(self.choice([2024, 2025]), self.randint(1, 12), 1)
            boundary_ts = self.moment(
                month_start + timedelta(self.choice([0, -30, -90, -180, 75, 150])), 1
            )
            purchase_ts = self.choice(
                [
                    boundary_ts,
                    self.moment(datetime(2024, 1, 1), 880),
                    self.moment(CAMPAIGN_START, 90),
                ]
            )
            customer_id = self.mostly(f"c{i}", "c0", "c1", "stranger")
            orders.append(
                {
                    "order_id": f"o{i * 37 % 421}",
                    "customer_id": customer_id,
                    "order_status": self.mostly(
                        "delivered", "Delivered", "delivered ", "", None
                    ),
                    "order_purchase_timestamp": self.mostly(purchase_ts),
                    "order_approved_at": self.mostly(purchase_ts),
                    "order_delivered_customer_date": self.mostly(
                        self.moment(purchase_ts, 3)
                    ),
                    "order_estimated_delivery_date": self.mostly(
                        purchase_ts + timedelta(1)
                    ),
                }
            )
            customers.append(
                {
                    "customer_id": f"c{i}",
                    "customer_unique_id": self.mostly(self.person(), f"once{i}"),
                    "customer_state": self.choice(
                        ["SP", "sp", "R.J`'\\", "", "É", None]
                    ),
                }
            )

        def make_child_rows(count: int, row_factory) -> list[dict]:
            rows = [
                {
                    "order_id": self.mostly(f"o{self.randrange(421)}", "o7", "lost"),
                    **row_factory(),
                }
                for _ in range(count)
            ]
            return rows + rows[:15]

        return {
            "shop_orders": orders,
            "shop_customers": customers,
            "order_items": make_child_rows(
                500,
                lambda: {
                    "order_item_id": self.choice([1, 2, None]),
                    "product_id": self.choice(
                        ["a", "b", "c", "d", "e", "unlisted", None]
                    ),
                    "seller_id": self.choice(["s", "S", None]),
                    "price": self.amount(),
                    "freight_value": self.amount(),
                },
            ),
            "order_payments": make_child_rows(
                500,
                lambda: {
                    "payment_sequential": self.choice([1, 2, None]),
                    "payment_type": self.choice(
                        [
                            "credit_card",
                            "boleto",
                            "voucher",
                            "debit_card",
                            "Boleto",
                            None,
                        ]
                    ),
                    "payment_installments": self.choice([-1, 0, 3, None]),
                    "payment_value": self.amount(),
                },
            ),
            "order_reviews": make_child_rows(
                300,
                lambda: {
                    "review_id": self.mostly(f"r{self.randrange(400)}"),
                    "review_score": self.mostly(self.randint(1, 5)),
                },
            ),
            "products": [
                {
                    "product_id": product_id,
                    "product_category_name": category,
                    "product_category_name_english": category_en,
                }
                for product_id, category, category_en in [
                    ("a", "cama", "bed"),
                    ("b", "leito", "bed"),
                    ("c", "mesa", None),
                    ("d", None, None),
                    ("e", "unknown", None),
                ]
            ],
        }

    def score_feed(self) -> list[dict]:
        rows = []
        for month, day, is_valid_run in [
            (m, d, (m + d) % 3 > 0) for m in range(6, 12) for d in (1, 2)
        ]:
            snapshot = date(2025, month, 1)
            for _ in range(45):
                score = self.choice(
                    [0.0, 0.45, 0.5, 0.75, 1.0, round(self.random(), 2), self.random()]
                )
                row = {
                    "customer_unique_id": self.person(),
                    "snapshot_key": self.mostly(f"{snapshot:%Y%m%d}", "20240229"),
                    "snapshot_date": snapshot,
                    "recency_days": self.mostly(self.randrange(5 * month)),
                    "total_orders": None if month == 6 else self.randrange(4),
                    "total_payment_value": self.mostly(self.amount(), None, None, NAN),
                    "orders_30d": None if month == 8 else self.randrange(2),
                    "orders_90d": None if month in (6, 9) else 1,
                    "observed_target": self.mostly(
                        int(self.random() < score), None, 2, -1
                    ),
                    "churn_probability": score,
                    "risk_tier": None if month == 10 else self.choice(TIERS),
                    "top_feature": self.choice(
                        [
                            "Recency_Days",
                            "avg_review_score",
                            "orders_30d",
                            "avg_order_value",
                            "total_orders",
                        ]
                        + ["distinct_products_90d", "product_value_review", "", None]
                    ),
                    "send_action_flag": month != 7 and self.mostly(True, False, None),
                    "version_name": (
                        self.choice(["v1", "V1"])
                        if month < 11
                        else f"v{self.randrange(20)}"
                    ),
                    "run_date_tag": f"2025{month:02}{day:02}",
                    "written_at": datetime(2026, 5, day, month + 3),
                }
                invalid_overrides = [
                    {
                        "churn_probability": self.choice(
                            [None, NAN, -0.1, 1.5, float("inf")]
                        )
                    },
                    {"risk_tier": self.choice(BAD_TIERS) if month != 10 else None},
                    {
                        "snapshot_key": self.choice(
                            ["20250229", "2025-6-1", "2025061", " 20250601", ""]
                        )
                    },
                ]
                rows.append(
                    row
                    if is_valid_run
                    else {**row, **self.mostly({}, *invalid_overrides)}
                )
        self.shuffle(rows)
        return [{"feed_row_id": i - 5, **row} for i, row in enumerate(rows)]

    def campaign_tables(self) -> dict[str, list[dict]]:
        channels = ["email", "push", "in_app", "email_push", "Email"]
        run_date_tags = ["20260301", "20260415", "20260530"]
        actions = [
            {
                "id": i * 7 % 401,
                "customer_unique_id": self.choice(
                    [self.person(), self.choice(PERSONS[:3])]
                ),
                "risk_tier": self.mostly(self.choice(TIERS), *BAD_TIERS),
                "action_type": "winback",
                "channel": self.choice(channels),
                "coupon_code": self.choice([None, f"CPN-TEST-{i:04}"]),
                "execution_status": self.mostly("sent", "Sent", "failed"),
                "executed_at": self.mostly(self.moment(CAMPAIGN_START, 90)),
                "churn_probability": self.mostly(0.5),
                "run_date_tag": self.mostly(
                    self.choice(run_date_tags[:2]), run_date_tags[2]
                ),
                "holdout": self.choice([False, False, True, None]),
                "campaign_cycle": self.mostly(date(2026, self.randint(3, 5), 1)),
                "holdout_window_days": self.choice([None] * 8 + [0, -2, 1, 30, 400]),
            }
            for i in range(400)
        ]
        event_types = [
            "delivered",
            "opened",
            "Opened",
            "clicked",
            "opt_out",
            "OPT_OUT",
            "opt_in",
            "opt_in",
        ]
        event_types += [
            "opt_in",
            "purchase",
            "Coupon_Used",
            "converted",
            "purchase ",
            "",
        ]
        events = []
        for i in range(900):
            action = self.choice(actions)
            delay = timedelta(
                self.choice([0, 0, 0, 1, 14, 21, 30]),
                minutes=self.choice([0, 0, 30, 60]),
            )
            events.append(
                {
                    "id": i * 11 % 901,
                    "customer_unique_id": self.mostly(
                        action["customer_unique_id"], GUEST
                    ),
                    "action_id": self.mostly(action["id"], None, 999),
                    "run_date_tag": action["run_date_tag"],
                    "channel": self.mostly(self.choice(channels), "all"),
                    "event_type": self.choice(event_types),
                    "event_ts": (action["executed_at"] or CAMPAIGN_START)
                    + delay
                    + self.choice(TIMES_OF_DAY[:4]),
                    "provider_message_id": self.mostly(f"m{self.randrange(4)}"),
                    "coupon_redeemed": self.mostly(False, True, None),
                    "order_id": self.mostly(f"o{self.randrange(421)}"),
                    "order_value": self.choice(
                        [None, Decimal("0.10"), Decimal("99999999.99")]
                    ),
                }
            )
        return {"retention_actions": actions, "retention_events": events}

    def experiment_arms(self) -> list[dict]:
        rows = []
        for experiment in range(24):
            for arm in self.sample(
                ["control", "variant_1", "variant_2", "Control", "é"], 4
            ):
                n_users = self.choice([1, 7, 30, 250, 250, 400])
                n_converted = self.choice(
                    [
                        0,
                        3,
                        n_users,
                        n_users // 10,
                        n_users // 10,
                        n_users // 5,
                        n_users - 2,
                    ]
                )
                n_opted_out = self.choice([0, 0, n_users // 50, n_users // 50 + 1])
                rows += [
                    {
                        "experiment_id": f"e{experiment}",
                        "arm": arm,
                        "converted": 1 if user < n_converted else self.mostly(0),
                        "opt_out": 1 if user < n_opted_out else self.mostly(0),
                    }
                    for user in range(n_users)
                ]
                rows[-1].update(self.mostly({}, {"converted": 2}, {"opt_out": -1}))
        return rows

    def evidence_entries(self) -> list[dict]:
        elements = ("copy", "channel", "timing", "incentive")
        rows = []
        for i in range(120):
            row = {
                "entry_id": f"x{self.randrange(30)}",
                "ref_id": "",
                "intervention_id": self.choice(
                    ["INT-01", "INT-02", "INT-03", "INT-04", "int-01"]
                ),
                "source_name": "Made-up Papers",
                "source_level": self.mostly(self.choice("ABCD"), "a", "E"),
                "peer_review_status": self.choice(
                    ["published", "preprint", "None", "other", "none"]
                ),
                "study_design": self.choice(
                    ["rct", "rct", "RCT", "observational", "quasi_experimental"]
                ),
                "effect_size": self.mostly(0.1, NAN, float("-inf")),
                "actionable_elements": {
                    name: self.choice(['say "hi"\n😀', " ", "", None])
                    for name in elements
                },
                "applicability": self.choice(["high", "medium", "low", "High"]),
                "quote_or_anchor": "two\r\nlines \0",
            }
            rows.append(
                {
                    "entry_no": -i,
                    **row,
                    **self.mostly({}, {self.choice(list(row)): None}),
                }
            )
        return rows

    def callback(self) -> dict:
        return {
            self.choice(
                ["external_user_id", "customer_unique_id", "external_id"]
            ): self.choice(["p01", " p02", 7]),
            "external_id": "p03",
            self.choice(["event", "event", "event_type"]): self.choice(
                ["opened", "Purchase ", "delivered"]
            ),
            self.choice(["event_time", "occurred_at", "timestamp"]): self.mostly(
                self.choice(["2026-03-01", "2026-03-08", "2026-04-20"])
                + self.choice(
                    ["T00:00:00Z", " 02:30:00", "T05:30:00.75+05:30", "T23:30:00-03:00"]
                ),
                *[
                    "2026-02-30T10:00:00Z",
                    "2026-03-01",
                    "2026-03-01T24:00:00",
                    "2026-03-01T10:00:00+0100",
                ],
                *[
                    "2026-03-01T10:00:60Z",
                    "2026-03-01T10:00:00Z\n",
                    1772323200,
                    " ",
                    None,
                ],
            ),
            self.choice(["notification_id", "id", "provider_message_id"]): self.choice(
                ["m0", "m1 ", 5, "", None]
            ),
            "run_date_tag": self.choice(["20260301", " ", None]),
        }

    def body(self, endpoint: str) -> dict:
        cycle_date = self.mostly(
            f"2026-05-{self.randint(27, 30)}",
            "2026-02-30",
            "2026-5-27",
            "2026-05-27 00:00",
        )
        decision = self.choice(
            [
                "dispatch_confirm",
                "DISPATCH_CONFIRM",
                "skip",
                " escalation",
                "investigate",
            ]
        )
        record_id = f"d{self.randrange(40)}"
        proposal_id = f"x{self.randrange(32)} "
        if endpoint == "push_events":
            events = [self.callback() for _ in range(self.randint(1, 3))]
            edge_cases = [
                [],
                None,
                "soon",
                events[0],
                [*events, None],
                [*events, 3],
                [events],
                json.dumps(events),
            ]
            edge_cases.append([json.dumps(events[0])])
            batch_payload = {
                "events": events if self.random() < 0.7 else self.choice(edge_cases)
            }
            return self.choice(
                [
                    batch_payload,
                    batch_payload,
                    self.callback(),
                    {**self.callback(), **batch_payload},
                ]
            )
        fields = {
            "coupon": {
                self.choice(["customer_unique_id", "customer_id"]): self.person(),
                self.choice(["risk_tier", "risk_level"]): self.choice(
                    TIERS + BAD_TIERS
                ),
                "discount_pct": self.choice(
                    [0, 100, 100.001, 7.126, " 10 ", "1e1", -1, "NaN", "5d", True]
                ),
            },
            "agent_decision": {
                "record_id": record_id,
                "cycle_date": cycle_date,
                "decision_type": self.choice(["skip", "Skip", "all"]),
                "agent_decision": decision,
                "rationale": self.choice(["\t", 'é "quoted"\n']),
                "input_snapshot": {"queue_depth": 3},
            },
            "human_decision": {
                "record_id": self.choice([record_id, None]),
                "cycle_date": cycle_date,
                "human_decision": decision,
            },
            "proposal_decision": {
                "proposal_id": proposal_id,
                "decision_status": self.choice(
                    ["approved"] * 4 + ["APPROVED ", "rejected", "postponed", "maybe"]
                ),
                "decision_reason": self.choice(["sound", "weak"]),
                "decided_by": "someone",
            },
            "test_launch": {
                "proposal_id": proposal_id,
                "experiment_id": f"e{self.randrange(26)}",
                "launched_by": self.choice(["someone", "another"]),
            },
        }[endpoint]
        return {
            **fields,
            **self.mostly(
                {}, {self.choice(list(fields)): self.choice([None, "", "  "])}
            ),
        }

    def service_requests(self) -> list[dict]:
        endpoints = [
            "push_events",
            "coupon",
            "agent_decision",
            "human_decision",
            "proposal_decision",
        ]
        rows = []
        for i in range(900):
            endpoint = self.choice([*endpoints, "push_events", "test_launch"])
            payload = json.dumps(self.body(endpoint), ensure_ascii=self.random() < 0.5)
            malformed = [
                None,
                "",
                "null",
                payload[:-1],
                f"[{payload}]",
                payload + " x",
                f"{payload},{payload}",
            ]
            rows.append(
                {
                    "request_id": i * 13 % 901,
                    "received_at": self.moment(datetime(2026, 5, 28), 2),
                    "endpoint": self.mostly(endpoint, endpoint, endpoint.upper()),
                    "body": self.mostly(
                        payload, payload.replace('"', "'"), f"\n {payload} ", *malformed
                    ),
                }
            )
        return rows


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        **generator.order_tables(),
        **generator.campaign_tables(),
        "score_feed": generator.score_feed(),
        "experiment_arms": generator.experiment_arms(),
        "evidence_entries": generator.evidence_entries(),
        "service_requests": generator.service_requests(),
    }
