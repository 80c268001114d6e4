from __future__ import annotations

import hashlib

import pytest
from holdfast.offers.rules import risk_tier_rules
from holdfast.scores.feed import predictions
from tests.rows import make_feed, make_prediction
from tests.support import collect_by_key


def test_boundary_scores_get_higher_tier_and_high_value_customers_get_vip_discount(
    spark, input_of
):
    customers = {
        "a": (0.1, 50),
        "b": (0.2, 900),
        "c": (0.5, 300),
        "d": (0.5, 20),
        "e": (0.8, 1000),
        "f": (0.9, 100),
    }
    rows = [
        make_prediction(customer, score, total_payment_value=spend)
        for customer, (score, spend) in customers.items()
    ]
    tiered_df = risk_tier_rules(spark, input_of(score_feed=make_feed(rows)))
    discounts = collect_by_key(
        tiered_df, "customer_unique_id", "recommended_discount_pct"
    )
    assert discounts == {"a": 0, "b": 0, "c": 12, "d": 12, "e": 30, "f": 25}
