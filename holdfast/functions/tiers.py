"""Constants and column expressions for the three risk tiers."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col

from holdfast.columns import SCORE, TIER
from holdfast.functions.values import first_match, lookup

HIGH, MEDIUM, LOW = TIERS = ("HIGH", "MEDIUM", "LOW")


def by_tier(high: Any, medium: Any, low: Any) -> Column:
    """Return the value that corresponds to the row's `risk_tier`."""
    return lookup(TIER, {HIGH: high, MEDIUM: medium, LOW: low})


def tier_order() -> Column:
    """Return a sort key that orders HIGH, MEDIUM, LOW, then any other tier."""
    return lookup(
        TIER, {tier: index for index, tier in enumerate(TIERS)}, default=len(TIERS)
    )


def score_to_tier(
    high_threshold: Column | float, medium_threshold: Column | float
) -> Column:
    """Map the row's score to a risk tier. Thresholds are inclusive lower bounds."""
    score = col(SCORE)
    return first_match(
        (score >= high_threshold, HIGH),
        (score >= medium_threshold, MEDIUM),
        default=LOW,
    )
