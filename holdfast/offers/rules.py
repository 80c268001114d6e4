"""Retention rules for each risk tier: discount, shipping, priority and VIP treatment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdfast.columns import CUSTOMER_SNAPSHOT, SCORE, SNAPSHOT, TIER
from holdfast.functions.tiers import HIGH, LOW, MEDIUM, score_to_tier
from holdfast.functions.values import lookup, or_false, or_zero
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.percentiles import percentile_columns
from holdfast.scores.feed import deduplicate_feed, is_probability
from holdfast.session import materialize
from holdfast.sources.tables import Tables

VALUE_COLUMN = "total_payment_value"
VIP_COLUMN = "vip_human_touch_flag"
DISCOUNT_COLUMN = "recommended_discount_pct"
RULE_COLUMNS = [VIP_COLUMN, DISCOUNT_COLUMN, "free_shipping_flag", "priority_level"]

# Within a batch, HIGH starts at the 80th score percentile and MEDIUM at the 50th.
TIER_CUTOFFS = {"medium_min_score": (SCORE, 50), "high_min_score": (SCORE, 80)}
VIP_CUTOFF = {"vip_min_value": (VALUE_COLUMN, 75)}


@dataclass(frozen=True)
class TierRule:
    base_discount_pct: int
    vip_discount_pct: int
    free_shipping: bool
    priority_level: str


# The offer terms for each tier.
RETENTION_RULES = {
    HIGH: TierRule(25, 30, True, "immediate"),
    MEDIUM: TierRule(12, 12, True, "scheduled"),
    LOW: TierRule(0, 0, False, "light_touch"),
}


def with_offer_terms(
    tiered: DataFrame,
    is_high_value: Column,
    rules: Mapping[str, TierRule] = RETENTION_RULES,
) -> DataFrame:
    """Add the `RULE_COLUMNS`. High-value customers in the HIGH tier get VIP treatment."""

    def lookup_term(field_name: str) -> Column:
        return lookup(
            TIER, {tier: getattr(rule, field_name) for tier, rule in rules.items()}
        )

    is_vip = (col(TIER) == HIGH) & or_false(is_high_value)
    return tiered.withColumns(
        {
            VIP_COLUMN: is_vip,
            DISCOUNT_COLUMN: when(is_vip, lookup_term("vip_discount_pct")).otherwise(
                lookup_term("base_discount_pct")
            ),
            "free_shipping_flag": lookup_term("free_shipping"),
            "priority_level": lookup_term("priority_level"),
        }
    )


def assign_tiers_by_batch(scored: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Add `risk_tier` and the `RULE_COLUMNS`, using thresholds computed within each batch."""
    cutoffs = percentile_columns(scored, batch_keys, {**TIER_CUTOFFS, **VIP_CUTOFF})
    tiered = scored.join(broadcast_if_small(cutoffs), list(batch_keys)).withColumn(
        TIER, score_to_tier(col("high_min_score"), col("medium_min_score"))
    )
    return with_offer_terms(tiered, or_zero(VALUE_COLUMN) >= col("vip_min_value"))


def risk_tier_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign percentile-based risk tiers and their offer terms within each snapshot."""
    feed = Tables(spark, input_dir)["score_feed"]
    scored = materialize(
        deduplicate_feed(feed.filter(is_probability()), SCORE, VALUE_COLUMN)
    )
    return assign_tiers_by_batch(scored, [SNAPSHOT]).select(
        *CUSTOMER_SNAPSHOT, SCORE, TIER, *RULE_COLUMNS
    )
