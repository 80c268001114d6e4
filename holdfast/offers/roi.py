"""Estimate the campaign's return on investment (ROI) before launch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, try_divide

from holdfast.columns import TIER
from holdfast.functions.tiers import by_tier
from holdfast.functions.values import to_indicator, lookup
from holdfast.offers.payload import PAYLOAD_INPUTS, feed_payload
from holdfast.offers.rules import DISCOUNT_COLUMN
from holdfast.operators.frames import explode_records
from holdfast.scores.feed import latest_predictions
from holdfast.sources.tables import Tables

# Planning assumptions: the share of contacted HIGH, MEDIUM and LOW customers who are retained,
# the margin per retained customer, the cost per message, and the fraction of a margin or a
# discount that is spent on incentives.
RESPONSE_RATES = {
    "conservative": (0.04, 0.025, 0.008),
    "base": (0.07, 0.045, 0.015),
    "upside": (0.10, 0.06, 0.02),
}
SEGMENT_MARGINS = {"ENTRY": 45.0, "CORE": 60.0, "GROWTH": 70.0, "VIP": 110.0}
MESSAGE_COST = 0.08
INCENTIVE_SHARE = 0.35


def segment_margin() -> Column:
    """Return the margin for the row's `ltv_segment`, defaulting to the CORE margin."""
    return lookup("ltv_segment", SEGMENT_MARGINS, SEGMENT_MARGINS["CORE"])


def expected_returns(payload: DataFrame) -> DataFrame:
    """Estimate retained customers, margin, cost and ROI per scenario, for each tier and for `ALL`."""
    send_indicator = to_indicator(col("send_action_flag"))
    margin = segment_margin()
    cost = MESSAGE_COST + INCENTIVE_SHARE * margin * col(DISCOUNT_COLUMN) / 100
    tier_totals = payload.groupBy(TIER).agg(
        F.sum(send_indicator).alias("send_rows"),
        count_if("control_group_flag").alias("control_rows"),
        F.sum(send_indicator * margin).alias("margin"),
        F.sum(send_indicator * cost).alias("cost"),
    )
    scenarios = explode_records(
        {"scenario": name, "rate": by_tier(*rates)}
        for name, rates in RESPONSE_RATES.items()
    )
    incremental_margin = F.sum(col("rate") * col("margin"))
    campaign_cost = F.sum("cost")
    return (
        tier_totals.select("*", scenarios)
        .withColumn(TIER, explode(array(TIER, lit("ALL"))))
        .groupBy("scenario", TIER)
        .agg(
            F.sum("send_rows").alias("send_rows"),
            F.sum("control_rows").alias("control_rows"),
            F.sum(col("rate") * col("send_rows")).alias("expected_saved_customers"),
            incremental_margin.alias("incremental_margin"),
            campaign_cost.alias("campaign_cost"),
            (incremental_margin - campaign_cost).alias("net_value"),
            try_divide(incremental_margin - campaign_cost, campaign_cost).alias(
                "roi_ratio"
            ),
        )
    )


def roi_scenarios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the ROI of the latest snapshot's payload under three response scenarios."""
    predictions_df = latest_predictions(
        Tables(spark, input_dir)["score_feed"], *PAYLOAD_INPUTS
    )
    return expected_returns(feed_payload(predictions_df))
