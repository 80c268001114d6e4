"""Aggregate tables for the monitoring dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from holdfast.columns import CUSTOMER, SCORE, TARGET, TIER
from holdfast.functions.tiers import score_to_tier, tier_order
from holdfast.offers.drivers import DRIVER_GROUP, OFFER
from holdfast.offers.payload import PAYLOAD_INPUTS, UNEXPLAINED, feed_payload
from holdfast.offers.rules import DISCOUNT_COLUMN, VALUE_COLUMN, VIP_COLUMN
from holdfast.operators.frames import explode_records, insert_after
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.scores.feed import VERSION, known_outcome, predictions
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# The fixed score thresholds that the dispatch workflow uses for HIGH and MEDIUM.
OPERATIONAL_CUTOFFS = (0.75, 0.45)

_NO_DETAIL = "all"


def dashboard_tables(payload: DataFrame) -> DataFrame:
    """Compute the risk, fixed-threshold tier, driver and action mix in one pass, labeled by `section`.

    A tier's share is relative to its section; a detail's share is relative to its tier within the section.
    """
    breakdowns = {
        "risk_mix": (col(TIER), _NO_DETAIL),
        "operational_mix": (score_to_tier(*OPERATIONAL_CUTOFFS), _NO_DETAIL),
        "driver_mix": (col(TIER), col(DRIVER_GROUP)),
        "action_mix": (col(TIER), col(OFFER)),
    }
    group_keys = explode_records(
        {"section": name, TIER: tier, "detail": detail}
        for name, (tier, detail) in breakdowns.items()
    )
    uses_push = col("primary_channels").contains("push").alias("by_push")
    aggregated = (
        payload.select(
            CUSTOMER,
            SCORE,
            TARGET,
            DISCOUNT_COLUMN,
            VIP_COLUMN,
            "send_action_flag",
            uses_push,
            group_keys,
        )
        .filter(col("detail") != UNEXPLAINED)
        .groupBy("section", TIER, "detail")
        .agg(
            count("*").alias("rows_n"),
            count_distinct(CUSTOMER).alias("customers_n"),
            avg(SCORE).alias("avg_probability"),
            avg(known_outcome()).alias("observed_churn"),
            avg(DISCOUNT_COLUMN).alias("avg_discount_pct"),
            count_if("send_action_flag").alias("send_rows"),
            count_if(~col("send_action_flag")).alias("control_rows"),
            count_if(VIP_COLUMN).alias("vip_rows"),
            count_if("by_push").alias("push_rows"),
        )
    )
    parent_window = Window.partitionBy(
        "section", when(col("detail") != _NO_DETAIL, col(TIER))
    )
    share = col("rows_n") / F.sum("rows_n").over(parent_window)
    dashboard = insert_after(aggregated, "customers_n", share.alias("share"))
    return dashboard.repartition(1).sortWithinPartitions(
        "section", tier_order(), "detail"
    )


def monitoring_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build and publish the dashboard's risk, fixed-threshold tier, driver and action mix."""
    payload = feed_payload(
        predictions(Tables(spark, input_dir)["score_feed"], *PAYLOAD_INPUTS)
    )
    table = Store(spark, output_dir).table("monitoring_dashboard", run_date)
    return table.publish(dashboard_tables(payload))


def campaign_readiness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize customer count, churn and payment value by model version and tier.

    Tiers are actionable if observed churn decreases from HIGH to LOW.
    """
    predictions_df = predictions(
        Tables(spark, input_dir)["score_feed"], VERSION, TARGET, VALUE_COLUMN
    )
    return (
        predictions_df.groupBy(VERSION, TIER)
        .agg(
            count_distinct(CUSTOMER).alias("customers_n"),
            count("*").alias("rows_n"),
            avg(SCORE).alias("avg_churn_probability"),
            avg(known_outcome()).alias("observed_churn_rate"),
            avg(VALUE_COLUMN).alias("avg_total_payment_value"),
        )
        .orderBy(VERSION, tier_order())
    )
