"""The campaign funnel for sent messages, from delivery to conversion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from holdfast.campaign.actions import (
    AttributionWindows,
    full_action_log,
    get_sent_actions,
    with_evaluation_window,
)
from holdfast.campaign.events import CONVERSION_TYPES, full_event_log, has_type
from holdfast.campaign.kpis import (
    holdout_lift,
    compute_campaign_rates,
    with_first_conversion,
)
from holdfast.columns import TIER
from holdfast.runs import DEFAULT_AS_OF
from holdfast.session import meanwhile
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

_RATES = {
    "delivery_rate": "delivered",
    "open_rate": "opened",
    "click_rate": "clicked",
    "conversion_rate": "conversions",
}


def compute_funnel(sends: DataFrame, events: DataFrame) -> DataFrame:
    """Count the sends with at least one event at each funnel stage, by tier and channel.

    Events are joined to sends on `action_id`. Stages are counted independently because
    providers lose callbacks. Only conversions must fall within the attribution window.
    """
    stages = {
        **{stage: has_type(stage) for stage in ("delivered", "opened", "clicked")},
        "coupon_redemptions": col("coupon_redeemed"),
    }
    action_events = events.filter(isnotnull("action_id"))
    stage_flags = action_events.groupBy("action_id").agg(
        *[bool_or(cond).alias(name) for name, cond in stages.items()]
    )
    attributed_sends = with_first_conversion(
        sends.select("action_id", TIER, "channel", "executed_at", "window_end"),
        action_events.filter(has_type(*CONVERSION_TYPES)),
        key="action_id",
    )
    return (
        attributed_sends.join(stage_flags, "action_id", "left")
        .groupBy(TIER, "channel")
        .agg(
            count("*").alias("dispatched"),
            *[count_if(stage).alias(stage) for stage in stages],
            count("first_conversion_ts").alias("conversions"),
        )
        .withColumns(
            {rate: col(stage) / col("dispatched") for rate, stage in _RATES.items()}
        )
    )


def campaign_funnel_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Publish the message funnel and the holdout lift per tier, and return the funnel."""
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)

    def publish_lift() -> None:
        lift = holdout_lift(compute_campaign_rates(tables, store, as_of, windows))
        store.table("dashboard_holdout_lift", as_of.date()).publish(lift)

    sends = with_evaluation_window(
        get_sent_actions(full_action_log(tables, store)), windows
    )
    with meanwhile(spark, publish_lift):
        funnel = compute_funnel(sends, full_event_log(tables, store))
        return store.table("dashboard_funnel", as_of.date()).publish(funnel)
