"""Customer segmentation by response to retention actions, and the incremental value of that response.

Most marketplace churn is structural: customers who only intended to buy once. These jobs
assess whether the model should be refocused on the remaining, retainable customers.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from holdfast.campaign.actions import AttributionWindows
from holdfast.campaign.kpis import load_campaign_logs, evaluate_actions
from holdfast.columns import CUSTOMER, SCORE, TIER
from holdfast.functions.tiers import LOW, TIERS
from holdfast.functions.values import or_zero
from holdfast.offers.drivers import LTV_SEGMENTS
from holdfast.offers.roi import INCENTIVE_SHARE, segment_margin
from holdfast.operators.frames import (
    constants,
    collect_as_array,
    scalar_aggregate,
    merge_single_rows,
)
from holdfast.orders.rfm import rfm_measures, with_bands
from holdfast.runs import DEFAULT_AS_OF
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

RETAINABLE = "retainable"
STRUCTURAL = "structural_single_purchase"
SUPPORT_REDESIGN = "support_population_redesign_candidate"
DEFER_REDESIGN = "defer_v4_keep_v2c"

_GROUP_COUNT_COLUMNS = (
    "treated_n",
    "treated_conversions",
    "holdout_n",
    "holdout_conversions",
)
_MAX_EXAMPLES = 10


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds for classifying a customer as retainable and for recommending a redesign."""

    min_closed_evaluations: int = 20
    min_holdout_lift: float = 0.01
    min_retainable_share: float = 0.20


def _group_rates() -> dict[str, Column]:
    """Build the treated and holdout conversion rates and their lift from `_GROUP_COUNT_COLUMNS`."""
    treated_rate = try_divide("treated_conversions", "treated_n")
    holdout_rate = try_divide("holdout_conversions", "holdout_n")
    return {
        "treated_conversion_rate": treated_rate,
        "holdout_conversion_rate": holdout_rate,
        "holdout_lift": treated_rate - holdout_rate,
    }


def _pooled_group_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _GROUP_COUNT_COLUMNS]


def aggregate_customer_responses(
    tables: Tables, store: Store, as_of: datetime, windows: AttributionWindows
) -> DataFrame:
    """Aggregate closed evaluations per customer into treated and holdout counts and the most frequent tier."""
    evaluations = evaluate_actions(
        *load_campaign_logs(tables, store), as_of, windows, keep=(SCORE,)
    )
    is_holdout = col("holdout")
    converted = col("converted")
    tier_sort_keys = [
        struct((-count_if(col(TIER) == tier)).alias("rarity"), lit(tier).alias("tier"))
        for tier in TIERS
    ]
    return (
        evaluations.filter("closed_evaluation")
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("closed_evaluations"),
            avg(converted.cast("int")).alias("conversion_rate"),
            count_if(~is_holdout).alias("treated_n"),
            count_if(~is_holdout & converted).alias("treated_conversions"),
            count_if(is_holdout).alias("holdout_n"),
            count_if(is_holdout & converted).alias("holdout_conversions"),
            least(*tier_sort_keys)["tier"].alias("dominant_tier"),
            avg(SCORE).alias("avg_score"),
        )
    )


def segment_customers(responses: DataFrame, thresholds: SegmentThresholds) -> DataFrame:
    """Add the rates and `segment` to the output of `aggregate_customer_responses`. Null rates count as 0."""
    responses = materialize(responses)
    overall_rate = or_zero(
        scalar_aggregate(
            responses, try_divide(F.sum("treated_conversions"), F.sum("treated_n"))
        )
    )
    is_responsive = (
        (or_zero("treated_conversion_rate") > overall_rate)
        | (or_zero("holdout_lift") > thresholds.min_holdout_lift)
        | ((col("dominant_tier") != LOW) & (col("conversion_rate") > overall_rate))
    )
    has_min_evaluations = col("closed_evaluations") >= thresholds.min_closed_evaluations
    return responses.withColumns(_group_rates()).withColumn(
        "segment",
        when(has_min_evaluations & is_responsive, RETAINABLE).otherwise(STRUCTURAL),
    )


def _customer_columns() -> list[str]:
    return [
        CUSTOMER,
        "closed_evaluations",
        "conversion_rate",
        *_group_rates(),
        "dominant_tier",
        "segment",
    ]


def retainable_customers(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
    thresholds: SegmentThresholds = SegmentThresholds(),
    output_dir: str | None = None,
) -> DataFrame:
    """Separate customers who respond to retention actions from structural one-time buyers."""
    responses = aggregate_customer_responses(
        Tables(spark, input_dir), Store(spark, output_dir), as_of, windows
    )
    return segment_customers(responses, thresholds).select(_customer_columns())


def compare_segments(customers: DataFrame, thresholds: SegmentThresholds) -> DataFrame:
    """Compute each segment's size, tier distribution and pooled lift, and add the redesign `decision`."""
    tier_conditions = {
        f"{tier.lower()}_customers": col("dominant_tier") == tier for tier in TIERS
    }
    segments = materialize(
        customers.groupBy("segment")
        .agg(
            count("*").alias("customers"),
            *[
                count_if(is_tier).alias(name)
                for name, is_tier in tier_conditions.items()
            ],
            avg("closed_evaluations").alias("avg_closed_evaluations"),
            avg("conversion_rate").alias("avg_conversion_rate"),
            avg("avg_score").alias("avg_score"),
            *_pooled_group_counts(),
        )
        .withColumns(_group_rates())
    )

    def get_segment_metric(segment: str, column: str) -> Column:
        return or_zero(F.max(when(col("segment") == segment, col(column))))

    retainable_share = try_divide(
        get_segment_metric(RETAINABLE, "customers"), F.sum("customers")
    )
    baseline_lift = greatest(get_segment_metric(STRUCTURAL, "holdout_lift"), lit(0.0))
    supports_redesign = (retainable_share >= thresholds.min_retainable_share) & (
        get_segment_metric(RETAINABLE, "holdout_lift") > baseline_lift
    )
    decision = scalar_aggregate(
        segments, when(supports_redesign, SUPPORT_REDESIGN).otherwise(DEFER_REDESIGN)
    )
    return segments.select(
        "segment",
        "customers",
        (col("customers") / scalar_aggregate(segments, F.sum("customers"))).alias(
            "customer_share"
        ),
        *tier_conditions,
        "avg_closed_evaluations",
        "avg_conversion_rate",
        "avg_score",
        *_group_rates(),
        decision.alias("decision"),
    )


def population_benchmark(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
    thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Use segment lift to decide whether the model should be refocused on retainable customers.

    The dated JSON report also includes the thresholds, each segment's mean score and the top ten
    retainable customers by lift.
    """
    store = Store(spark, output_dir)
    responses = aggregate_customer_responses(
        Tables(spark, input_dir), store, as_of, windows
    )
    customers = segment_customers(responses, thresholds)
    segments = compare_segments(customers, thresholds)
    sort_keys = [
        isnull("holdout_lift"),
        -col("holdout_lift"),
        -col("conversion_rate"),
        CUSTOMER,
    ]
    top_customers = (
        customers.filter(col("segment") == RETAINABLE)
        .orderBy(sort_keys)
        .limit(_MAX_EXAMPLES)
    )
    report = merge_single_rows(
        collect_as_array(segments, "segments"),
        collect_as_array(
            top_customers.select(_customer_columns()),
            "top_retainable_customers",
            sort_keys,
        ),
    )
    store.table("population_benchmark", as_of.date(), "json").publish(
        report.withColumn("thresholds", constants(asdict(thresholds)))
    )
    return segments.drop("avg_score")


def incremental_value_by_segment(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
    output_dir: str | None = None,
) -> DataFrame:
    """Convert the measured holdout lift into net value per lifetime-value quartile."""
    tables = Tables(spark, input_dir)
    customer_spend = rfm_measures(tables).select(CUSTOMER, "monetary_value")
    responses, segments = run_concurrently(
        spark,
        lambda: aggregate_customer_responses(
            tables, Store(spark, output_dir), as_of, windows
        ),
        lambda: with_bands(
            customer_spend, {"ltv_segment": ("monetary_value", LTV_SEGMENTS)}
        ),
    )
    net_value = segment_margin() * (1 - INCENTIVE_SHARE)
    return (
        responses.join(segments, CUSTOMER)
        .groupBy("ltv_segment")
        .agg(
            count_if(col("treated_n") > 0).alias("treated_customers"),
            *_pooled_group_counts(),
        )
        .withColumns({**_group_rates(), "net_value_per_conversion": net_value})
        .withColumn(
            "incremental_value",
            col("holdout_lift") * col("treated_customers") * net_value,
        )
        .drop(*_GROUP_COUNT_COLUMNS)
    )
