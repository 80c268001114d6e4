"""Standardize the retention action log to a common schema for downstream jobs."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    upper,
)

from holdfast.columns import CUSTOMER, TIER
from holdfast.errors import ConfigurationError
from holdfast.functions.tiers import MEDIUM, TIERS, by_tier
from holdfast.functions.time import as_utc, plus_days
from holdfast.functions.values import first_match, or_false
from holdfast.operators.frames import scalar_aggregate, with_missing_columns
from holdfast.sources.store import Store
from holdfast.sources.tables import SCHEMAS, Tables, require_columns

ACTION_LOG = "retention_actions"

# Alternative column names used by exports of the log.
_ALIASES = {
    "action_id": ("id",),
    TIER: ("tier",),
    "executed_at": ("action_ts",),
    "holdout_window_days": ("attr_window_days",),
}
_REQUIRED = ("action_id", CUSTOMER, TIER, "executed_at")
_OPTIONAL = """
    channel string, coupon_code string, execution_status string, churn_probability double,
    run_date_tag string, holdout boolean, campaign_cycle date, holdout_window_days int"""


@dataclass(frozen=True)
class AttributionWindows:
    """Number of days after an action during which a purchase is attributed to it, per tier."""

    high_days: int = 14
    medium_days: int = 21
    low_days: int = 30

    def __post_init__(self):
        if min(astuple(self)) < 0:
            raise ConfigurationError(f"attribution windows cannot be negative: {self}")

    def days(self) -> Column:
        return by_tier(*astuple(self))


def full_action_log(tables: Tables, store: Store) -> DataFrame:
    """Union the input action log with the actions that dispatch runs appended to the output."""
    return tables[ACTION_LOG].unionByName(
        store.log(ACTION_LOG).read(SCHEMAS[ACTION_LOG])
    )


def normalized_tier() -> Column:
    """Return the tier in upper case, defaulting to MEDIUM if it is null."""
    return coalesce(upper(TIER), lit(MEDIUM))


def was_sent() -> Column:
    return col("execution_status") == "sent"


def standardize_actions(action_log: DataFrame) -> DataFrame:
    """Apply canonical column names and defaults, and flag invalid actions with a `reason`."""
    for name, aliases in _ALIASES.items():
        for alias in aliases:
            if name not in action_log.columns:
                action_log = action_log.withColumnRenamed(alias, name)
    require_columns(action_log, _REQUIRED, "the action log")
    actions = with_missing_columns(action_log, _OPTIONAL).withColumns(
        {
            TIER: normalized_tier(),
            "executed_at": as_utc(
                "executed_at", action_log.schema["executed_at"].dataType
            ),
            "holdout": or_false("holdout"),
        }
    )
    reason = first_match(
        (~col(TIER).isin(*TIERS), "unknown_tier"),
        (isnull("executed_at"), "missing_executed_at"),
    )
    return actions.withColumn("reason", reason)


def get_valid_actions(action_log: DataFrame) -> DataFrame:
    """Return the standardized actions that have an execution timestamp and a known tier."""
    return standardize_actions(action_log).filter(isnull("reason")).drop("reason")


def quarantine_invalid_actions(action_log: DataFrame, store: Store) -> None:
    """Quarantine the actions that `get_valid_actions` excludes, and report how many are new."""
    invalid_actions = standardize_actions(action_log).filter(isnotnull("reason"))
    quarantined = store.set_aside(
        "actions", invalid_actions.select(*_REQUIRED, "reason"), ["action_id"]
    )
    store.report_counts("action_screening", newly_set_aside=quarantined.count())


def get_sent_actions(action_log: DataFrame) -> DataFrame:
    """Return the valid actions that were sent to a customer, excluding holdouts."""
    return get_valid_actions(action_log).filter(was_sent() & ~col("holdout"))


def with_attribution_window(actions: DataFrame, days: Column) -> DataFrame:
    """Add `window_days` and `window_end`. Both window bounds are inclusive."""
    return actions.withColumn("window_days", days).withColumn(
        "window_end", plus_days("executed_at", "window_days")
    )


def with_evaluation_window(
    actions: DataFrame, windows: AttributionWindows
) -> DataFrame:
    """Apply `with_attribution_window` using `holdout_window_days`, falling back to the tier's window."""
    return with_attribution_window(
        actions, coalesce("holdout_window_days", windows.days())
    )


def summarize_by_cycle_and_tier(action_log: DataFrame) -> DataFrame:
    """Count actions, customers, sends and holdouts per cycle and tier, including invalid actions."""
    summary = (
        action_log.filter(isnotnull("campaign_cycle"))
        .groupBy("campaign_cycle", normalized_tier().alias(TIER))
        .agg(
            count("*").alias("actions_n"),
            count_distinct(CUSTOMER).alias("customers_n"),
            count_if(was_sent()).alias("dispatched"),
            count_if("holdout").alias("holdouts"),
        )
    )
    is_latest = col("campaign_cycle") == scalar_aggregate(
        action_log, F.max("campaign_cycle")
    )
    return summary.withColumn("is_latest", is_latest)


def cycle_tier_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count actions, sends and holdouts per campaign cycle and tier, including unknown tiers."""
    return summarize_by_cycle_and_tier(
        full_action_log(Tables(spark, input_dir), Store(spark, output_dir))
    )
