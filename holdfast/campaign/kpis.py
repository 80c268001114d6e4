"""Campaign KPIs: per-action conversion attribution, conversion rates and holdout lift.

Rates include only actions whose attribution window has closed. An action with an open window
could still convert, so including it would understate the rates of the most recent cycles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    try_divide,
    when,
)

from holdfast.campaign.actions import (
    ACTION_LOG,
    AttributionWindows,
    full_action_log,
    quarantine_invalid_actions,
    get_valid_actions,
    with_evaluation_window,
)
from holdfast.campaign.events import EVENT_LOG, extract_conversion_times, full_event_log
from holdfast.columns import CUSTOMER, TIER
from holdfast.functions.tiers import tier_order
from holdfast.functions.time import timestamp_literal
from holdfast.functions.values import or_zero
from holdfast.operators.frames import collect_as_array, merge_single_rows
from holdfast.operators.joins import as_of_join
from holdfast.runs import DEFAULT_AS_OF
from holdfast.session import materialize, meanwhile
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, read_table_or_path

WINDOWED_COLUMNS = [
    "action_id",
    CUSTOMER,
    TIER,
    "holdout",
    "window_days",
    "window_end",
    "executed_at",
]


def with_first_conversion(
    actions: DataFrame, conversions: DataFrame, key: str = CUSTOMER
) -> DataFrame:
    """Add `first_conversion_ts`: the earliest conversion matching on `key` within the attribution window."""
    joined = as_of_join(
        actions,
        conversions,
        [key],
        at="executed_at",
        fact_time="event_ts",
        value="event_ts",
        name="first_conversion_ts",
        forward=True,
    )
    conversion_ts = col("first_conversion_ts")
    return joined.withColumn(
        "first_conversion_ts", when(conversion_ts <= col("window_end"), conversion_ts)
    )


def evaluate_actions(
    action_log: DataFrame,
    events: DataFrame,
    as_of: datetime,
    windows: AttributionWindows,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per valid action with `closed_evaluation`, `converted` and the `keep` columns.

    Events are matched only by customer and time, so one conversion may be attributed to several actions.
    """
    actions = with_evaluation_window(get_valid_actions(action_log), windows)
    evaluated = with_first_conversion(
        actions.select(*WINDOWED_COLUMNS, *keep), extract_conversion_times(events)
    )
    return evaluated.withColumns(
        {
            "closed_evaluation": col("window_end") <= timestamp_literal(as_of),
            "converted": isnotnull("first_conversion_ts"),
        }
    ).drop("executed_at", "first_conversion_ts")


def conversion_rates(evaluations: DataFrame) -> DataFrame:
    """Compute action counts and the conversion rate of closed evaluations by tier, window and holdout flag."""
    closed_count = count_if("closed_evaluation")
    conversion_count = count_if(col("closed_evaluation") & col("converted"))
    return evaluations.groupBy(TIER, "window_days", "holdout").agg(
        count("*").alias("actions_n"),
        closed_count.alias("closed_evaluations"),
        conversion_count.alias("conversions"),
        try_divide(conversion_count, closed_count).alias("conversion_rate"),
    )


def load_campaign_logs(
    tables: Tables,
    store: Store,
    actions_source: str | None = None,
    events_source: str | None = None,
) -> list[DataFrame]:
    """Load the action and event logs, each from its source if given, else from the input and output directories."""
    logs = [
        (ACTION_LOG, actions_source, full_action_log),
        (EVENT_LOG, events_source, full_event_log),
    ]
    return [
        (
            read_full_log(tables, store)
            if source is None and store.log(name).exists()
            else read_table_or_path(tables.spark, source or tables.path(name))
        )
        for name, source, read_full_log in logs
    ]


def compute_campaign_rates(
    tables: Tables,
    store: Store,
    as_of: datetime,
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Compute `conversion_rates` over the logs returned by `load_campaign_logs`."""
    return conversion_rates(
        evaluate_actions(*load_campaign_logs(tables, store), as_of, windows)
    )


def holdout_lift(rates: DataFrame) -> DataFrame:
    """Compute treated minus holdout rate per tier, using each group's shortest window with closed evaluations."""
    groups = {"treated": ~col("holdout"), "holdout": col("holdout")}
    metrics = struct("window_days", "closed_evaluations", "conversion_rate")
    tier_metrics = (
        rates.filter(col("closed_evaluations") > 0)
        .groupBy(TIER)
        .agg(
            *[
                F.min(when(in_group, metrics)).alias(group)
                for group, in_group in groups.items()
            ]
        )
        .dropna()
    )
    return tier_metrics.select(
        TIER,
        *[col(f"{group}.window_days").alias(f"{group}_days") for group in groups],
        *[col(f"{group}.closed_evaluations").alias(f"{group}_n") for group in groups],
        *[
            col(f"{group}.conversion_rate").alias(f"{group}_conversion_rate")
            for group in groups
        ],
        (col("treated.conversion_rate") - col("holdout.conversion_rate")).alias(
            "holdout_lift"
        ),
    )


def compute_kpi_totals(rates: DataFrame) -> DataFrame:
    """Return one row with action and closed evaluation counts, overall and per group, and total conversions."""

    def sum_or_zero(column: Column | str, alias: str) -> Column:
        return or_zero(F.sum(column)).alias(alias)

    return rates.agg(
        sum_or_zero("actions_n", "actions"),
        sum_or_zero("closed_evaluations", "closed_evaluations"),
        sum_or_zero(when(~col("holdout"), col("actions_n")), "treated_actions"),
        sum_or_zero(when(col("holdout"), col("actions_n")), "holdout_actions"),
        sum_or_zero(
            when(~col("holdout"), col("closed_evaluations")),
            "treated_closed_evaluations",
        ),
        sum_or_zero(
            when(col("holdout"), col("closed_evaluations")),
            "holdout_closed_evaluations",
        ),
        sum_or_zero("conversions", "conversions"),
    )


def build_rate_sections(rates: DataFrame) -> list[DataFrame]:
    """Build the conversion rate and holdout lift report sections, sorted by tier."""
    sections = {"conversion_rates": rates, "holdout_lift": holdout_lift(rates)}
    return [collect_as_array(df, name, [tier_order()]) for name, df in sections.items()]


def report_kpis(
    action_log: DataFrame,
    events: DataFrame,
    store: Store,
    as_of: datetime,
    windows: AttributionWindows,
) -> DataFrame:
    """Publish totals, rates and lift as one JSON report under the as-of date; return the rates."""
    with meanwhile(store.spark, lambda: quarantine_invalid_actions(action_log, store)):
        rates = materialize(
            conversion_rates(evaluate_actions(action_log, events, as_of, windows))
        )
    report = merge_single_rows(compute_kpi_totals(rates), *build_rate_sections(rates))
    store.table("campaign_kpis", as_of.date(), "json").publish(
        report.withColumn("as_of", timestamp_literal(as_of))
    )
    return rates


def action_evaluations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Flag whether each action's attribution window has closed and whether the customer converted within it."""
    store = Store(spark, output_dir)
    action_log, events = load_campaign_logs(Tables(spark, input_dir), store)
    with meanwhile(spark, lambda: quarantine_invalid_actions(action_log, store)):
        return evaluate_actions(action_log, events, as_of, windows)


def campaign_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
    actions_source: str | None = None,
    events_source: str | None = None,
) -> DataFrame:
    """Report the conversion rates of closed evaluations by tier, window and holdout flag.

    Either source may name a catalog table or a Parquet path that overrides the corresponding log.
    """
    store = Store(spark, output_dir)
    action_log, events = load_campaign_logs(
        Tables(spark, input_dir), store, actions_source, events_source
    )
    return report_kpis(action_log, events, store, as_of, windows)


def tier_holdout_lift(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the conversion lift of treated customers over the holdout group for each tier."""
    return holdout_lift(
        compute_campaign_rates(
            Tables(spark, input_dir), Store(spark, output_dir), as_of, windows
        )
    )
