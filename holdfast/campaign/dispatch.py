"""Daily dispatch: select the customers who receive a coupon and record why others are skipped.

Send decisions are persisted first, together with their coupons. Any missing rows are then appended
from those decisions to the outbox and the action log, so an interrupted or repeated job creates no
duplicate sends or log entries. Skips are not final: a later run on the same day re-evaluates those
customers and counts earlier sends against the caps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    split,
    when,
)

from holdfast.campaign.actions import ACTION_LOG, normalized_tier, was_sent
from holdfast.campaign.configuration import Configuration, ContactPolicy
from holdfast.campaign.consent import OPT_OUTS, load_suppressions, with_allowed_channels
from holdfast.campaign.coupons import CODE, CouponRegistry, decode_coupon_code
from holdfast.campaign.events import EVENT_LOG
from holdfast.campaign.policy import SEND, apply_contact_policy
from holdfast.columns import CUSTOMER, RUN_TAG, SCORE, SNAPSHOT, TIER
from holdfast.functions.tiers import LOW, TIERS, by_tier
from holdfast.functions.time import timestamp_literal
from holdfast.functions.values import lookup
from holdfast.offers.drivers import DRIVER_GROUP, OFFER
from holdfast.offers.payload import (
    RETENTION_PAYLOAD,
    TIER_CHANNELS,
    UNEXPLAINED,
    retention_payload_build,
)
from holdfast.operators.frames import conform_to_schema
from holdfast.runs import DEFAULT_DISPATCH_TIME, DEFAULT_RUN_DATE, RUN_TAG_DATE, run_tag
from holdfast.scores.feed import ROW_ID, contactable_predictions
from holdfast.scores.serving import ServingTable
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store, month_filter
from holdfast.sources.tables import SCHEMAS, Tables

SKIPPED = "skipped"

# Discount for daily sends, and reason codes for the skipped actions log.
DISPATCH_DISCOUNT_PCT = 20
LOW_TIER_DEFERRED = "low_tier_dispatch_deferred_td12"
ALREADY_LOGGED = "already_logged"

_DISPATCH_KEY = [CUSTOMER, RUN_TAG]
_DECISION_SCHEMA = """
    customer_unique_id string, snapshot_date date, risk_tier string, churn_probability double,
    recommended_offer_type string, allowed_channels array<string>, outcome string, queue_rank bigint,
    coupon_code string, channel string, discount_pct int, run_date_tag string, decided_at timestamp_ntz"""


def _tier_channels() -> Column:
    return lookup(
        TIER, {tier: lit(list(channels)) for tier, channels in TIER_CHANNELS.items()}
    )


def log_skipped(decisions: DataFrame, store: Store, run_at: datetime) -> None:
    """Append skipped customers to `skipped_actions`, once per customer, day and reason."""
    entries = decisions.filter(col("outcome") != SEND).select(
        CUSTOMER,
        lit(run_tag(run_at.date())).alias(RUN_TAG),
        col("outcome").alias("reason_code"),
        SCORE,
        TIER,
        timestamp_literal(run_at).alias("evaluated_at"),
    )
    store.log("skipped_actions", dated_by=RUN_TAG_DATE).append_new(
        entries, [*_DISPATCH_KEY, "reason_code"]
    )


def _to_action_log_rows(sends: DataFrame) -> DataFrame:
    actions = sends.withColumns(
        {
            # Unique because coupon codes are unique; negative to avoid collisions with the log's id sequence.
            "id": -decode_coupon_code(CODE) - 1,
            "action_type": by_tier("winback", "nurture", "loyalty"),
            "execution_status": lit("sent"),
            "executed_at": col("decided_at"),
            "holdout": lit(False),
            "campaign_cycle": col("decided_at").cast("date"),
        }
    )
    return conform_to_schema(actions, SCHEMAS[ACTION_LOG])


class _DailySends:
    """Manages the sends for one run tag, from both the input action log and stored dispatch decisions."""

    def __init__(self, tables: Tables, store: Store, run_at: datetime, secret: str):
        self._store = store
        self._run_at = run_at
        self._tag = run_tag(run_at.date())
        self._decisions = store.log("dispatch_decisions", dated_by=RUN_TAG_DATE)
        self._logged = tables[ACTION_LOG].filter(col(RUN_TAG) == self._tag)
        self._registry = CouponRegistry(store, tables[ACTION_LOG], secret)

    def _sends(self) -> DataFrame:
        month_decisions = self._decisions.read(
            _DECISION_SCHEMA, months=month_filter(self._run_at)
        )
        return month_decisions.filter(col(RUN_TAG) == self._tag)

    def decide(
        self,
        queue: DataFrame,
        exclusions: Sequence[tuple[Column, str]],
        tie_break_col: str,
        policy: ContactPolicy | None,
        hold_reason: str | None,
    ) -> DataFrame:
        """Assign an `outcome` to each queued customer with no stored send decision for the run date."""
        logged = self._logged.groupBy(CUSTOMER).agg(lit(True).alias("logged"))
        pending = queue.join(self._sends(), CUSTOMER, "left_anti").join(
            logged, CUSTOMER, "left"
        )
        skip_rules = [
            *exclusions,
            (col(TIER) == LOW, LOW_TIER_DEFERRED),
            (col("logged"), ALREADY_LOGGED),
        ]
        dispatched_count = _count_by_tier(self._sends())
        external_count = _count_by_tier(self._logged.filter(was_sent()))
        decisions = apply_contact_policy(
            pending,
            policy,
            self._run_at,
            tie_break_col,
            skip_rules,
            dispatched_count + external_count,
            hold_reason,
        )
        return materialize(
            decisions.withColumns(
                {
                    "queue_rank": col("queue_rank") + dispatched_count,
                    RUN_TAG: lit(self._tag),
                    "decided_at": timestamp_literal(self._run_at),
                }
            )
        )

    def carry_out(self, decisions: DataFrame) -> DataFrame:
        """Persist sends with their coupons, update the outbox and logs, and return all of the day's decisions."""
        coupon_requests = decisions.filter(col("outcome") == SEND).withColumns(
            {
                "issued_for": concat_ws(":", lit("dispatch"), RUN_TAG, CUSTOMER),
                "channel": array_join("allowed_channels", "_"),
                "discount_pct": lit(DISPATCH_DISCOUNT_PCT),
                "created_at": col("decided_at"),
            }
        )
        self._decisions.append(
            conform_to_schema(self._registry.issue(coupon_requests), _DECISION_SCHEMA)
        )
        sends, store = self._sends(), self._store
        run_concurrently(
            store.spark,
            lambda: store.log("outbox", dated_by=RUN_TAG_DATE).append_new(
                sends.drop("outcome"), _DISPATCH_KEY
            ),
            lambda: store.log(ACTION_LOG, dated_by=RUN_TAG_DATE).append_new(
                _to_action_log_rows(sends), _DISPATCH_KEY
            ),
            lambda: log_skipped(decisions, store, self._run_at),
        )
        return sends.unionByName(
            conform_to_schema(
                decisions.filter(col("outcome") != SEND), _DECISION_SCHEMA
            )
        )


def _count_by_tier(sends: DataFrame) -> Column:
    """Return a column with the number of `sends` in each row's tier."""
    return by_tier(
        *sends.agg(*[count_if(normalized_tier() == tier) for tier in TIERS]).first()
    )


def daily_dispatch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    secret: str = "",
    policy: ContactPolicy | None = None,
) -> DataFrame:
    """Route the latest snapshot's contactable customers with a score explanation, issuing a coupon per send.

    Sends are written to `outbox` and `retention_actions` with a 15:00 UTC timestamp, and skips to
    `skipped_actions`. Caps, the send window and opt-outs apply if a `policy` is given or a configuration
    is stored. Opt-outs also apply whenever the output directory contains opt-outs or events.
    Returns all decisions for the run date.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    configuration = Configuration.read(store)
    policy = policy or (configuration.policy() if configuration.stored else None)
    enforce_opt_outs = (
        policy or store.table(OPT_OUTS).exists() or store.log(EVENT_LOG).exists()
    )
    suppressions = load_suppressions(tables, store) if enforce_opt_outs else None

    predictions = contactable_predictions(tables["score_feed"], "top_feature").filter(
        isnotnull("top_feature")
    )
    queue = with_allowed_channels(predictions, _tier_channels(), suppressions)
    dispatcher = _DailySends(
        tables, store, datetime.combine(run_date, DEFAULT_DISPATCH_TIME.time()), secret
    )
    is_send = col("outcome") == SEND
    return dispatcher.carry_out(
        dispatcher.decide(queue, [], ROW_ID, policy, configuration.hold(run_date))
    ).select(
        CUSTOMER,
        SCORE,
        TIER,
        when(is_send, SEND).otherwise(SKIPPED).alias("route"),
        when(~is_send, col("outcome")).alias("reason_code"),
        "channel",
        "discount_pct",
        CODE,
    )


def payload_dispatch_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = DEFAULT_DISPATCH_TIME,
    secret: str = "",
    payload_date: date | None = None,
) -> DataFrame:
    """Load a published payload into the serving table, and dispatch that table's latest snapshot.

    Uses the payload for `payload_date` (default: latest) published by `retention_payload_build` or
    `orders_to_actions_run`; only a run on a scratch store builds its own. Stored opt-outs are refreshed
    first. Caps, the send window, pause state and blocked dates come from the stored configuration.
    Holdouts and serving rows without an explanation are always skipped.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    serving = ServingTable(store)

    def load_payload() -> None:
        if store.is_scratch:
            retention_payload_build(
                spark, input_dir, store.root, payload_date or run_at.date()
            )
        payload_table = store.table(
            RETENTION_PAYLOAD, payload_date or store.latest_run_date(RETENTION_PAYLOAD)
        )
        serving.load_payload(payload_table.read(), run_tag(run_at.date()))

    configuration, suppressions, _ = run_concurrently(
        spark,
        lambda: Configuration.update(store),
        lambda: store.table(OPT_OUTS).publish(load_suppressions(tables, store)),
        load_payload,
    )
    channels = coalesce(split("primary_channels", ","), _tier_channels())
    queue = with_allowed_channels(
        serving.latest().withColumnRenamed("run_date", SNAPSHOT), channels, suppressions
    )
    exclusions = [
        (col("control_group_flag"), "holdout"),
        (coalesce(DRIVER_GROUP, lit(UNEXPLAINED)) == UNEXPLAINED, "unexplained"),
    ]
    dispatcher = _DailySends(tables, store, run_at, secret)
    decisions = dispatcher.decide(
        queue,
        exclusions,
        CUSTOMER,
        configuration.policy(),
        configuration.hold(run_at.date()),
    )
    return dispatcher.carry_out(decisions).select(
        CUSTOMER,
        SNAPSHOT,
        TIER,
        SCORE,
        OFFER,
        "allowed_channels",
        "outcome",
        "queue_rank",
        CODE,
    )


def governed_dispatch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_at: datetime = DEFAULT_DISPATCH_TIME,
    policy: ContactPolicy | None = None,
) -> DataFrame:
    """Apply opt-outs, daily caps and the send window to the queue, and log skipped customers.

    `policy` defaults to the policy in the stored configuration. Nothing is sent.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    configuration = Configuration.read(store)
    predictions = contactable_predictions(tables["score_feed"])
    queue = with_allowed_channels(
        predictions, _tier_channels(), load_suppressions(tables, store)
    )
    hold_reason = configuration.hold(run_at.date())
    decisions = apply_contact_policy(
        queue, policy or configuration.policy(), run_at, ROW_ID, hold=hold_reason
    )
    log_skipped(decisions, store, run_at)
    return decisions.select(CUSTOMER, TIER, "allowed_channels", "queue_rank", "outcome")
