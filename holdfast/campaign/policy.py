"""Enforcement and auditing of the contact policy: consent, daily caps and the send window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from holdfast.campaign.actions import full_action_log, get_sent_actions
from holdfast.campaign.configuration import Configuration, ContactPolicy
from holdfast.campaign.consent import ALL_CHANNELS, find_opted_out_contacts
from holdfast.campaign.events import full_event_log
from holdfast.columns import CUSTOMER, SCORE, TIER
from holdfast.functions.time import timestamp_literal
from holdfast.functions.values import first_match, or_false
from holdfast.operators.ordered import with_row_number
from holdfast.session import run_concurrently
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

COMBINED_CHANNEL = "email_push"
SEND = "send"


def apply_contact_policy(
    queue: DataFrame,
    policy: ContactPolicy | None,
    run_at: datetime,
    tiebreak_col: str,
    exclusions: Sequence[tuple[Column, str]] = (),
    prior_send_count: Column | int = 0,
    hold: str | None = None,
) -> DataFrame:
    """Add `queue_rank` and `outcome` to a queue that has an `allowed_channels` column.

    Rows matching a (condition, reason) pair in `exclusions` get that reason as their outcome.
    Excluded and opted-out rows are not ranked and do not count toward the daily cap, whereas
    `prior_send_count`, the tier's earlier sends that day, does. If `hold` is set, all remaining
    rows are suppressed with that value as their outcome.
    """
    flagged = queue.withColumn(
        "barred", first_match(*exclusions, (size("allowed_channels") == 0, "opted_out"))
    )
    ranked = with_row_number(
        flagged, [TIER, "barred"], [desc(SCORE), tiebreak_col], "queue_rank"
    )
    rules = [(isnotnull("barred"), col("barred")), (lit(hold is not None), hold)]
    if policy is not None:
        rules += [
            (
                col("queue_rank") + prior_send_count > policy.daily_cap(),
                "over_daily_cap",
            ),
            (~policy.is_in_window(timestamp_literal(run_at)), "outside_send_window"),
        ]
    return ranked.withColumns(
        {
            "outcome": first_match(*rules, default=SEND),
            "queue_rank": when(isnull("barred"), col("queue_rank")),
        }
    ).drop("barred")


def contact_policy_audit(
    spark: SparkSession,
    input_dir: str,
    policy: ContactPolicy | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit each past send against the send window, consent at send time and the daily cap.

    Includes the actions and events logged in `output_dir`. `policy` defaults to the one configured there.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    policy = policy or Configuration.read(store).policy()
    sends = get_sent_actions(full_action_log(tables, store))
    events = full_event_log(tables, store)
    executed_at = col("executed_at")
    channel = col("channel")

    send_channels = when(channel == COMBINED_CHANNEL, lit(["email", "push"])).otherwise(
        array(channel)
    )
    contacts = sends.select(
        "action_id",
        CUSTOMER,
        executed_at,
        explode(array_append(send_channels, ALL_CHANNELS)).alias("channel"),
    )
    dated_sends = sends.select(
        "action_id",
        TIER,
        executed_at,
        policy.local(executed_at).cast("date").alias("local_date"),
    )
    opted_out_contacts, numbered_sends = run_concurrently(
        spark,
        lambda: find_opted_out_contacts(contacts, events, "executed_at"),
        lambda: with_row_number(
            dated_sends, ["local_date", TIER], ["executed_at", "action_id"], "send_no"
        ),
    )
    violations = opted_out_contacts.groupBy("action_id").agg(
        lit(True).alias("opted_out")
    )
    return numbered_sends.join(violations, "action_id", "left").select(
        "action_id",
        TIER,
        "local_date",
        (~policy.is_in_window(executed_at)).alias("outside_window"),
        or_false("opted_out").alias("opted_out"),
        "send_no",
        (col("send_no") > policy.daily_cap()).alias("over_cap"),
    )
