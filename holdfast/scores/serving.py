"""The prediction serving table and lookup queries for the retention queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    when,
)

from holdfast.columns import CUSTOMER, CUSTOMER_SNAPSHOT, RUN_TAG, SCORE, SNAPSHOT, TIER
from holdfast.errors import ConfigurationError, InvalidDataError, MissingDataError
from holdfast.functions.tiers import TIERS
from holdfast.functions.time import compact_date, parse_compact_date, utc_now
from holdfast.functions.values import or_false, or_zero
from holdfast.offers.payload import PAYLOAD_COLUMNS
from holdfast.operators.frames import (
    conform_to_schema,
    filter_to_latest,
    collect_as_array,
)
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.keys import keep_first, require_unique
from holdfast.operators.ordered import top_per_group
from holdfast.scores.deliveries import (
    DEFAULT_CHECK_TIME,
    MAX_AGE_HOURS,
    check_deliveries,
)
from holdfast.scores.feed import (
    ROW_ID,
    VERSION,
    contactable_predictions,
    deduplicate_feed,
    is_probability,
    filter_predictions,
)
from holdfast.session import materialize
from holdfast.sources.store import Store, month_filter
from holdfast.sources.tables import Tables, require_columns

ALL_DELIVERIES, LATEST_DELIVERY = "all", "latest"

_SERVING_KEY = [CUSTOMER, "run_date"]
_COPIED_ON_LOAD = [
    SCORE,
    TIER,
    "total_payment_value",
    "send_action_flag",
    VERSION,
    RUN_TAG,
]

# The offer columns are only populated for rows loaded from a payload.
_SERVING_SCHEMA = """
    customer_unique_id string, run_date date, scored_date date, snapshot_key string, churn_probability double,
    risk_tier string, total_payment_value double, send_action_flag boolean, version_name string,
    run_date_tag string, top_driver_group string, recommended_offer_type string, recommended_discount_pct int,
    free_shipping_flag boolean, vip_human_touch_flag boolean, ltv_segment string, primary_channels string,
    message_focus string, control_group_flag boolean, offer_code_stub string, loaded_at timestamp_ntz"""


class ServingTable:
    """The shared predictions table, with one row per customer and `run_date` from deliveries or payloads."""

    def __init__(self, store: Store):
        self._store = store
        self._log = store.log("churn_predictions", dated_by="run_date")

    def read(self) -> DataFrame:
        return self._log.read(_SERVING_SCHEMA)

    def latest(self) -> DataFrame:
        """Return the rows for the latest run date."""
        (max_date,) = self.read().agg(F.max("run_date")).first()
        return self._log.read(
            _SERVING_SCHEMA, months=max_date and month_filter(max_date)
        ).filter(col("run_date") == max_date)

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not already in the table."""
        df = self._stamped(df)
        if not self.read().isEmpty():
            require_columns(self._log.read(), df.columns, "the serving table")
        return self._log.append_new(df, _SERVING_KEY)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents once the write completes. Earlier loads are retained as a backup."""
        return self._log.append(self._stamped(df), restates=True)

    def load_payload(self, payload: DataFrame, run_tag: str) -> None:
        """Insert retention payload rows with new keys. Any invalid row or duplicate key fails the whole load."""
        require_columns(payload, [*PAYLOAD_COLUMNS, "model_version"], "the payload")
        is_valid = is_probability() & col(TIER).isin(*TIERS)
        for name in (*CUSTOMER_SNAPSHOT, "control_group_flag"):
            is_valid &= isnotnull(name)
        received_count, invalid_count = payload.agg(
            count("*"), count_if(~or_false(is_valid))
        ).first()
        if invalid_count:
            raise InvalidDataError(
                f"{invalid_count} rows of the payload lack a valid key, score, tier or holdout flag"
            )
        require_unique(payload, CUSTOMER_SNAPSHOT, "the payload")
        serving_cols = {
            "run_date": col(SNAPSHOT),
            "scored_date": col(SNAPSHOT),
            "snapshot_key": compact_date(SNAPSHOT),
            VERSION: col("model_version"),
            RUN_TAG: lit(run_tag),
        }
        inserted_count = self.insert_new(payload.withColumns(serving_cols)).count()
        self._store.report_counts(
            "payload_load",
            received=received_count,
            inserted=inserted_count,
            ignored=received_count - inserted_count,
        )

    @staticmethod
    def _stamped(df: DataFrame) -> DataFrame:
        return conform_to_schema(df.withColumn("loaded_at", utc_now()), _SERVING_SCHEMA)


def _select_delivery_rows(feed: DataFrame, delivery: str) -> DataFrame:
    if delivery == ALL_DELIVERIES:
        return feed
    if delivery == LATEST_DELIVERY:
        delivery_rows = filter_to_latest(feed, RUN_TAG)
    else:
        delivery_rows = feed.filter(col(RUN_TAG) == delivery)
    if delivery_rows.isEmpty():
        raise MissingDataError(f"the score feed has no delivery '{delivery}'")
    return delivery_rows


def _with_rejection_reasons(checks: DataFrame, check_age: bool) -> DataFrame:
    rejection_rules = {
        "invalid_scores": col("invalid_scores") > 0,
        "unknown_tiers": col("unknown_tier_rows") > 0,
        "bad_snapshot_keys": col("bad_snapshot_keys") > 0,
        "stale": col("stale") & lit(check_age),
    }
    reasons = array_compact(
        array(*[when(condition, name) for name, condition in rejection_rules.items()])
    )
    return checks.select(RUN_TAG, "rows_n", reasons.alias("reasons"))


def prediction_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery: str = ALL_DELIVERIES,
    checked_at: datetime = DEFAULT_CHECK_TIME,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Load deliveries into the serving table without overwriting existing rows, and return the table.

    `delivery` is a run tag, "latest", or "all" for a backfill in tag order. Only a backfill skips the
    freshness check. A delivery with any invalid row is rejected in full and the reasons are reported.
    """
    store = Store(spark, output_dir)
    delivery_rows = _select_delivery_rows(
        Tables(spark, input_dir)["score_feed"], delivery
    )
    checks = check_deliveries(delivery_rows, checked_at, max_age_hours)
    validation_results = materialize(
        _with_rejection_reasons(checks, delivery != ALL_DELIVERIES)
    )
    is_rejected = F.size("reasons") > 0
    valid_run_tags = broadcast_if_small(
        validation_results.filter(~is_rejected).select(RUN_TAG)
    )

    candidates = delivery_rows.join(valid_run_tags, RUN_TAG, "left_semi").select(
        CUSTOMER,
        parse_compact_date("snapshot_key").alias("run_date"),
        col(SNAPSHOT).alias("scored_date"),
        *_COPIED_ON_LOAD,
        ROW_ID,
    )
    deduplicated = keep_first(candidates, _SERVING_KEY, [RUN_TAG, ROW_ID]).drop(ROW_ID)
    table = ServingTable(store)
    inserted_count = table.insert_new(deduplicated).count()

    store.table("refused_deliveries", format="json").publish(
        validation_results.filter(is_rejected)
    )
    received_count, rejected_count = validation_results.agg(
        or_zero(F.sum("rows_n")), or_zero(F.sum(when(is_rejected, col("rows_n"))))
    ).first()
    store.report_counts(
        "prediction_load",
        received=received_count,
        refused=rejected_count,
        inserted=inserted_count,
        ignored=received_count - rejected_count - inserted_count,
    )
    return table.read().select(*deduplicated.columns)


def prediction_table_rebuild(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the serving table from all deliveries, retaining the previous version as a backup."""
    store = Store(spark, output_dir)
    feed = Tables(spark, input_dir)["score_feed"]
    required_cols = (SCORE, TIER, "send_action_flag")
    validated = feed.withColumn(
        "reason",
        coalesce(*[when(isnull(name), f"missing_{name}") for name in required_cols]),
    )
    passthrough_cols = ["snapshot_key", *required_cols, RUN_TAG]
    rebuilt = deduplicate_feed(
        validated.filter(isnull("reason")),
        *passthrough_cols,
        VERSION,
        "total_payment_value",
    ).select("*", col(SNAPSHOT).alias("run_date"), col(SNAPSHOT).alias("scored_date"))
    rejected = store.table("rejected/serving_predictions").publish(
        validated.filter(isnotnull("reason"))
    )
    published = ServingTable(store).replace(rebuilt)
    store.report_counts(
        "prediction_table_rebuild",
        written=published.count(),
        set_aside=rejected.count(),
    )
    return published.select(
        *_SERVING_KEY, *passthrough_cols, col(VERSION).alias("model_version")
    )


def top_risk_customers(
    spark: SparkSession,
    input_dir: str,
    customer: str | None = None,
    tier: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """List the highest-risk contactable customers per tier in the latest snapshot."""
    if limit < 1:
        raise ConfigurationError(f"limit must be at least 1, not {limit}")
    contactable = contactable_predictions(
        Tables(spark, input_dir)["score_feed"], "top_feature"
    )
    queue = filter_predictions(contactable, customer, tier)
    top_customers = top_per_group(
        queue, [TIER], [desc(SCORE), CUSTOMER], limit, "queue_rank"
    )
    return top_customers.select(
        TIER, "queue_rank", *CUSTOMER_SNAPSHOT, SCORE, "top_feature"
    )


def explanation_sample(
    spark: SparkSession, input_dir: str, size: int = 5_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of scored rows for expensive model explanations or manual review.

    Rows are sampled by a seeded hash of their key, so row order and redeliveries do not affect the sample.
    """
    sample_hash = md5(concat_ws("|", lit(str(seed)), CUSTOMER, compact_date(SNAPSHOT)))
    candidates = deduplicate_feed(Tables(spark, input_dir)["score_feed"]).withColumn(
        "lot", sample_hash
    )
    sampled = collect_as_array(
        candidates.orderBy("lot", ROW_ID).limit(size), "rows", ["lot", ROW_ID]
    )
    return sampled.select(posexplode("rows").alias("position", "row")).select(
        (col("position") + 1).alias("sample_rank"),
        *[f"row.{name}" for name in (*CUSTOMER_SNAPSHOT, ROW_ID)],
    )
