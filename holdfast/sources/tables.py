"""Declared schemas of the input tables, and their batch and streaming readers.

Each table is a Parquet file or directory at `<input_dir>/<name>.parquet`. Timestamps are
timezone-naive and represent UTC.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingDataError
from holdfast.sources.paths import escape_glob

SCHEMAS = {
    "shop_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz""",
    "shop_customers": "customer_id string, customer_unique_id string, customer_state string",
    "order_items": """
        order_id string, order_item_id int, product_id string, seller_id string,
        price double, freight_value double""",
    "order_payments": """
        order_id string, payment_sequential int, payment_type string,
        payment_installments int, payment_value double""",
    "order_reviews": """
        review_id string, order_id string, review_score int, review_comment_message string""",
    "products": """
        product_id string, product_category_name string, product_category_name_english string""",
    "score_feed": """
        feed_row_id bigint, customer_unique_id string, snapshot_key string, snapshot_date date,
        recency_days int, total_orders int, total_payment_value double, orders_30d int,
        orders_90d int, observed_target int, churn_probability double, risk_tier string,
        top_feature string, send_action_flag boolean, version_name string, run_date_tag string,
        written_at timestamp_ntz""",
    "retention_actions": """
        id bigint, customer_unique_id string, risk_tier string, action_type string,
        channel string, coupon_code string, provider_message_id string, execution_status string,
        executed_at timestamp_ntz, churn_probability double, run_date_tag string,
        holdout boolean, campaign_cycle date, holdout_window_days int""",
    "retention_events": """
        id bigint, customer_unique_id string, action_id bigint, run_date_tag string,
        channel string, event_type string, event_ts timestamp_ntz, provider_message_id string,
        coupon_redeemed boolean, order_id string, order_value decimal(10,2), metadata string""",
    "service_requests": """
        request_id bigint, received_at timestamp_ntz, endpoint string, body string""",
    "experiment_arms": """
        experiment_id string, arm string, user_id bigint, converted int, opt_out int""",
    "evidence_entries": """
        entry_no bigint, entry_id string, ref_id string, intervention_id string,
        source_name string, source_level string, peer_review_status string, study_design string,
        sample_size int, publication_year int, effect_size double,
        actionable_elements struct<copy:string,channel:string,timing:string,incentive:string>,
        applicability string, quote_or_anchor string""",
}

_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise `MissingDataError` listing any required columns missing from `df`."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingDataError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data, inferring the schema from the files."""
    try:
        return spark.read.parquet(escape_glob(path))
    except AnalysisException as error:
        if error.getCondition() in _MISSING_TABLE_ERRORS:
            raise MissingDataError(f"there is no table at {path}") from error
        raise


def read_table_or_path(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` as Parquet if it is a path, otherwise as a catalog table."""
    if "/" in source or source.endswith(".parquet"):
        return read_parquet(spark, source)
    if not spark.catalog.tableExists(source):
        raise MissingDataError(f"the catalog has no table {source}")
    return spark.table(source)


class Tables:
    """Reader for the input tables in a directory: `Tables(spark, input_dir)["shop_orders"]`."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.input_dir}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read the table with its inferred schema, for jobs that handle aliased or missing columns."""
        return read_parquet(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            raw_df = self.stored(name)
            typed_df = self.spark.read.schema(SCHEMAS[name]).parquet(
                escape_glob(self.path(name))
            )
            # With an explicit schema, a missing column would silently be read as nulls.
            require_columns(raw_df, typed_df.columns, name)
            self._opened[name] = typed_df
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, optionally limiting the files per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob. Use a glob to also support single-file tables.
        return reader.parquet(f"{escape_glob(self.input_dir)}/{{{name}.parquet}}")
