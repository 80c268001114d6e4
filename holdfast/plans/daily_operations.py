"""The daily feedback loop, from raw callbacks and orders to refreshed campaign KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.campaign.actions import AttributionWindows, full_action_log
from holdfast.campaign.callbacks import ingest_callbacks
from holdfast.campaign.conversions import detect_conversions
from holdfast.campaign.events import EventLog
from holdfast.campaign.kpis import report_kpis
from holdfast.runs import DEFAULT_AS_OF
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables


def daily_operations_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Ingest callbacks, detect conversions, then report KPIs from the merged event log.

    Each stage is idempotent and appends only new events, in a single batch. Rerun to resume after an interruption.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    event_log = EventLog(store, tables["retention_events"])
    ingest_callbacks(tables["service_requests"], event_log, store, as_of.date())
    detect_conversions(tables, event_log, store, windows)
    return report_kpis(
        full_action_log(tables, store), event_log.read(), store, as_of, windows
    )
