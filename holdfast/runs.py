"""Run identifiers and lineage columns for published outputs.

No result depends on the wall clock: every job takes its date as a parameter, so that a past
day can be replayed.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# The reporting cut-off of the current campaign, used when the caller does not pass a date.
DEFAULT_RUN_DATE = date(2026, 5, 30)
DEFAULT_AS_OF = datetime.combine(DEFAULT_RUN_DATE, time.min)
DEFAULT_DISPATCH_TIME = datetime.combine(DEFAULT_RUN_DATE, time(15))
DEFAULT_MODEL_VERSION = "v2"

# SQL expression that parses a job-written run tag into a date.
RUN_TAG_DATE = "to_date(run_date_tag, 'yyyyMMdd')"


def run_tag(run_date: date) -> str:
    """Format the run date as the `yyyyMMdd` tag used in the campaign tables."""
    return f"{run_date:%Y%m%d}"


def run_id(run_date: date, model_version: str = DEFAULT_MODEL_VERSION) -> str:
    """Return a deterministic ID shared by all stages of a run, even when the run is resumed."""
    return f"{model_version}-{run_tag(run_date)}"


def with_lineage(
    df: DataFrame, run_date: date, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Add the `run_id` and `model_version` lineage columns."""
    return df.withColumns(
        {
            "run_id": lit(run_id(run_date, model_version)),
            "model_version": lit(model_version),
        }
    )


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the columns added by `with_lineage`."""
    return df.drop("run_id", "model_version")
