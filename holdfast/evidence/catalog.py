"""The evidence catalog: graded and ranked studies of retention interventions.

Confidence measures a study's reliability. Actionability measures how completely it specifies the intervention.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from holdfast.errors import AlreadyPublishedError, ConfigurationError
from holdfast.functions.values import ColumnOrName, first_match, to_indicator, lookup
from holdfast.operators.ordered import with_row_number
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.session import run_concurrently
from holdfast.sources.store import Store
from holdfast.sources.tables import SCHEMAS, Tables

CATALOG = "evidence_catalog"
RECOMMENDATIONS = "evidence_recommendations"
ELIGIBLE = "approval_gate_eligible"

GRADES = ("low", "medium", "high")
ELEMENTS = ("copy", "channel", "timing", "incentive")

# Maximum confidence grade by source level, study design and review status.
# Unlisted designs are capped at low; unlisted review statuses are not capped.
SOURCE_CEILINGS = {"A": "high", "B": "high", "C": "medium", "D": "low"}
DESIGN_CEILINGS = {
    "rct": "high",
    "quasi_experimental": "medium",
    "observational": "medium",
}
REVIEW_CEILINGS = {"preprint": "medium", "none": "low"}

_REQUIRED_FIELDS = (
    "entry_id",
    "ref_id",
    "intervention_id",
    "source_name",
    "source_level",
    "peer_review_status",
    "study_design",
    "actionable_elements",
    "quote_or_anchor",
)
_ID_COLUMNS = ["entry_no", "entry_id", "intervention_id"]
_GRADING_COLUMN_TYPES = {
    "confidence_ceiling": "string",
    "confidence_score": "string",
    "populated_elements": "int",
    "actionability_score": "string",
}
_CATALOG_SCHEMA = ", ".join(
    [SCHEMAS["evidence_entries"], *map(" ".join, _GRADING_COLUMN_TYPES.items())]
)


def _grade_to_points(grade: ColumnOrName) -> Column:
    """Map a grade to points: 2 for high, 1 for medium and 0 otherwise."""
    return lookup(grade, {name: points for points, name in enumerate(GRADES)}, 0)


def validate_entries(entries: DataFrame, ceilings: Mapping[str, str]) -> DataFrame:
    """Add a rejection `reason` to entries with a null required field or an unknown source level."""
    if not ceilings:
        raise ConfigurationError("at least one source level must be configured")
    for level, ceiling in ceilings.items():
        if ceiling not in GRADES:
            raise ConfigurationError(
                f"source level {level} has the unknown ceiling '{ceiling}'"
            )
    reason = first_match(
        *[(isnull(name), f"missing_{name}") for name in _REQUIRED_FIELDS],
        (~col("source_level").isin(*ceilings), "unknown_source_level"),
    )
    return entries.withColumn("reason", reason)


def grade_entries(entries: DataFrame, ceilings: Mapping[str, str]) -> DataFrame:
    """Add grades for confidence (the lowest of the source, design and review ceilings) and actionability."""
    source_ceiling = lookup("source_level", ceilings)
    confidence = least(
        _grade_to_points(source_ceiling),
        _grade_to_points(lookup("study_design", DESIGN_CEILINGS, "low")),
        _grade_to_points(lookup("peer_review_status", REVIEW_CEILINGS, "high")),
    )
    populated_count = sum(
        to_indicator(col("actionable_elements")[name] != "") for name in ELEMENTS
    )
    actionability = first_match(
        (populated_count >= 4, "high"), (populated_count >= 2, "medium"), default="low"
    )
    return entries.withColumns(
        {
            "confidence_ceiling": source_ceiling,
            "confidence_score": get(lit(list(GRADES)), confidence),
            "populated_elements": populated_count,
            "actionability_score": actionability,
        }
    )


def publish_catalog(
    tables: Tables,
    store: Store,
    run_date: date,
    ceilings: Mapping[str, str] = SOURCE_CEILINGS,
) -> DataFrame:
    """Publish the graded entries, rejected entries and a summary. A run date can be published only once."""
    table = store.table(CATALOG, run_date, "json")
    if table.exists():
        raise AlreadyPublishedError(
            f"the catalog of {run_date} exists and cannot be changed"
        )
    validated = validate_entries(tables["evidence_entries"], ceilings)
    graded = grade_entries(validated.filter(isnull("reason")).drop("reason"), ceilings)
    grade_counts = [
        count_if(col("confidence_score") == grade).alias(grade) for grade in GRADES
    ]
    # One row per intervention, plus a grand total row with a null `intervention_id`.
    summary = graded.rollup("intervention_id").agg(
        count("*").alias("entries"), *grade_counts
    )
    rejected = validated.filter(isnotnull("reason"))
    # Publish the catalog last: once it exists, this run date cannot be rerun.
    run_concurrently(
        store.spark,
        lambda: store.table("rejected/evidence_entries", run_date).publish(rejected),
        lambda: store.table("evidence_confidence", run_date, "json").publish(summary),
    )
    return table.publish(graded)


def read_catalog(store: Store, run_date: date) -> DataFrame:
    return store.table(CATALOG, run_date, "json").read(_CATALOG_SCHEMA)


def evidence_catalog_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    ceilings: Mapping[str, str] = SOURCE_CEILINGS,
) -> DataFrame:
    """Validate and grade the evidence entries, and publish them as an immutable dated catalog."""
    catalog = publish_catalog(
        Tables(spark, input_dir), Store(spark, output_dir), run_date, ceilings
    )
    return catalog.select(*_ID_COLUMNS, *_GRADING_COLUMN_TYPES)


def with_priority(catalog: DataFrame) -> DataFrame:
    """Add priority, tier and readiness. Confidence always takes precedence over actionability."""
    confidence = _grade_to_points("confidence_score")
    priority = (
        100 * confidence
        + 10 * _grade_to_points("actionability_score")
        + _grade_to_points("applicability")
    )
    return catalog.withColumns(
        {
            "priority_score": priority,
            "recommendation_tier": concat(lit("tier_"), 3 - confidence),
            "readiness": when(confidence > 0, ELIGIBLE).otherwise(
                "evidence_enrichment_only"
            ),
        }
    )


def evidence_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rank the catalog entries for `run_date` (default: latest) and flag approval eligibility by confidence.

    The catalog must already be published in `output_dir`. Only a dry run, with no output
    directory, builds its own catalog.
    """
    store = Store(spark, output_dir)
    if store.is_scratch:
        publish_catalog(Tables(spark, input_dir), store, run_date or DEFAULT_RUN_DATE)
    run_date = run_date or store.latest_run_date(CATALOG)
    prioritized = with_priority(read_catalog(store, run_date)).select(
        *_ID_COLUMNS, "priority_score", "recommendation_tier", "readiness"
    )
    sort_keys = [desc("priority_score"), "intervention_id", "entry_no"]
    ranked = with_row_number(prioritized, [], sort_keys, "priority_rank")
    return store.table(RECOMMENDATIONS, run_date).publish(ranked)
