"""Scoring with a saved model package."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from holdfast.columns import CUSTOMER_SNAPSHOT, SCORE, SNAPSHOT, TIER
from holdfast.features.matrix import (
    build_current_features,
    build_enriched_orders,
    publish_feature_matrix,
    get_or_build_feature_matrix,
)
from holdfast.models.candidates import LOGISTIC, Trainer
from holdfast.models.package import MODEL_PACKAGE, ModelPackage
from holdfast.models.selection import TEST_PREDICTIONS, train_and_publish
from holdfast.offers.rules import (
    RULE_COLUMNS,
    VALUE_COLUMN,
    VIP_CUTOFF,
    with_offer_terms,
)
from holdfast.operators.frames import (
    filter_to_latest,
    scalar_aggregate,
    repartition_by_row_count,
)
from holdfast.operators.percentiles import percentile_columns
from holdfast.runs import DEFAULT_RUN_DATE, with_lineage, drop_lineage
from holdfast.session import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# Counts both stored and recomputed rows. Each task sorts only the keys and one score column.
_COMPARED_ROWS_PER_TASK = range(20_000, 250_000)


def prepare_trial(
    tables: Tables, store: Store, run_date: date, orders: DataFrame | None = None
) -> None:
    """Train and publish the fastest candidate for a trial run, which starts from an empty directory."""
    if store.is_scratch:
        trainer = Trainer(
            publish_feature_matrix(tables, store, run_date, orders=orders)
        )
        train_and_publish(trainer, store, run_date, candidates=[LOGISTIC])


def check_score_reproducibility(
    features: DataFrame, package: ModelPackage
) -> DataFrame:
    """Score a batch and assign risk tiers and offer terms.

    Tier thresholds come from the package; the VIP threshold is computed from the batch.
    """
    vip_min_value = scalar_aggregate(
        percentile_columns(features, [], VIP_CUTOFF), F.max("vip_min_value")
    )
    scored = with_offer_terms(
        package.score(features), col(VALUE_COLUMN) >= vip_min_value, package.rules
    )
    return scored.select(
        *CUSTOMER_SNAPSHOT,
        VALUE_COLUMN,
        SCORE,
        lit(package.medium_min_score).alias("medium_min_score"),
        lit(package.high_min_score).alias("high_min_score"),
        TIER,
        *RULE_COLUMNS,
    )


def score_reconstruction(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a reloaded model's scores with those stored at training time, in a one-row summary.

    Both sides grow with the customer count, so neither is broadcast and partitions are sized by row count.
    """
    row_count = recomputed.count() + stored.count()

    def repartition_scores(scores: DataFrame, output_col: str) -> DataFrame:
        projected = scores.select(*CUSTOMER_SNAPSHOT, col(SCORE).alias(output_col))
        return repartition_by_row_count(
            projected, CUSTOMER_SNAPSHOT, row_count, _COMPARED_ROWS_PER_TASK
        )

    joined = repartition_scores(recomputed, SCORE).join(
        repartition_scores(stored, "stored_score").hint("merge"), CUSTOMER_SNAPSHOT
    )
    return joined.agg(
        count("*").alias("compared_rows"),
        F.max(F.abs(col(SCORE) - col("stored_score"))).alias("max_abs_diff"),
    )


def batch_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    package_date: date | None = None,
) -> DataFrame:
    """Score the latest snapshot with the package for `package_date`, defaulting to the latest package.

    The package must have been published in `output_dir` by `churn_model_selection`. Only a
    trial run (no output directory) trains its own. Input rows always come from the run date's
    feature matrix, which is built if needed.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    prepare_trial(tables, store, run_date)
    package_date = package_date or store.latest_run_date(MODEL_PACKAGE)
    package = ModelPackage.load(store, package_date)

    batch = filter_to_latest(
        get_or_build_feature_matrix(tables, store, run_date), SNAPSHOT
    )
    scored = store.table("scored_customers", run_date).publish(
        with_lineage(
            check_score_reproducibility(batch, package), run_date, package.model_version
        )
    )
    comparison = score_reconstruction(
        scored, store.table(TEST_PREDICTIONS, package_date).read()
    )
    store.table("score_reconstruction", run_date, "json").publish(comparison)
    return drop_lineage(scored)


def current_customer_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    package_date: date | None = None,
) -> DataFrame:
    """Score every eligible customer as of the run date, selecting the package as in `batch_scoring`.

    The feature matrix ends at the last snapshot with observable labels, months before the last order.
    This snapshot needs no label, so it includes every order up to midnight on the run date.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    # A trial run uses the orders for both training and scoring, so materialize them to join only once.
    orders = materialize(build_enriched_orders(tables)) if store.is_scratch else None
    prepare_trial(tables, store, run_date, orders)
    package = ModelPackage.load(
        store, package_date or store.latest_run_date(MODEL_PACKAGE)
    )
    scored = check_score_reproducibility(
        materialize(build_current_features(tables, run_date, orders)), package
    )
    return drop_lineage(
        store.table("current_scores", run_date).publish(
            with_lineage(scored, run_date, package.model_version)
        )
    )
