"""Select and serve a consistent model package, predictions and explanations from published runs.

A run may have stopped before publishing its explanations. Its package can still be used with the latest
predictions and explanations, from any runs, that cover exactly the same customers and snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    upper,
    when,
)

from holdfast.columns import CUSTOMER_SNAPSHOT, RUN_TAG, SCORE, SNAPSHOT, TIER
from holdfast.errors import MissingDataError
from holdfast.functions.values import first_match
from holdfast.models.explanations import EXPLANATIONS
from holdfast.models.package import MODEL_PACKAGE
from holdfast.models.selection import TEST_PREDICTIONS
from holdfast.offers.drivers import DRIVER_GROUP, OFFER, driver_group, offer_for
from holdfast.operators.frames import (
    empty_frame,
    filter_to_latest,
    scalar_aggregate,
    union_all,
)
from holdfast.runs import run_tag
from holdfast.scores.feed import filter_predictions, sort_by_risk
from holdfast.session import materialize
from holdfast.sources.paths import escape_glob
from holdfast.sources.store import Store

SCORING_BUNDLE = "scoring_bundle"

_PACKAGE_SCHEMA = "medium_min_score double, high_min_score double, run_id string, model_version string"
_ROW_SCHEMA = "customer_unique_id string, snapshot_date date, churn_probability double"
_BUNDLE_COLUMNS = (
    "prediction_tag",
    "explanation_tag",
    "prediction_rows",
    "explanation_rows",
)


@dataclass(frozen=True)
class PublishedRuns:
    """The published outputs of all runs, identified by `run_date_tag`; a greater tag is newer.

    `packages` has one row per run with its thresholds and lineage. `predictions` and
    `explanations` have one row per run and combination of `keys`.
    """

    packages: DataFrame
    predictions: DataFrame
    explanations: DataFrame
    keys: Sequence[str] = tuple(CUSTOMER_SNAPSHOT)

    @classmethod
    def of(cls, store: Store) -> PublishedRuns:
        """Load the runs from an output directory of `orders_to_actions_run` or its component jobs."""

        def read_all_runs(
            name: str, schema: str, subpath: str = "", format: str = "parquet"
        ) -> DataFrame:
            run_dfs = [
                store.spark.read.load(
                    escape_glob(store.table(name, run_date).location() + subpath),
                    format,
                    schema,
                ).withColumn(RUN_TAG, lit(run_tag(run_date)))
                for run_date in store.run_dates(name)
            ]
            return union_all(
                [empty_frame(store.spark, f"{schema}, {RUN_TAG} string"), *run_dfs]
            )

        return cls(
            read_all_runs(MODEL_PACKAGE, _PACKAGE_SCHEMA, "/manifest", "json"),
            read_all_runs(TEST_PREDICTIONS, f"{_ROW_SCHEMA}, risk_tier string"),
            read_all_runs(EXPLANATIONS, f"{_ROW_SCHEMA}, top_feature string"),
        )

    def _key_sets(self, df: DataFrame, prefix: str) -> DataFrame:
        """Fingerprint each run's keys with a row count and two hash sums, to avoid joining on the keys."""
        digest = sha2(to_json(struct(*self.keys)), 256)
        hash_sums = [
            F.sum(conv(digest.substr(start, 15), 16, 10).cast("decimal(20,0)"))
            for start in (1, 16)
        ]
        return df.groupBy(col(RUN_TAG).alias(f"{prefix}_tag")).agg(
            count("*").alias(f"{prefix}_rows"),
            concat_ws(",", count("*"), *hash_sums).alias(f"{prefix}_keys"),
        )

    def bundles(self) -> DataFrame:
        """Resolve each package's predictions and explanations, and flag the latest usable package."""
        prediction_key_sets = materialize(
            self._key_sets(self.predictions, "prediction")
        )
        explanation_key_sets = materialize(
            self._key_sets(self.explanations, "explanation")
        )
        same_run_pairs = prediction_key_sets.join(
            explanation_key_sets, col("prediction_tag") == col("explanation_tag")
        )
        latest_explanations = explanation_key_sets.groupBy(
            col("explanation_keys").alias("prediction_keys"), "explanation_rows"
        ).agg(F.max("explanation_tag").alias("explanation_tag"))
        fallback_pair = scalar_aggregate(
            prediction_key_sets.join(latest_explanations, "prediction_keys"),
            F.max(struct(*_BUNDLE_COLUMNS)),
        )
        candidates = materialize(
            self.packages.join(
                same_run_pairs, col(RUN_TAG) == col("prediction_tag"), "left"
            ).select(
                col(RUN_TAG).alias("package_tag"),
                *self.packages.drop(RUN_TAG).columns,
                isnotnull("prediction_tag").alias("is_whole"),
                when(isnotnull("prediction_tag"), struct(*_BUNDLE_COLUMNS))
                .otherwise(fallback_pair)
                .alias("pair"),
            )
        )
        is_usable = isnotnull("pair")
        resolution = first_match(
            (col("is_whole"), "same_run"), (is_usable, "matching_keys"), default="none"
        )
        is_selected = col("package_tag").eqNullSafe(
            scalar_aggregate(candidates.filter(is_usable), F.max("package_tag"))
        )
        return candidates.select(
            "*", resolution.alias("resolution"), "pair.*", is_selected.alias("selected")
        ).drop("is_whole", "pair")

    def choose(self, store: Store) -> DataFrame:
        """Publish the selected bundle to the output directory and return all bundles."""
        bundles = materialize(self.bundles())
        if bundles.filter("selected").isEmpty():
            raise MissingDataError(
                "no package has predictions and explanations that belong together"
            )
        store.table(SCORING_BUNDLE, format="json").publish(
            bundles.filter("selected").drop("selected")
        )
        return bundles

    def thresholds(self, tag: str | None = None) -> DataFrame:
        """Return the thresholds and lineage of a run's package, defaulting to the latest."""
        package = (
            self.packages.filter(col(RUN_TAG) == tag)
            if tag
            else filter_to_latest(self.packages, RUN_TAG)
        )
        if package.isEmpty():
            raise MissingDataError(
                f"there is no package of {f'the run {tag}' if tag else 'any run'}"
            )
        return package

    def look_up(
        self, store: Store, customer: str | None, tier: str | None, limit: int | None
    ) -> DataFrame:
        """Return the explanations for the published bundle's latest snapshot, highest risk first."""
        bundle_table = store.table(SCORING_BUNDLE, format="json")
        bundle = bundle_table.read(
            "prediction_tag string, explanation_tag string"
        ).first()
        predictions_df = self.predictions.filter(col(RUN_TAG) == bundle.prediction_tag)
        explanations_df = self.explanations.filter(
            col(RUN_TAG) == bundle.explanation_tag
        ).select(*self.keys, "top_feature")
        filtered = filter_predictions(
            filter_to_latest(predictions_df, SNAPSHOT).withColumn(TIER, upper(TIER)),
            customer,
            tier,
        )
        joined = filtered.join(explanations_df, list(self.keys)).withColumn(
            DRIVER_GROUP, driver_group("top_feature")
        )
        columns = [
            *CUSTOMER_SNAPSHOT,
            SCORE,
            TIER,
            "top_feature",
            DRIVER_GROUP,
            offer_for(DRIVER_GROUP).alias(OFFER),
        ]
        return sort_by_risk(joined.select(columns), limit)


def choose_scoring_bundle(spark: SparkSession, output_dir: str) -> DataFrame:
    """Select and record the latest usable package with its predictions and explanations."""
    store = Store(spark, output_dir)
    return PublishedRuns.of(store).choose(store)


def package_thresholds(
    spark: SparkSession, output_dir: str, package_date: date | None = None
) -> DataFrame:
    """Read the tier thresholds and lineage of the package for `package_date`, defaulting to the latest."""
    return PublishedRuns.of(Store(spark, output_dir)).thresholds(
        package_date and run_tag(package_date)
    )


def published_explanations(
    spark: SparkSession,
    output_dir: str,
    customer: str | None = None,
    tier: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Look up model explanations from the bundle recorded by `choose_scoring_bundle`."""
    store = Store(spark, output_dir)
    return PublishedRuns.of(store).look_up(store, customer, tier, limit)
