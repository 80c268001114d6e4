"""Histograms and the two-sample Kolmogorov-Smirnov (KS) distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from holdfast.functions.values import to_indicator, is_finite, or_zero
from holdfast.operators.frames import constant_frame, melt
from holdfast.operators.ordered import with_running_aggregates


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Count rows (`rows_n`) per column (`metric`) and equal-width `bin`, including empty bins.

    The last bin includes the maximum. If all values are equal, they all fall in bin 0.
    Non-finite values are ignored.
    """
    values = melt(df, [], columns, "metric").filter(is_finite("value"))
    ranges = values.groupBy("metric").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    low, span = col("low"), col("span")
    bin_index = least(
        or_zero(floor(try_divide(num_bins * (col("value") - low), span))),
        lit(num_bins - 1),
    )
    counts = (
        values.join(broadcast(ranges), "metric")
        .groupBy("metric", bin_index.cast("int").alias("bin"))
        .agg(count("*").alias("rows_n"))
    )
    all_bins = (
        constant_frame(df.sparkSession, [{"metric": column} for column in columns])
        .join(broadcast(ranges), "metric", "left")
        .withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
    )
    return all_bins.join(broadcast(counts), ["metric", "bin"], "left").select(
        "metric",
        "bin",
        (low + col("bin") * span / num_bins).alias("bin_low"),
        (low + (col("bin") + 1) * span / num_bins).alias("bin_high"),
        or_zero("rows_n").alias("rows_n"),
    )


def ks_distances(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the exact `ks_stat` and both sample means for each group.

    `counts` has one row per group and distinct `value`, with its frequency in each sample in
    `baseline_n` and `current_n`. Null and NaN values are ignored. The distance is 0 if either
    sample has no valid values.
    """
    samples = ("baseline", "current")
    valid_indicator = to_indicator(isnotnull("value") & ~isnan("value"))
    cumulative = with_running_aggregates(
        counts.withColumns(
            {f"{sample}_n": col(f"{sample}_n") * valid_indicator for sample in samples}
        ),
        group_keys,
        ["value"],
        sums={f"{sample}_up_to": f"{sample}_n" for sample in samples},
        totals={f"{sample}_total": f"{sample}_n" for sample in samples},
    )
    baseline_cdf, current_cdf = (
        try_divide(f"{sample}_up_to", f"{sample}_total") for sample in samples
    )

    def weighted_mean(sample: str) -> Column:
        frequency = col(f"{sample}_n")
        return try_divide(
            F.sum(when(frequency > 0, col("value") * frequency)), F.sum(frequency)
        )

    return cumulative.groupBy(*group_keys).agg(
        *[weighted_mean(sample).alias(f"{sample}_mean") for sample in samples],
        or_zero(F.max(F.abs(baseline_cdf - current_cdf))).alias("ks_stat"),
    )


def quantile_sketch(value: Column, num_points: int) -> Column:
    """Return an aggregate expression for `num_points` evenly spaced approximate quantiles.

    The sketch's empirical CDF is within 0.75 / num_points of the sample's at any value.
    """
    # One literal instead of one per point keeps analysis fast for query plans with many sketches.
    probabilities = lit(
        ",".join(str((i + 0.5) / num_points) for i in range(num_points))
    )
    return percentile_approx(
        value, split(probabilities, ",").cast("array<double>"), 4 * num_points
    )


def ks_between_sketches(left: Column, right: Column) -> Column:
    """Compute the KS distance between two `quantile_sketch` results with the same number of points."""

    def to_cdf_steps(sketch: Column, step: int) -> Column:
        return transform(
            sketch, lambda v: struct(v.alias("value"), lit(step).alias("step"))
        )

    def make_state(value: Column, count_diff: Column, max_diff: Column) -> Column:
        return struct(
            value.alias("value"), count_diff.alias("lead"), max_diff.alias("widest")
        )

    def update_state(acc: Column, point: Column) -> Column:
        # The CDF difference is only valid once all points tied at the previous value are counted.
        abs_diff = when(point["value"] != acc["value"], F.abs(acc["lead"]))
        return make_state(
            point["value"],
            acc["lead"] + point["step"],
            greatest(acc["widest"], abs_diff),
        )

    merged = sort_array(concat(to_cdf_steps(left, 1), to_cdf_steps(right, -1)))
    initial_state = make_state(lit(None).cast("double"), lit(0), lit(0))
    return aggregate(merged, initial_state, update_state)["widest"] / size(left)
