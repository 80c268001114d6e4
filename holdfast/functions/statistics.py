"""Hypothesis tests and confidence intervals for proportions, as expressions over per-arm counts."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.functions.values import first_match, or_zero

# Number of terms for both normal tail expansions to converge to double precision on their
# respective sides of the cutoff.
_NORMAL_TERMS = 80
_NORMAL_SERIES_CUTOFF = 3.0

# Relative tolerance for treating a contingency table's probability as equal to the observed table's.
_FISHER_TOLERANCE = 1e-7


def critical_value(alpha: float) -> float:
    """Return the two-sided critical value of the standard normal distribution."""
    return -NormalDist().inv_cdf(alpha / 2)


def normal_tail(z: Column) -> Column:
    """Compute P(Z > |z|) using a Taylor series near 0 and Laplace's continued fraction elsewhere."""
    x = F.abs(z)
    density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
    terms = sequence(lit(_NORMAL_TERMS), lit(1))
    series = x * aggregate(
        terms, lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1)
    )
    fraction = aggregate(terms, x, lambda acc, k: x + try_divide(k, acc))
    return when(x < _NORMAL_SERIES_CUTOFF, 0.5 - density * series).otherwise(
        try_divide(density, fraction)
    )


def normal_cdf(z: Column) -> Column:
    return when(z < 0, normal_tail(z)).otherwise(1 - normal_tail(z))


def wilson_interval(
    count: Column, n: Column, alpha: float = 0.05
) -> tuple[Column, Column]:
    """Return the Wilson score interval for `count / n`, without continuity correction."""
    z = critical_value(alpha)
    centre = (count + z * z / 2) / (n + z * z)
    half_width = z * sqrt(count / n * (n - count) + z * z / 4) / (n + z * z)
    return (
        when(count == 0, 0.0).otherwise(centre - half_width),
        when(count == n, 1.0).otherwise(centre + half_width),
    )


def pooled_standard_error(x_a: Column, n_a: Column, x_b: Column, n_b: Column) -> Column:
    """Return the standard error of a difference in proportions, assuming equal true rates."""
    pooled_rate = (x_a + x_b) / (n_a + n_b)
    return sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_a + 1 / n_b))


def unpooled_standard_error(
    x_a: Column, n_a: Column, x_b: Column, n_b: Column
) -> Column:
    """Return the standard error of a difference in proportions, using each arm's observed rate."""
    rate_a, rate_b = x_a / n_a, x_b / n_b
    return sqrt(rate_a * (1 - rate_a) / n_a + rate_b * (1 - rate_b) / n_b)


def z_statistic(x_a: Column, n_a: Column, x_b: Column, n_b: Column) -> Column:
    """Return the pooled two-proportion z statistic, or 0 if the pooled conversion rate is 0 or 1."""
    return or_zero(
        try_divide(x_b / n_b - x_a / n_a, pooled_standard_error(x_a, n_a, x_b, n_b))
    )


def smallest_cell(x_a: Column, n_a: Column, x_b: Column, n_b: Column) -> Column:
    """Return the 2x2 contingency table's smallest cell as a struct of `count`, `row`, `column` and `total`."""
    total, successes = n_a + n_b, x_a + x_b
    cells = [
        (x_a, n_a, successes),
        (x_b, n_b, successes),
        (n_a - x_a, n_a, total - successes),
        (n_b - x_b, n_b, total - successes),
    ]
    return least(
        *[
            struct(
                n.alias("count"),
                row_sum.alias("row"),
                col_sum.alias("column"),
                total.alias("total"),
            )
            for n, row_sum, col_sum in cells
        ]
    )


def fisher_exact(cell: Column) -> Column:
    """Compute the two-sided p-value of Fisher's exact test from a table's `smallest_cell`.

    With fixed margins, that cell ranges upwards from 0 and the probabilities of consecutive tables
    follow a simple recurrence, so no factorials are needed. Summation stops at the smaller margin
    or at 400 + 4 * count, whichever comes first. The omitted tables either have negligible
    probability at double precision, or hold most of the probability mass, in which case the p-value
    is zero at double precision either way. The cost therefore scales with the smallest cell rather
    than the arm sizes.
    """
    count = cell["count"]
    row_sum = cell["row"]
    col_sum = cell["column"]
    total = cell["total"]

    def log_ratio(k: Column) -> Column:
        """Return log P(k) - log P(k - 1), or 0 when k is 0."""
        ratio = try_divide(row_sum - k + 1, k) * try_divide(
            col_sum - k + 1, total - row_sum - col_sum + k
        )
        return when(k == 0, 0.0).otherwise(log(ratio))

    def make_accumulator(
        log_weight: Column, total_weight: Column, tail_weight: Column
    ) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            total_weight.alias("everything"),
            tail_weight.alias("unlikely"),
        )

    def accumulate_table(acc: Column, k: Column) -> Column:
        log_weight = acc["log_weight"] + log_ratio(k)
        weight = exp(log_weight)
        tail_weight = first_match(
            (weight <= 1 + _FISHER_TOLERANCE, weight), default=0.0
        )
        return make_accumulator(
            log_weight, acc["everything"] + weight, acc["unlikely"] + tail_weight
        )

    zero = lit(0).cast("long")
    # Weights are relative to the observed table.
    initial_log_weight = aggregate(
        sequence(zero, count), lit(0.0), lambda acc, k: acc - log_ratio(k)
    )
    return aggregate(
        sequence(zero, least(row_sum, col_sum, 400 + 4 * count)),
        make_accumulator(initial_log_weight, lit(0.0), lit(0.0)),
        accumulate_table,
        lambda acc: acc["unlikely"] / acc["everything"],
    )


def required_sample_size(
    baseline: Column, lift: Column, alpha: float, power: float
) -> Column:
    """Return the sample size per arm for a two-sided z-test to detect an absolute `lift`."""
    target = least(baseline + lift, lit(1.0))
    pooled_rate = (baseline + target) / 2
    null_term = critical_value(alpha) * sqrt(2 * pooled_rate * (1 - pooled_rate))
    alternative_term = NormalDist().inv_cdf(power) * sqrt(
        baseline * (1 - baseline) + target * (1 - target)
    )
    return ceil(F.pow(null_term + alternative_term, 2) / F.pow(lift, 2))
