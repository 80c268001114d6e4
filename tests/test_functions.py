from __future__ import annotations

import math
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from holdfast.functions import statistics
from holdfast.functions.text import parse_number
from holdfast.functions.time import (
    as_utc,
    ceil_to_day,
    days_between,
    parse_compact_date,
    parse_instant,
    whole_days_between,
)
from tests.support import parse_ts, collect_by_key


def apply_column_function(spark, function, inputs, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"input {data_type}")
    return collect_by_key(
        df.withColumn("output", function(col("input"))), "input", "output"
    )


def test_parse_instant_is_strict_and_converts_to_utc(spark):
    expected = {
        "2026-03-08 02:30:00": parse_ts("2026-03-08 02:30"),
        "2026-03-08T02:30:00.999999999999Z": parse_ts("2026-03-08 02:30"),
        "2026-03-01T01:00:00+05:30": parse_ts("2026-02-28 19:30"),
        "2026-03-01T01:00:00-00:45": parse_ts("2026-03-01 01:45"),
        "2026-02-29T01:00:00Z": None,
        "2026-03-01T24:00:00Z": None,
        "2026-03-01T01:00Z": None,
        "2026-03-01T01:00:00+0530": None,
        "2026-03-01T01:00:00Z\n": None,
        "now": None,
    }
    assert apply_column_function(spark, parse_instant, expected) == expected


def test_parse_compact_date_returns_null_for_invalid_dates(spark):
    expected = {
        "20240229": date(2024, 2, 29),
        "20250229": None,
        "2025-1-1": None,
        "202501011": None,
    }
    assert apply_column_function(spark, parse_compact_date, expected) == expected


def test_parse_number_returns_null_for_non_decimal_input(spark):
    expected = {
        "7.5": 7.5,
        "-.5": -0.5,
        "1E2": 100.0,
        "NaN": None,
        "5d": None,
        "0x1p3": None,
        "": None,
    }
    assert apply_column_function(spark, parse_number, expected) == expected


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    expected = {
        parse_ts("2025-12-01"): date(2025, 12, 1),
        parse_ts("2025-12-01 00:00:00.000001"): date(2025, 12, 2),
        parse_ts("2025-11-30 23:59:59"): date(2025, 12, 1),
    }
    assert (
        apply_column_function(spark, ceil_to_day, expected, "timestamp_ntz") == expected
    )


def test_days_between_ignores_dst_transitions(spark):
    rows = [(parse_ts("2026-03-07 02:30"), parse_ts("2026-03-09 14:30"))]
    df = spark.createDataFrame(rows, "start timestamp_ntz, end timestamp_ntz")
    assert df.select(
        days_between("start", "end"), whole_days_between("start", "end")
    ).first() == (2.5, 2)


def test_as_utc_converts_timestamp_string_and_date_columns(spark):
    ts = datetime(2026, 11, 1, 6, 30, 0, 250, timezone.utc)
    df = spark.createDataFrame(
        [(ts, "2026-11-01T03:30:00-03:00", "never", date(2026, 11, 1))],
        "zoned timestamp, text string, junk string, day date",
    )
    row = df.select([as_utc(field.name, field.dataType) for field in df.schema]).first()
    assert row == (
        ts.replace(tzinfo=None),
        parse_ts("2026-11-01 06:30"),
        None,
        parse_ts("2026-11-01"),
    )


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    z_scores = [step / 8 for step in range(-120, 60)] + [-2.9999999, 1e4, -1e4]
    for z, probability in apply_column_function(
        spark, statistics.normal_cdf, z_scores, "double"
    ).items():
        assert probability == pytest.approx(
            math.erfc(-z / math.sqrt(2)) / 2, rel=1e-12, abs=0
        )


def reference_fisher_exact(x_a: int, n_a: int, x_b: int, n_b: int) -> float:
    successes = x_a + x_b
    weights = {
        k: math.comb(n_a, k) * math.comb(n_b, successes - k)
        for k in range(min(successes, n_a) + 1)
    }
    return float(
        Fraction(
            sum(w for w in weights.values() if w <= weights[x_a]), sum(weights.values())
        )
    )


def test_fisher_exact_matches_reference_implementation(spark):
    contingency_tables = [(a, 6, b, 9) for a in range(7) for b in range(10)]
    contingency_tables += [
        (4, 25, 2, 25),
        (3, 10**7, 19, 10**7),
        (4, 3_000, 900, 3_000),
        (0, 2, 700, 1_500),
    ]
    contingency_tables += [
        (4, 500, 450, 20_000),
        (1_498, 1_500, 1_490, 1_500),
        (40, 900, 61, 800),
    ]
    df = spark.createDataFrame(
        contingency_tables, "x_a long, n_a long, x_b long, n_b long"
    )
    cells_df = df.withColumn("cell", statistics.smallest_cell(*map(col, df.columns)))
    for *counts, p_value in cells_df.select(
        *df.columns, statistics.fisher_exact(col("cell"))
    ).collect():
        assert p_value == pytest.approx(
            reference_fisher_exact(*counts), rel=1e-10, abs=1e-100
        )


def test_wilson_interval_matches_known_values(spark):
    interval = (
        spark.range(1).select(*statistics.wilson_interval(lit(7), lit(150))).first()
    )
    assert interval == pytest.approx((0.022787, 0.093187), abs=1e-6)
