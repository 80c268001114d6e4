from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest

from holdfast.operators.frames import conform_to_schema
from holdfast.orders.activity import approx_active_customers, cohort_retention
from holdfast.orders.audit import source_audit
from holdfast.orders.cadence import purchase_cadence
from holdfast.orders.customers import customer_base_build
from holdfast.orders.layer import item_totals, order_layer, purchases_with_value
from holdfast.orders.rfm import RECENCY_BANDS, rfm_segment_summary
from holdfast.sources.tables import SCHEMAS, Tables
from holdfast.sql_statements import build_statement
from tests.support import (
    assert_matches_statement,
    parse_ts,
    collect_by_key,
    connect_duckdb,
    purchase_tables,
    collect_rows,
)


def test_source_audit_publishes_table_inventory(spark, awkward_dir, store):
    source_audit(spark, awkward_dir, store.root)
    inventory = collect_rows(store.table("table_inventory", format="csv").read())
    assert len(inventory) == 6
    assert inventory[-1] == {"table_name": "products", "rows_n": "5", "columns_n": "3"}


def test_customer_base_is_published_per_run_date(spark, input_of, store):
    initial_purchases = [("ana", parse_ts("2026-01-01"), 10.0)]
    updated_purchases = [*initial_purchases, ("ben", parse_ts("2026-01-02"), 5.0)]
    first_day = date(2026, 2, 1)
    second_day = date(2026, 2, 2)
    for run_date, purchases in [
        (first_day, initial_purchases),
        (second_day, initial_purchases),
        (second_day, updated_purchases),
    ]:
        customer_base_build(
            spark, input_of(**purchase_tables(purchases)), store.root, run_date
        )
    assert store.table("customer_base", first_day).read().count() == 1
    assert store.table("customer_base", second_day).read().count() == 2


def test_cohort_matrix_has_a_column_per_month_index(spark, input_of, store):
    purchases = [
        ("ana", parse_ts("2025-12-31"), 1.0),
        ("ben", parse_ts("2025-12-01"), 1.0),
        ("ana", parse_ts("2026-02-01"), 1.0),
    ]
    cohort_retention(spark, input_of(**purchase_tables(purchases)), store.root)
    matrix = collect_rows(store.table("cohort_matrix").read())
    assert matrix == [{"cohort_month": date(2025, 12, 1), "0": 1.0, "2": 0.5}]


def test_rfm_pivot_table_matches_segment_churn_rates(spark, awkward_dir, store):
    segments = collect_rows(rfm_segment_summary(spark, awkward_dir, store.root))
    pivot_df = store.table("rfm_churn_table").read()
    assert pivot_df.columns == ["frequency_band", *RECENCY_BANDS]
    rows_by_frequency = {row["frequency_band"]: row for row in collect_rows(pivot_df)}
    assert all(
        rows_by_frequency[s["frequency_band"]][s["recency_band"]] == s["churn_rate"]
        for s in segments
    )


def test_hot_account_cadence_matches_reference_sql(spark, awkward_dir):
    result = purchase_cadence(
        purchases_with_value(Tables(spark, awkward_dir)), hot_account_orders=4
    )
    assert_matches_statement(result, "order_cadence", awkward_dir)


@pytest.mark.parametrize("hot_account_orders", [1, 100])
def test_non_finite_amount_affects_only_windows_containing_it(
    spark, input_of, hot_account_orders
):
    amounts = {
        "01-01": math.nan,
        "01-20": 1.0,
        "03-01": 2.0,
        "05-01": -math.inf,
        "07-01": 0.0,
    }
    purchases = [
        ("guest", parse_ts(f"2025-{day}"), amount) for day, amount in amounts.items()
    ]
    orders = purchases_with_value(Tables(spark, input_of(**purchase_tables(purchases))))
    revenue = collect_by_key(
        purchase_cadence(orders, [30], hot_account_orders), "order_seq", "revenue_30d"
    )
    assert revenue == pytest.approx(
        {1: math.nan, 2: math.nan, 3: 2, 4: -math.inf, 5: 0}, nan_ok=True
    )


@pytest.mark.parametrize("hot_account_orders", [1, 100])
def test_rolling_revenue_preserves_precision_across_magnitudes(
    spark, input_of, hot_account_orders
):
    amounts = [1 / 3, 1e22, 4e-07, -1e300, 0.1, -2 / 3]
    purchases = [
        ("guest", parse_ts(f"2025-{2 * i + 1:02}-01"), amount)
        for i, amount in enumerate(amounts)
    ]
    orders = purchases_with_value(Tables(spark, input_of(**purchase_tables(purchases))))
    assert collect_by_key(
        purchase_cadence(orders, [30], hot_account_orders), "order_seq", "revenue_30d"
    ) == dict(enumerate(amounts, 1))


def test_approx_distinct_customer_counts_are_within_tolerance(spark, filled_dir):
    with connect_duckdb(filled_dir) as connection:
        orders = connection.sql(build_statement("purchases")).df()
    month_index = orders.ts.dt.year * 12 + orders.ts.dt.month
    estimates = approx_active_customers(spark, filled_dir).collect()
    assert len(estimates) == month_index.nunique()
    for row in estimates:
        months_ago = (
            row.purchase_month.year * 12 + row.purchase_month.month - month_index
        )
        assert row.orders_n == (months_ago == 0).sum()
        for estimate, lookback_months in zip(row[2:], (0, 2, math.inf), strict=True):
            exact_count = orders.customer_unique_id[
                months_ago.between(0, lookback_months)
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_trailing_estimates_count_calendar_months_not_rows(spark, input_of):
    purchases = [
        ("", parse_ts("2025-01-15"), 1.0),
        ("ben", parse_ts("2025-04-15"), 1.0),
    ]
    rows = approx_active_customers(
        spark, input_of(**purchase_tables(purchases))
    ).collect()
    assert sorted(rows) == [
        (date(2025, 1, 1), 1, 1, 1, 1),
        (date(2025, 4, 1), 1, 1, 1, 2),
    ]


def test_order_layer_partition_size_is_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    source_df = session.range(150_000, numPartitions=1).selectExpr(
        *[
            f"string(id) AS {key}"
            for key in ("order_id", "customer_id", "customer_unique_id", "product_id")
        ],
        "timestamp_ntz'2024-06-01 12:00:00' AS order_purchase_timestamp",
        "id AS price",
        "id AS payment_value",
    )
    for table_name in (
        "shop_orders",
        "shop_customers",
        "order_items",
        "order_payments",
        "order_reviews",
        "products",
    ):
        conform_to_schema(source_df, SCHEMAS[table_name]).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    order_layer_df = order_layer(Tables(session, str(tmp_path)))
    order_layer_df.write.parquet(str(tmp_path / "layer"))
    partitions = [
        pd.read_parquet(path) for path in (tmp_path / "layer").glob("*.parquet")
    ]
    assert sum(map(len, partitions)) == 150_000
    assert max(map(len, partitions)) < 110_000
    for partition in partitions:
        assert (
            list(partition.total_item_price)
            == list(partition.total_payment_value)
            == list(partition.order_id.astype(float))
        )


def test_item_totals_computes_distinct_counts_without_expand(spark, input_of, capsys):
    rows = [
        ("a", "p1", "s1"),
        ("a", "p1", "s2"),
        ("a", "p2", "s3"),
        ("a", None, "s3"),
        ("b", None, None),
    ]
    items = [
        dict(zip(("order_id", "product_id", "seller_id"), row, strict=True))
        for row in rows
    ]
    totals = item_totals(Tables(spark, input_of(order_items=items))["order_items"])
    assert sorted(row[:4] for row in totals.collect()) == [
        ("a", 4, 2, 3),
        ("b", 1, 0, 0),
    ]
    totals.explain()
    assert "Expand" not in capsys.readouterr().out
