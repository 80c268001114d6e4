"""Unique coupon code generation and the registry of issued coupons."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    isnotnull,
    isnull,
    lit,
    lpad,
    replace,
    row_number,
    sha2,
    substring,
    translate,
    upper,
)

from holdfast.columns import CUSTOMER, TIER
from holdfast.functions.text import parse_number
from holdfast.functions.tiers import TIERS
from holdfast.functions.values import or_false
from holdfast.operators.frames import conform_to_schema, union_all
from holdfast.session import materialize, meanwhile
from holdfast.sources.requests import (
    REQUEST_KEY,
    accepted_requests,
    reject_when,
    rejected_requests,
    request_fields,
)
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

CODE = "coupon_code"

# Excludes I, O, 0 and 1, which are easily misread.
CODE_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"

_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# `issued_for` identifies the request or dispatch that the coupon belongs to.
_REGISTRY_SCHEMA = """
    issued_for string, customer_unique_id string, risk_tier string, discount_pct double,
    created_at timestamp_ntz, coupon_code string"""


def _draw(secret: str, attempt: int) -> Column:
    """Derive a CPN-XXXX-XXXX code from 40 bits of a hash, so it is deterministic across task retries."""
    digest = sha2(concat_ws("|", lit(secret), lit(attempt), "issued_for"), 256)
    digits = lpad(conv(digest.substr(1, 10), 16, 32), 8, "0")
    encoded = translate(digits, _BASE_32_DIGITS, CODE_ALPHABET)
    return concat_ws("-", lit("CPN"), encoded.substr(1, 4), encoded.substr(5, 4))


def decode_coupon_code(code_col: str) -> Column:
    """Decode an issued coupon code to its 40-bit integer value."""
    encoded = replace(substring(code_col, 5, 9), lit("-"))
    return conv(translate(encoded, CODE_ALPHABET, _BASE_32_DIGITS), 32, 10).cast("long")


def with_unique_codes(
    df: DataFrame, existing_codes: DataFrame, secret: str = ""
) -> DataFrame:
    """Assign each row a unique `coupon_code` not in `existing_codes`. `issued_for` must be unique.

    Codes are generated for all rows at once, and rows with a collision are retried. The fraction
    retried per pass roughly equals the fraction of the code space in use, so few passes are needed.
    """
    assigned_batches, pending = [], df
    for attempt in itertools.count():
        used_codes = (
            union_all(
                batch.select(CODE) for batch in [existing_codes, *assigned_batches]
            )
            .groupBy(CODE)
            .agg(lit(True).alias("is_taken"))
        )
        is_first = (
            row_number().over(Window.partitionBy(CODE).orderBy("issued_for")) == 1
        )
        candidates = materialize(
            pending.withColumn(CODE, _draw(secret, attempt))
            .join(used_codes, CODE, "left")
            .select(*df.columns, CODE, (is_first & isnull("is_taken")).alias("is_free"))
        )
        assigned_batches.append(candidates.filter("is_free").drop("is_free"))
        pending = candidates.filter(~col("is_free")).select(*df.columns)
        if pending.isEmpty():
            return union_all(assigned_batches)


class CouponRegistry:
    """JSON Lines log of issued coupons. Malformed lines are skipped.

    Codes are derived from `secret` and `issued_for`; keep the secret private, or codes can
    be guessed. Codes in `reserved_codes` are never issued.
    """

    def __init__(self, store: Store, reserved_codes: DataFrame, secret: str = ""):
        self._log = store.log("coupon_registry", "json", skip_malformed=True)
        self._used_elsewhere = reserved_codes.select(CODE).dropna()
        self._secret = secret

    def read(self) -> DataFrame:
        return self._log.read(_REGISTRY_SCHEMA).filter(isnotnull(CODE))

    def issue(self, requests: DataFrame) -> DataFrame:
        """Add `coupon_code` to each row, reusing the code registered for its `issued_for` or issuing a new one."""
        registered = self.read()
        new_requests = (
            conform_to_schema(requests, _REGISTRY_SCHEMA)
            .drop(CODE)
            .join(registered, "issued_for", "left_anti")
        )
        existing_codes = self._used_elsewhere.union(registered.select(CODE))
        self._log.append(with_unique_codes(new_requests, existing_codes, self._secret))
        return requests.join(self.read().select("issued_for", CODE), "issued_for").drop(
            "issued_for"
        )


def parse_coupon_requests(requests: DataFrame) -> DataFrame:
    """Return one row per coupon request with its customer, tier and discount, or a rejection `reason`."""
    parsed = request_fields(
        requests,
        "coupon",
        [],
        [CUSTOMER, "customer_id", TIER, "risk_level", "discount_pct"],
    ).withColumns(
        {
            CUSTOMER: coalesce(CUSTOMER, "customer_id"),
            TIER: upper(coalesce(TIER, "risk_level")),
            "discount_pct": parse_number("discount_pct"),
        }
    )
    return reject_when(
        parsed,
        (isnull(CUSTOMER), "missing_customer"),
        (~or_false(col(TIER).isin(*TIERS)), "unknown_tier"),
        (isnull("discount_pct"), "discount_is_not_a_number"),
        (~col("discount_pct").between(0, 100), "discount_out_of_range"),
    )


def coupon_issue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, secret: str = ""
) -> DataFrame:
    """Validate coupon requests and register a unique code for each valid one. Reruns return the same codes."""
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    requests = materialize(parse_coupon_requests(tables["service_requests"]))
    valid_requests = accepted_requests(requests).select(
        concat(lit("request:"), col("request_id")).alias("issued_for"),
        "request_id",
        CUSTOMER,
        TIER,
        F.round("discount_pct", 2).alias("discount_pct"),
        col("received_at").alias("created_at"),
    )
    with meanwhile(
        spark,
        lambda: store.set_aside(
            "coupon_requests", rejected_requests(requests), REQUEST_KEY
        ),
    ):
        return CouponRegistry(store, tables["retention_actions"], secret).issue(
            valid_requests
        )
