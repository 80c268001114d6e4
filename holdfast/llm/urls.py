"""URL allow and block lists, matched by hash prefix with built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from holdfast.errors import InvalidDataError
from holdfast.llm.frames import salted_join, salt_bitmask, require, with_struct_fields
from holdfast.operators.frames import constants
from holdfast.operators.joins import broadcast_if_small

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _labels(host: str) -> Column:
    return split(host, r"\.")


def _url_digest(host: str, path: str) -> Column:
    # A question mark ends the host, because neither part of a URL can hold one.
    return unhex(sha2(concat_ws("?", host, path), 256))


def parse_host_and_path(url: Column) -> Column:
    """The struct of a URL's `host`, with A-Z in lower case, and `path`; both empty without `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return constants({"host": _lower_ascii(host), "path": path})


def _hashed_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    tidy = rules.filter(col("host") != "").select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    precedence = {
        "length": length(rule),
        "host": length("host"),
        "verdict": col("verdict"),
        "rule": rule,
    }
    return tidy.distinct().select(
        substring(_url_digest("host", "path"), 1, prefix_bytes).alias("prefix"),
        _url_digest("host", "path").alias("rule_digest"),
        F.size(_labels("host")).alias("n_labels"),
        length("path").alias("path_length"),
        constants(precedence).alias("precedence"),
    )


def _candidate_digests(
    locations: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """The digest of each host suffix with each path prefix, as far as some rule has one of that size."""

    def up_to(sizes: list[int], most: Column) -> Column:
        return F.filter(lit(sizes).cast("array<int>"), lambda size: size <= most)

    suffixes = transform(
        up_to(label_counts, F.size(_labels("host"))),
        lambda n: array_join(F.slice(_labels("host"), -n, n), "."),
    )
    prefixes = transform(up_to(path_lengths, length("path")), lambda n: left("path", n))
    expanded = locations.withColumn("suffix", explode(suffixes)).withColumn(
        "start", explode(prefixes)
    )
    return expanded.select(
        *locations.columns, _url_digest("suffix", "start").alias("digest")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the `rule` that decides it, and the `verdict`.

    `rules` has `host`, `path` and `verdict` and may be of any size. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Each distinct location is expanded into
    its host suffixes and path prefixes; these meet the rules on the first `prefix_bytes` of their
    SHA-256, and the full digest confirms a match. The longest rule wins, then the one with the
    longer host, then `block`. Without a match, as for a null URL, the rule is null and the
    verdict is `default`.

    A rule without a host fits nothing, one without a path fits every path, and an unknown verdict
    is an error. Repeated pages stay, either table may be empty, and other columns are kept unless
    a new column has their name. They pass through a join, so leave out large ones such as HTML.
    """
    require(default in VERDICTS, f"the default verdict must be one of {VERDICTS}")
    require(1 <= prefix_bytes <= 32, "a hash prefix has 1 to 32 bytes")
    hashed = broadcast_if_small(_hashed_rules(rules, prefix_bytes))
    known = coalesce(col("precedence.verdict").isin(*VERDICTS), lit(False))
    # Rules of n different lengths take n²/2 characters, so these two sets stay small.
    label_counts, path_lengths, unknown_n = hashed.agg(
        collect_set("n_labels"), collect_set("path_length"), count_if(~known)
    ).first()
    if unknown_n:
        raise InvalidDataError(
            f"{unknown_n} URL rules have a verdict other than {VERDICTS}"
        )

    located = with_struct_fields(
        pages.drop("rule", "verdict"), parse_host_and_path(col("url"))
    )
    spread = ["page_id"] if "page_id" in pages.columns else ["url"]
    locations = located.groupBy("host", "path").agg(salt_bitmask(*spread))
    decided = (
        _candidate_digests(locations, label_counts, path_lengths)
        .join(hashed, substring("digest", 1, prefix_bytes) == col("prefix"))
        .groupBy(*locations.columns)
        .agg(
            F.max(when(col("digest") == col("rule_digest"), col("precedence"))).alias(
                "best"
            )
        )
        .select(*locations.columns, "best.rule", "best.verdict")
    )
    judged = salted_join(located, decided, ["host", "path"], spread, "left")
    return judged.withColumn("verdict", coalesce("verdict", lit(default)))
