"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat_ws,
    explode_outer,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.frames import require, with_struct_fields
from holdfast.llm.words import WORD_PATTERN
from holdfast.operators.frames import constants

REPEAT_WINDOW = 5
_FEW_HASHES = 32

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_repeat_words",
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on with as be by are this at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur pas au avec
    el y los las se del por con no una su para es al lo""".split()
)


class Rule(NamedTuple):
    """Inclusive bounds on a count, or on that count as a percentage of the count `per`.

    The rule is skipped for texts with fewer than `from_words` words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=20),
)

STANDARD_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=200, at_most=1500),
    Rule("symbols", "n_symbols", per="n_words", at_most=25),
    Rule("exclamations", "n_exclamations", per="n_words", at_most=50),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=2, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90, from_words=50),
    Rule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=30, from_words=50
    ),
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def _count_duplicates(values: Column) -> Column:
    return _bind_once(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _combine_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each element and the element `offset` positions later (null past the end)."""
    return _bind_once(
        values, lambda arr: zip_with(arr, F.slice(arr, offset + 1, size(arr)), combine)
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling the hashed width."""
    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = _combine_with_offset(
            hashes, step, lambda left, right: xxhash64(left, right)
        )
        width = width + step
    return hashes


def _candidate_repeat_starts(hashes: Column) -> Column:
    """Return start positions of windows with a duplicate hash, or all positions if the lookups would cost more."""

    def find_starts(duplicate_hashes: Column) -> Column:
        def start_if_candidate(window_hash: Column, start: Column) -> Column:
            return when(
                (size(duplicate_hashes) > _FEW_HASHES)
                | array_contains(duplicate_hashes, window_hash),
                start,
            )

        return array_compact(array_distinct(transform(hashes, start_if_candidate)))

    return _bind_once(
        array_distinct(
            _combine_with_offset(sort_array(hashes), 1, lambda a, b: when(a == b, a))
        ),
        find_starts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a window that occurs at least twice. Partial trailing windows never match."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return item["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_window_struct(start: Column) -> Column:
        return constants(
            {
                "window": concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)),
                "start": start,
            }
        )

    def count_from_hashes(hashes: Column) -> Column:
        sorted_windows = sort_array(
            transform(_candidate_repeat_starts(hashes), build_window_struct)
        )
        # Hashes are only a prefilter. Duplicates are confirmed by comparing the actual words.
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            _bind_once(
                _bind_once(sorted_windows, find_repeated_starts), count_covered_words
            )
        )

    return _bind_once(_window_hashes(words), count_from_hashes)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all `COUNTS` metrics for a non-null text."""
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return constants({name: metrics[name].cast("bigint") for name in COUNTS})

    return _bind_once(
        words,
        lambda all_words: _bind_once(
            lines, lambda all_lines: compute_counts(all_words, all_lines)
        ),
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    # Cross-multiply to keep integer percentages exact and avoid special-casing a zero denominator.
    numerator, denominator = (
        (counts[rule.count] * 100, counts[rule.per])
        if rule.per
        else (counts[rule.count], lit(1))
    )
    too_low = (
        lit(False) if rule.at_least is None else numerator < denominator * rule.at_least
    )
    too_high = (
        lit(False) if rule.at_most is None else numerator > denominator * rule.at_most
    )
    return (counts["n_words"] >= rule.from_words) & (too_low | too_high)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add all `COUNTS` metrics for each full `text`, the names of its `failed_rules`, and a `kept` flag.

    Lines are split on line feeds and counted only if they contain a word. A null text is treated as
    empty, so all its counts are 0. Bounds are inclusive. Rows are evaluated independently, so
    duplicates are preserved and empty input gives empty output. Existing columns are kept unless an
    output column has the same name. Does not shuffle or run Python on the executors.
    """
    for rule in rules:
        require(
            {rule.count, rule.per or rule.count} <= set(COUNTS),
            f"the rule {rule.name} names an unknown count",
        )

    def apply_rules(counts: Column) -> Column:
        violations = array(
            *[when(_violates_rule(rule, counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = array_compact(violations)
        metrics = {name: counts[name] for name in COUNTS}
        return constants(
            {**metrics, "failed_rules": failed_rules, "kept": size(failed_rules) == 0}
        )

    text = make_valid_utf8(coalesce("text", lit("")))
    # Exploding a single-element array stops Spark from inlining the whole expression into downstream filters.
    return with_struct_fields(
        docs,
        explode_outer(transform(array(text_counts(text, stop_words)), apply_rules)),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input columns."""
    evaluated = evaluate_quality(
        docs.select("text", struct("*").alias("row")), rules, stop_words
    )
    return evaluated.filter("kept").select("row.*")
