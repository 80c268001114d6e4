from __future__ import annotations

from random import Random

import pytest

from holdfast.errors import ConfigurationError
from holdfast.llm.quality import Rule, drop_low_quality, evaluate_quality
from holdfast.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def test_sample_corpus_matches_sql_without_python_udfs_or_shuffle(spark, corpus_dir):
    verdicts = quality_verdicts(spark, corpus_dir)
    assert not any(
        operator in physical_plan(verdicts)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert_matches_statement(
        verdicts.drop("kept", "failed_rules"), "quality_base_counts", corpus_dir
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_additional_rules_match_quality_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rates = collect_by_key(pass_rates_df, "quality", "avg(kept)")
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_counts_match_brute_force(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "é#\n", "\n", "\r\n"], k=size))
        for size in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        random_text(rng, 100_000, vocabulary=12),
    ]
    for row in evaluate_quality(make_documents(spark, texts)).collect():
        words = brute_force.split_words(row.text)
        lines = [
            line
            for line in (row.text or "").split("\n")
            if brute_force.split_words(line)
        ]
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words),
            len("".join(words)),
            str(words).count("#"),
        )
        assert (row.n_lines, row.n_dup_lines) == (
            len(lines),
            len(lines) - len(set(lines)),
        )
        assert row.n_repeat_words == sum(
            end - start for start, end in brute_force.repeated_spans([words], 5)[0]
        )


def test_default_rules_and_thresholds(spark):
    rng, phrase = Random(1), "one of two and three"
    # Synthetic examples of several kinds of low-quality text.
    expected = {
        random_text(rng, 10): [],
        random_text(rng, 9): ["too_short"],
        f"{phrase} {random_text(rng, 40)} {phrase}": [],
        f"{phrase} {random_text(rng, 39)} {phrase}": ["repeated_phrases"],
        "b c d e f g h i j k": ["word_length"],
        random_text(rng, 12) + "###": [],
        random_text(rng, 12) + "####": ["symbols"],
        random_text(rng, 12).replace(" ", "! "): ["exclamations"],
        random_text(rng, 49): [],
        random_text(rng, 50): ["few_stop_words"],
        random_text(rng, 30) + "\nagain" * 4: ["repeated_lines"],
        "".join(f"- the {random_text(rng, 5)}\n" for _ in range(10)): ["bullet_lines"],
        "".join(f"the {random_text(rng, 5)}...\n" for _ in range(10)): [
            "ellipsis_lines"
        ],
    }
    assert (
        collect_by_key(
            evaluate_quality(make_documents(spark, list(expected))),
            "text",
            "failed_rules",
        )
        == expected
    )


def test_custom_rules_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a b", "a b", "a b c", None], [1, 1, None, 2]),
        "kept",
        "row",
        "_record",
    )
    rules = [Rule("two_words", "n_words", at_least=2, at_most=2)]
    assert (
        drop_low_quality(docs, rules).collect()
        == [(1, "a b", "kept", "row", "_record")] * 2
    )
    assert evaluate_quality(docs, rules).filter("kept").count() == 2
    assert drop_low_quality(docs, []).count() == 4
    assert drop_low_quality(docs.limit(0)).collect() == []
    with pytest.raises(ConfigurationError, match="unknown count"):
        evaluate_quality(docs, [Rule("vowels", "n_vowels", at_least=1)])
