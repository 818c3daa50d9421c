"""Test text statistics against plain Python counts, and learned rules on held-out examples."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from gaugeline.llm import jobs, jobs_sql, quality
from gaugeline.llm.decision_list import Condition, Rule, learn_rules
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_columns,
    to_arrow_array,
    documents,
    generate_words,
    table,
    with_extra_columns,
    words_of,
)

REPETITIVE_TEXTS = st.lists(st.sampled_from(["a ", "a\n", "É# ", "\n", "\r"])).map(
    "".join
)


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1))
def test_statistics_match_reference_counts(texts):
    stats = dict(
        zip(quality.STATISTICS, quality.measure_texts(to_arrow_array(texts * 2)))
    )
    for i, text in enumerate(texts * 2):
        words, lines = words_of(text), list(filter(words_of, text.split("\n")))
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": text.count("#"),
            "n_upper_words": sum(map(str.isupper, words)),
            "n_doubled_words": sum(map(str.__eq__, words, words[1:])),
            "n_repeat_words": len(repeated_positions),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
        }
        assert {name: stats[name][i] for name in expected} == expected


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples():
        x = dict(zip("abcd", rng.random((4, 3000))))
        return x, (x["a"] > 0.8) | (x["b"] <= 0.3) & (x["c"] > 0.5)

    train_features, train_labels = generate_examples()
    rules = learn_rules(
        train_features, train_labels ^ (rng.random(3000) < 0.03), 0.85, 10, 4, seed=0
    )
    test_features, test_labels = generate_examples()
    assert len(rules) <= 4
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.98


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000)))) | {"constant": np.ones(3000)}
    assert learn_rules(features, rng.random(3000) < 0.3, 0.85, 5, 4, seed=0) == []


def test_enforces_base_thresholds_and_reports_first_failed_learned_rule(spark):
    rules = [
        Rule((Condition(name, True, 0.5),))
        for name in ("symbol_share", "punctuation_share")
    ]
    repeated_ngram = generate_words(1, 5) * 2
    cases = [
        *((text, True, False) for text in EDGE_CASE_TEXTS),
        (" ".join(generate_words(0, 9)), True, False),
        (" ".join(generate_words(0, 10)), False, True),
        (" ".join(repeated_ngram + generate_words(0, 39)), True, False),
        (" ".join(repeated_ngram + generate_words(0, 40)), False, True),
        (" ".join(generate_words(0, 100_000)), False, True),
        (" ".join(generate_words(0, 20, "#$%")), False, False),
    ]
    docs_df = with_extra_columns(
        documents(spark, [case[0] for case in cases]), "kept", "n_words"
    )
    evaluated_df = quality.evaluate_quality(docs_df.union(docs_df), rules)
    assert_rows(evaluated_df.select("text", "base_failed", "kept"), cases * 2)
    assert_rows(
        evaluated_df.select("failed_rule").distinct(),
        [(None,), ("symbol_share > 0.5",)],
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [])
    assert (
        quality.fit_quality_rules(docs_df, table(spark, [], "doc_id long, quality int"))
        == []
    )
    assert quality.evaluate_quality(docs_df, []).isEmpty()


def test_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    rules = quality.fit_quality_rules(docs_df, labels_df.filter(~is_held_out))
    evaluated_df = quality.evaluate_quality(docs_df.filter(is_held_out), rules).join(
        labels_df, "doc_id"
    )
    accuracy_df = evaluated_df.filter("NOT base_failed").agg(
        expr("avg(int(int(kept) = quality))")
    )
    assert accuracy_df.first()[0] > 0.95


def test_job_matches_reference_sql(spark, medium_dir):
    evaluated_df = jobs.quality_verdicts(spark, medium_dir)
    assert_matches_sql_columns(evaluated_df, jobs_sql.BASE_QUALITY, medium_dir)
