"""Test that source mixes get as close to their targets as possible using whole documents."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.llm import jobs, jobs_sql, mixing
from tests.compare import assert_rows, to_records, to_tuples
from tests.llm.corpus import assert_matches_sql_columns, table, with_extra_columns


def documents(spark, rows):
    return table(spark, rows, "doc_id long, source string, text string")


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_length, data):
    lengths, counts = np.array(list(counts_by_length.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = mixing.bounded_knapsack(
        lengths, counts, budget, np.random.default_rng(0)
    )
    totals = {lengths @ choice for choice in product(*(range(n + 1) for n in counts))}
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 20_001)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.01)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 1000, None: 0, "unweighted": 50}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    expected = {"a": 20, "b": 200, "c": 280, None: 0, "unweighted": 0}
    assert mixing.capped_targets(sizes, weights, 500, max_epochs=2) == expected


def test_sampling_equal_size_documents_is_exact_and_depends_only_on_seed(spark):
    sizes_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'hot' AS source", "7L AS size"
    )

    def sample_rows(df, seed):
        plan_df = mixing.plan_mix(df, {"hot": 1}, 7 * 1234, seed=seed)
        return set(to_tuples(plan_df.filter("copies = 1")))

    baseline = sample_rows(sizes_df, 0)
    assert len(baseline) == 1234
    assert (
        baseline == sample_rows(sizes_df.repartition(5), 0) != sample_rows(sizes_df, 1)
    )


def test_mix_handles_edge_case_rows(spark):
    rows = [(1, "a", None), (2, "a", ""), (3, "a", "w " * 60_000), (None, "é", "x y")]
    rows += [(6, "B", " "), (4, None, "x y z"), (4, None, "x y z")]
    docs_df = with_extra_columns(
        documents(spark, rows), "size", "copies", "epoch", "target"
    )
    plan_df = jobs.standard_mix(docs_df)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 60_000, 1),
        (None, 2, 2),
        (6, 0, 0),
        (4, 3, 2),
        (4, 3, 2),
    ]
    assert_rows(plan_df.select("doc_id", "size", "copies"), expected)
    mix_df = mixing.apply_mix(docs_df, plan_df)
    assert mix_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in to_records(mix_df)) == {3: 1, None: 2, 4: 4}


def test_empty_table_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mixing.apply_mix(docs_df, jobs.standard_mix(docs_df)).isEmpty()


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="sources"):
        mixing.source_sizes(
            spark.range(5).selectExpr("id AS source", "1 AS size"), max_sources=4
        )


def test_job_meets_every_word_count_target(spark, medium_dir):
    plan_df = jobs.source_mix(spark, medium_dir)
    assert_matches_sql_columns(plan_df, jobs_sql.DOCUMENT_AND_SOURCE_SIZES, medium_dir)
    assert plan_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    _, source_sizes, targets, sampled_sizes = zip(*to_tuples(totals_df))
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    assert sum(targets) == pytest.approx(1.5 * sum(source_sizes))
