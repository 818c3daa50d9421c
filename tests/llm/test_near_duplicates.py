"""Test near-duplicate clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import crowds, frames, jobs, jobs_sql
from gaugeline.llm.crowds import CandidateLinker
from gaugeline.llm.near_duplicates import (
    MinMaxHasher,
    drop_near_duplicates,
    near_duplicate_groups,
)
from gaugeline.llm.shingle_sets import shingle_sets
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


def brute_force_clusters(texts, width, threshold_pct):
    doc_shingles = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        doc_shingles.append({tuple(words[start : start + width]) for start in starts})
    roots = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(doc_shingles), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(doc_shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicates(seed, count, max_edits):
    """Generate chains of near duplicates, each replacing a few words of an earlier text."""
    rng = random.Random(seed)
    versions = [generate_words(seed, 120)]
    for i in range(count):
        words = list(rng.choice(versions))
        for pos in rng.sample(range(len(words)), rng.randint(0, max_edits)):
            words[pos] = f"new{i}"
        versions.append(words)
    return list(map(" ".join, rng.sample(versions, len(versions))))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(2**63, size=1500).astype(np.uint64)
    hasher = MinMaxHasher(threshold=0.5, band_rows=6, miss_rate=1e-6, seed=0)
    matches = hasher.signature(shingles[:1200]) == hasher.signature(shingles[300:])
    assert matches.reshape(2, -1).mean(axis=1) == pytest.approx([0.6, 0.6], abs=0.03)


@pytest.mark.parametrize("tile_docs, broadcast_rows", [(512, 1000), (2, 0)])
def test_clusters_match_brute_force_across_tile_and_broadcast_limits(
    spark, monkeypatch, tile_docs, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    boilerplate_texts = [
        " ".join(generate_words("stock", 100) + generate_words(n, 3 + n))
        for n in range(25)
    ]
    long_doc = generate_words("long", 30_000)
    texts = [
        *generate_near_duplicates(1, 70, 5),
        *boilerplate_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "É",
        "a b c",
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:-500]),
        " ".join(long_doc[:15_000] + generate_words(0, 15_000)),
    ]
    clusters_df = near_duplicate_groups(
        documents(spark, texts), 3, 0.85, tile_docs=tile_docs
    )
    assert_rows(clusters_df, brute_force_clusters(texts, 3, 85))


def test_clusters_sharing_boilerplate_are_not_compared_with_each_other(
    spark, monkeypatch
):
    boilerplate = generate_words("stock", 120)
    tile_row_counts = []
    original_connect = CandidateLinker._connect
    cluster_sizes = [30, 30, *[2] * 30]
    texts = [
        " ".join([*boilerplate, *generate_words(cluster_id, 20), f"copy{copy}"])
        for cluster_id, size in enumerate(cluster_sizes)
        for copy in range(size)
    ]
    # This document is similar to both of the last two clusters, so it merges them.
    texts.append(
        " ".join(boilerplate + generate_words(30, 20) + generate_words(31, 20))
    )

    def connect_spy(linker, tiles):
        tile_row_counts.append(tiles.count())
        return original_connect(linker, tiles)

    monkeypatch.setattr(CandidateLinker, "_connect", connect_spy)
    clusters_df = near_duplicate_groups(documents(spark, texts), 3, 0.8, tile_docs=2)
    assert_rows(clusters_df, brute_force_clusters(texts, 3, 80))
    first_pass_count, second_pass_count = tile_row_counts
    assert second_pass_count < first_pass_count


def test_similarity_threshold_is_inclusive(spark):
    first = generate_words(1, 24)
    second = generate_words(2, 24)
    texts = map(" ".join, [first, first[:20], second, second[:19]])
    clusters_df = near_duplicate_groups(
        with_extra_columns(documents(spark, texts), "root", "kept", "digest")
    )
    assert_rows(
        clusters_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_removes_duplicate_texts_and_duplicate_rows(spark):
    rows = [(5, "same"), (5, "same"), (9, "SAME"), (None, "same"), (3, None), (4, None)]
    docs_df = with_extra_columns(
        table(spark, rows, "doc_id long, text string"), "kept", "count", "row"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(5,), (None,), (3,), (4,)])


def test_empty_table_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    clusters_df = jobs.near_duplicates(spark, medium_dir)
    assert_matches_sql_columns(clusters_df, jobs_sql.NEAR_DUPLICATE_GROUPS, medium_dir)


@pytest.mark.parametrize("merged_bytes", [1, 200, 1 << 20])
def test_shingle_owner_ranges_are_independent_of_merge_buffer_size(
    monkeypatch, merged_bytes
):
    monkeypatch.setattr(crowds, "_MERGED_BYTES", merged_bytes)
    rng = random.Random(0)
    texts = [
        "",
        *(" ".join(rng.choices("abcdef", k=rng.randrange(30))) for _ in range(40)),
    ]
    owners = rng.sample(range(-100, 100), len(texts))
    expected, actual = {}, {}
    for owner, shingles in zip(owners, shingle_sets(to_arrow_array(texts), 3)):
        for shingle in shingles.view(np.int64).tolist():
            expected.setdefault(shingle, []).append(owner)
    for batch in crowds.span_owners(
        [pa.record_batch({"text": texts, "owner": owners})], 3
    ):
        for row in batch.to_pylist():
            actual.setdefault(row["shingle"], []).extend([row["owner"], row["last"]])

    def get_owner_ranges(owners_by_shingle):
        return {
            shingle: (min(ids), max(ids)) for shingle, ids in owners_by_shingle.items()
        }

    assert get_owner_ranges(actual) == get_owner_ranges(expected)
