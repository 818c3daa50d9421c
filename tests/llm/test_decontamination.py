"""Test benchmark leak detection against a dynamic-programming edit distance reference.

The benchmark items are synthetic and are deliberately corrupted before insertion into documents.
"""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import jobs
from gaugeline.llm.cgk import WalkHasher, find_best_match
from gaugeline.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    index_by_id,
    documents,
    generate_words,
    table,
    with_extra_columns,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["zz"], ["zz", words[pos]]])
    return words


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_vector_distances_are_exact(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


def test_cgk_walks_resynchronize_after_insertion():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 2**32, 201, np.uint32)
    embeddings = WalkHasher.draw(200, 100, rng).embed(
        np.array([symbols[1:], symbols[:-1]])
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).sum(axis=0)) < 20


def test_edited_items_are_found_at_the_target_recall():
    rng, config = random.Random(0), LeakSearchConfig()
    items = [generate_words(i, 8 + i) for i in range(57)]
    texts, expected = [], set()
    for doc_id in range(600):
        item = items[item_id := doc_id % len(items)]
        edited_item = apply_random_edits(
            item, config.edits(len(item)) + rng.choice([0, 0, 1]), rng
        )
        words = (
            generate_words(-doc_id, rng.choice([0, 30]))
            + edited_item
            + generate_words("x", rng.choice([0, 9]))
        )
        texts.append(" ".join(words))
        distance, end = reference_best_match(item, words)
        if distance <= config.edits(len(item)):
            expected.add((doc_id, item_id, len(item), distance, end))
    index = BenchmarkIndex(
        pa.table({"item_id": range(57), "text": map(" ".join, items)}), config
    )
    leaks = set(index.leaks(to_arrow_array(texts)))
    assert leaks <= expected
    assert len(leaks) >= config.recall * len(expected) > 400


def test_excerpt_of_long_item_is_found_at_any_offset():
    item = generate_words(0, 128)
    index = BenchmarkIndex(
        pa.table({"item_id": [7], "text": [" ".join(item)]}), LeakSearchConfig()
    )
    excerpts = [item[10:118], *(item[start : start + 64] for start in range(65))]
    leaks = index.leaks(
        to_arrow_array([" ".join(excerpt) for excerpt in [*excerpts, item[40:90]]])
    )
    assert list(leaks) == [(doc_id, 7, 64, 0, 64) for doc_id in range(len(excerpts))]


def test_short_items_require_exact_word_match():
    index = BenchmarkIndex(
        pa.table({"item_id": [7], "text": ["Who built Orbo?"]}), LeakSearchConfig()
    )
    texts = [
        "who built orbo",
        "So: WHO built Orbo? Who built Orbo",
        "who built",
        "orbo",
        "",
    ]
    assert list(index.leaks(to_arrow_array(texts))) == [
        (0, 7, 3, 0, 3),
        (1, 7, 3, 0, 4),
    ]
    assert not list(index.leaks(to_arrow_array(["who"])))


def test_handles_edge_case_documents_and_items_with_sharded_benchmark(spark):
    item, long_item, filler = (
        " ".join(generate_words(n, n)) for n in (20, 200, 100_000)
    )
    repetitive_item = "la " * 12
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, long_item),
        (None, repetitive_item),
        (5, "too short"),
    ]
    items += [(6, text) for text in EDGE_CASE_TEXTS[:-1]]
    reformatted_item = item.upper().replace(" ", ",\n")
    texts = [
        f"{filler} {reformatted_item}",
        long_item[:400],
        repetitive_item,
        "too short",
        filler,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_extra_columns(
        documents(spark, texts), "item_id", "edits", "contaminated"
    )
    docs_df = docs_df.union(docs_df)
    leaks_df = find_leaks(
        docs_df, benchmark(spark, items), LeakSearchConfig(shard_bytes=1000)
    )
    expected = [(0, 1, 20, 0, 100_020), (0, 2, 20, 0, 100_020)]
    expected += [(1, 3, 50, 0, 50), (2, None, 12, 0, 12)]
    expected += [(3, 5, 2, 0, 2), (8, 6, 2, 0, 2), (9, 6, 1, 0, 1)]
    expected += [(10, 6, 4, 0, 4)]
    assert_rows(leaks_df, expected * 2)
    contaminated_ids = [leak[0] for leak in expected]
    expected_flags = [
        (doc_id, doc_id in contaminated_ids) for doc_id in range(len(texts))
    ]
    assert_rows(
        contamination_report(docs_df, leaks_df).select("doc_id", "contaminated"),
        expected_flags * 2,
    )
    assert_rows(
        drop_contaminated(docs_df, leaks_df),
        to_tuples(docs_df.filter(~docs_df.doc_id.isin(contaminated_ids))),
    )


def test_empty_tables(spark):
    text = " ".join(generate_words(0, 20))
    assert find_leaks(documents(spark, [text]), benchmark(spark, [])).isEmpty()
    assert find_leaks(documents(spark, []), benchmark(spark, [(0, text)])).isEmpty()


def test_job_flags_all_verbatim_leaks_and_no_unrelated_documents(spark, medium_dir):
    items_by_text = index_by_id(jobs.read_table(spark, medium_dir, "benchmark"), "text")
    docs_by_id = index_by_id(jobs.read_table(spark, medium_dir, "documents"))
    flagged_ids = index_by_id(
        jobs.contamination(spark, medium_dir).filter("contaminated")
    ).keys()

    def find_docs_containing(snippets):
        return {
            doc_id
            for doc_id, doc in docs_by_id.items()
            if any(snippet in doc["text"] for snippet in snippets)
        }

    prefixes_and_suffixes = [
        snippet for item in items_by_text for snippet in (item[:30], item[-30:])
    ]
    assert (
        set()
        < find_docs_containing(items_by_text)
        <= flagged_ids
        <= find_docs_containing(prefixes_and_suffixes)
    )
