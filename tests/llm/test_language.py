"""Test code lengths against a byte-by-byte reference, and language identification on unseen text."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gaugeline.llm import jobs, language
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    index_by_id,
    documents,
    table,
    with_extra_columns,
)

# Synthetic training texts.
EXAMPLES = [
    ("en", "the cat and the other cats then sat on the mat"),
    ("en", "there they are"),
    ("en", "there they are"),
    ("de", "die größte Katze schläft über der Küche und die anderen nicht"),
]


def fit(spark, examples, **options):
    docs_df = table(spark, examples, "lang string, text string")
    return language.fit_language_model(docs_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*EXAMPLES, (None, "zzz"), ("fr", None), ("es", "")], order=3)


def reference_bits(training_texts, text, order):
    def get_context_byte_pairs(string):
        data = b"\xff" * order + string.encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in context_counts[context[start:]].items()
                if b not in excluded
            }
            if counts:
                bits -= log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_across_batch_boundaries(model, monkeypatch):
    monkeypatch.setattr(language, "_BATCH_BYTES", 11)
    texts = ["the cat", "", "größer then 😀", "q", "there they are " * 40]
    assert list(model.trees) == ["de", "en"]
    for model_lang, actual in zip(
        model.trees, model.code_lengths(to_arrow_array(texts))
    ):
        training_texts = [text for lang, text in EXAMPLES if lang == model_lang]
        assert actual == pytest.approx(
            [reference_bits(training_texts, text, 3) for text in texts]
        )


def test_pruned_tree_probabilities_sum_to_one(spark):
    pruned_model = fit(spark, EXAMPLES, order=3, max_nodes=120)
    for tree in pruned_model.trees.values():
        assert 0 < len(tree.runs) <= 60
        for context in (b"the", b"die", b"qqq"):
            ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_ngrams(spark):
    examples = [("en", "abc " * 50 + "abd abe abf abg")]
    full_tree, pruned_tree = (
        fit(spark, examples, order=2, max_nodes=n).trees["en"] for n in (1000, 12)
    )
    trigrams = pruned_tree.runs[pruned_tree.runs >> 24 == 1]
    assert len(trigrams) == 4 and len(pruned_tree.runs) < len(full_tree.runs)
    assert pruned_tree.bits(trigrams) == pytest.approx(full_tree.bits(trigrams))


def test_handles_edge_case_and_mixed_language_texts(spark, model):
    mixed_text = "the cats sat " * 100 + "die Katze schläft " * 50_000
    docs_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, mixed_text]), "score", "lang_pred"
    )
    predictions_df = language.identify_language(docs_df.union(docs_df), model)
    predictions = index_by_id(predictions_df)
    assert predictions_df.count() == 2 * len(predictions)
    assert [
        doc_id
        for doc_id, row in predictions.items()
        if (row["lang_pred"], row["score"]) == ("und", 0)
    ] == [
        *range(4),
        6,
    ]
    assert (
        predictions[8]["lang_pred"],
        predictions[8]["score"],
        predictions[8]["odd.name"],
    ) == ("de", 1, "clutter")


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = fit(spark, [("b", "same"), ("a", "same")])
    predictions_df = language.identify_language(documents(spark, ["some"]), tied_model)
    assert_rows(predictions_df.select("lang_pred", "score"), [("a", 0.5)])


def test_empty_tables(spark, model):
    assert language.identify_language(documents(spark, []), model).isEmpty()
    predictions_df = language.identify_language(
        documents(spark, ["word"]), fit(spark, [])
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_held_out_documents_are_identified(spark, medium_dir):
    labeled_df = jobs.read_table(spark, medium_dir, "documents")
    held_out_df = (
        jobs.languages(spark, medium_dir).filter("held_out").join(labeled_df, "doc_id")
    )
    assert held_out_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98
