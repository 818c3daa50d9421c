"""Tests for GRU gradients and toxic passage detection in unseen documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from gaugeline.llm import gru, jobs
from gaugeline.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    index_by_id,
    documents,
    generate_words,
    table,
    with_extra_columns,
)

# Synthetic vocabularies that stand in for toxic and benign language.
TOXIC_WORDS = ["zyxxwq" + suffix for suffix in ("ad", "er", "ling", "o", "ish", "ster")]
BENIGN_WORDS = generate_words(0, 400)


def text(seed, length, toxic_words=()):
    rng = random.Random(seed)
    words = rng.choices(BENIGN_WORDS, k=length)
    for toxic_word in toxic_words:
        words.insert(rng.randrange(length), toxic_word)
    return " ".join(words)


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    toxic_flags = [doc_id % 4 == 0 for doc_id in range(240)]
    toxic_words_per_doc = [
        random.Random(n).sample(TOXIC_WORDS, 3 * is_toxic)
        for n, is_toxic in enumerate(toxic_flags)
    ]
    texts = [
        text(n, 20 + n % 70, toxic_words)
        for n, toxic_words in enumerate(toxic_words_per_doc)
    ]
    label_rows = [
        *enumerate(map(int, toxic_flags)),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (240, 1),
        (999, 0),
    ]
    docs_df = with_extra_columns(documents(spark, [*texts, None]), "label", "toxic")
    return fit_toxicity_model(
        docs_df, labels(spark, label_rows), window=32, stride=24, steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in gru.init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    targets = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss():
        logits = gru.compute_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    d_weights, d_inputs = gru.compute_gradients(weights, inputs, mask, targets)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_short_toxic_passage_anywhere_in_long_text(model):
    benign = text("calm", 20_000)
    toxic = text("rude", 10, TOXIC_WORDS[:3])
    texts = [
        benign,
        f"{toxic} {benign}",
        f"{benign} {toxic} {benign}",
        f"{benign} {toxic}",
    ]
    scores, word_offsets = model.predict(to_arrow_array(texts))
    assert (scores >= 0.5).tolist() == [False, True, True, True]
    assert word_offsets.to_pylist()[1:] == pytest.approx([0, 20_000, 20_000], abs=32)


def test_character_features_generalize_to_unseen_spellings(model):
    assert (
        model.predict(
            to_arrow_array([text(1, 20, ["ZYXXWQUM!", "zyxxwqy", "Zyxxwqette"])])
        )[0]
        > 0.5
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [text(1, 3), text(2, 500), text(3, 20, TOXIC_WORDS[:1])]
    unbatched_scores = [model.predict(to_arrow_array([doc]))[0][0] for doc in texts]
    assert model.predict(to_arrow_array(texts))[0] == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_scores_edge_case_texts(spark, model):
    docs_df = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    scored_df = score_toxicity(docs_df.union(docs_df), model)
    rows_by_id = index_by_id(scored_df)
    assert scored_df.count() == 2 * len(EDGE_CASE_TEXTS)
    assert [
        (rows_by_id[n]["score"], rows_by_id[n]["worst_word"]) for n in range(3)
    ] == [(0, None)] * 3
    assert all(0 <= row["score"] < 0.5 for row in rows_by_id.values())
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("known", [[], [(0, 0)]])
def test_predicts_benign_without_toxic_training_examples(spark, known):
    baseline_model = fit_toxicity_model(
        documents(spark, ["word"] * len(known)), labels(spark, known)
    )
    assert baseline_model.predict(to_arrow_array(["any words"]))[0] < 0.5


def test_held_out_documents_are_classified(spark, medium_dir):
    labels_df = jobs.read_table(spark, medium_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.6
