"""Token counts over split texts match each tokenizer library's count for the full text."""

import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from gaugeline.llm import jobs
from gaugeline.llm.token_counts import TokenCounter, count_tokens
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    documents,
    generate_words,
    with_extra_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
SPACES = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "▁"]
TEXT_FRAGMENTS = [
    "the",
    "'s",
    "12",
    ".",
    "é",
    "\u0301",
    "Σ",
    "мир",
    "中",
    "😀",
    "<|endoftext|>",
    "<s>",
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    if name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: len(tokenizer.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_preserves_token_counts(name):
    counter = TokenCounter(
        get_tokenizer_path(name).suffix, get_tokenizer_path(name).read_bytes()
    )

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(SPACES + TEXT_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_counts_match(texts):
        assert counter(to_arrow_array(texts))[1].tolist() == list(
            map(library(name), texts)
        )

    assert_counts_match()


def test_tokens_spanning_spaces_are_not_split():
    vocabulary = {"q": 0, " ": 1, "z": 2, "q ": 3, "q z": 4}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("q", " "), ("q ", "z")]))
    tokenizer.enable_truncation(1)
    assert TokenCounter(".json", tokenizer.to_str().encode())(
        to_arrow_array(["q zq z"])
    )[1] == [2]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(generate_words(0, 20_000))]
    counts_df = count_tokens(
        with_extra_columns(documents(spark, texts), "n_tokens"), name, batch_bytes=999
    )
    expected = [
        (text, len((text or "").encode()), library(name)(text)) for text in texts
    ]
    assert_rows(counts_df.select("text", "n_bytes", "n_tokens"), expected)


def test_accepts_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_FILES[0]).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.txt")


def test_job_matches_reference_tokenizer(spark, medium_dir):
    docs = to_tuples(
        jobs.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    counts = [
        (doc_id, len(text.encode()), library(TOKENIZER_FILES[0])(text))
        for doc_id, text in docs
    ]
    assert_rows(
        jobs.token_counts(spark, medium_dir), [(*row, row[2] > 1024) for row in counts]
    )
