"""Test the flat-array helpers against plain Python on arbitrary text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import arrays
from tests.llm.corpus import to_arrow_array, words_of

TEXTS = st.lists(st.text("ab é\n\t\x00\u00a0😀", max_size=20), max_size=6)


def decode_words(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_respects_text_boundaries(texts):
    sliced = to_arrow_array(["skipped", *texts])[1:]
    expected = list(map(words_of, texts))
    assert decode_words(arrays.split_words(sliced)) == expected
    assert arrays.count_words(sliced).tolist() == list(map(len, expected))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_batching_preserves_texts_and_respects_byte_limit(texts, max_bytes):
    batches = [
        batch.to_pylist()
        for batch in arrays.batch_by_bytes(
            pa.array([None, *texts], "string"), max_bytes
        )
    ]
    assert sum(batches, []) == ["", *texts]
    assert all(
        len(batch) == 1 or len("".join(batch).encode()) <= max_bytes
        for batch in batches
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = arrays.split_normalized_words(
        to_arrow_array(["“Ça\u00a0VA”—x1, 中文!", "..."])
    )
    assert decode_words(words) == [["ça", "va", "x1", "中", "文"], []]
