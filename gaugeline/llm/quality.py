"""Flag low-quality documents using two base rules and a decision list learned from labels.

Words are split on ASCII whitespace, and lines are split on line feeds.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from gaugeline.llm import arrays
from gaugeline.llm.decision_list import Rule, first_match, learn_rules
from gaugeline.llm.frames import stratified_sample, with_text_measures

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_punctuation": "ASCII punctuation characters",
    "n_digits": "ASCII digits",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words in capitals",
    "n_doubled_words": "words equal to the word before",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

_REPEAT_WINDOW = 5
_SYMBOLS = arrays.byte_lookup_table(b"#*$%&|<>")
_PUNCTUATION = arrays.byte_lookup_table(string.punctuation.encode())
_DIGITS = arrays.byte_lookup_table(string.digits.encode())


def _count_repeated_words(words: arrays.EncodedWords) -> dict[str, np.ndarray]:
    doc_indices = arrays.parent_indices(words.offsets)
    # Keys include the document index, so one pass over the batch finds each document's repeats.
    keys = arrays.mix64((doc_indices << 32 | words.codes).view(np.uint64) + 1)
    n_windows = max(len(keys) - _REPEAT_WINDOW + 1, 0)
    window_hashes = keys[:n_windows]
    for shift in range(1, _REPEAT_WINDOW):
        window_hashes = arrays.combine(window_hashes, keys[shift : shift + n_windows])
    codes, _ = arrays.factorize(window_hashes)
    is_repeated = np.bincount(codes)[codes] > 1
    in_repeated_window, equals_previous = np.zeros((2, len(keys)), bool)
    for shift in range(_REPEAT_WINDOW):
        in_repeated_window[shift : shift + n_windows] |= is_repeated
    equals_previous[1:] = keys[1:] == keys[:-1]
    return {
        "n_repeat_words": arrays.segment_sums(in_repeated_window, words.offsets),
        "n_doubled_words": arrays.segment_sums(equals_previous, words.offsets),
    }


def _lines(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    codes, unique_lines = arrays.factorize(lines.flatten())
    is_nonblank = arrays.matches_regex(unique_lines, r"[^\x20\x09-\x0D]")[codes]
    doc_indices = arrays.parent_indices(lines.offsets.to_numpy())[is_nonblank]
    line_keys = np.sort(doc_indices << 32 | codes[is_nonblank])
    duplicate_keys = line_keys[1:][line_keys[1:] == line_keys[:-1]]
    return {
        "n_lines": np.bincount(doc_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(duplicate_keys >> 32, minlength=len(texts)),
    }


def measure_texts(texts: pa.LargeStringArray) -> list[np.ndarray]:
    """Compute ``STATISTICS`` for a batch of texts, processing each distinct word once."""
    words = arrays.split_words(texts)
    data, offsets = arrays.to_utf8_buffers(words.vocabulary)
    word_stats = {
        "word_chars": pc.utf8_length(words.vocabulary).to_numpy(),
        "n_symbols": arrays.segment_sums(_SYMBOLS[data], offsets),
        "n_punctuation": arrays.segment_sums(_PUNCTUATION[data], offsets),
        "n_digits": arrays.segment_sums(_DIGITS[data], offsets),
        "n_letter_words": arrays.matches_regex(words.vocabulary, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary).to_numpy(
            zero_copy_only=False
        ),
    }
    stats = {
        name: arrays.segment_sums(values[words.codes], words.offsets)
        for name, values in word_stats.items()
    }
    stats |= (
        {"n_words": np.diff(words.offsets)}
        | _count_repeated_words(words)
        | _lines(texts)
    )
    return [stats[name] for name in STATISTICS]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``STATISTICS`` columns computed on the full ``text``; all 0 for null or empty text."""
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_text_measures(docs, lambda: measure_texts, schema)


def _feature_columns() -> dict[str, Column]:
    """Return the features available to rules, derived from :func:`text_statistics` columns."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbol_share": safe_divide("n_symbols", "word_chars"),
        "punctuation_share": safe_divide("n_punctuation", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "letter_word_share": safe_divide("n_letter_words", "n_words"),
        "upper_word_share": safe_divide("n_upper_words", "n_words"),
        "doubled_word_share": safe_divide("n_doubled_words", "n_words"),
        "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
        "dup_line_share": safe_divide("n_dup_lines", "n_lines"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "n_words": col("n_words"),
    }


def _fails_base_rules(min_words: int, max_repeat_percent: int) -> Column:
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 10_000,
    min_precision: float = 0.85,
    min_support: int = 5,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rejection rules. ``str(rule)`` gives a readable description.

    Returns an empty list unless both classes are present. Null and conflicting labels are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``quality``, which is 0 for a document to reject and 1 otherwise.
        sample_per_class: Maximum number of training documents per class. Only their statistics
            are collected to the driver.
        min_precision: Minimum fraction of a rule's matches in the sample that must be low quality.
        min_support: Minimum number of low-quality documents a rule must cover beyond earlier rules.
        max_conditions: Maximum number of conditions per rule.
        seed: Random seed for sampling and splitting.
    """
    sample = text_statistics(
        stratified_sample(docs, labels, "quality", sample_per_class, seed)
    )
    features = _feature_columns()
    table = sample.withColumns(features).select("doc_id", "label", *features).toArrow()
    table = table.sort_by("doc_id")
    feature_values = {name: table[name].to_numpy() for name in features}
    is_low_quality = table["label"].to_numpy() == 0
    return learn_rules(
        feature_values, is_low_quality, min_precision, min_support, max_conditions, seed
    )


def evaluate_quality(
    docs: DataFrame,
    rules: list[Rule],
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``failed_rule`` and ``kept``, without a shuffle.

    ``base_failed`` is true if a document has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated n-grams. ``failed_rule`` is the first matching
    rule in ``rules``, or null. ``kept`` is true if the document passes both checks.

    Null and empty texts fail because they have no words. All rows are returned, including
    duplicates, and empty input gives an empty result. Existing columns with the same names as the
    output columns are overwritten.
    """
    check_columns = {
        "base_failed": _fails_base_rules(min_words, max_repeat_percent),
        "failed_rule": first_match(rules, _feature_columns()),
    }
    passes_checks = ~col("base_failed") & col("failed_rule").isNull()
    return (
        text_statistics(docs)
        .withColumns(check_columns)
        .withColumn("kept", passes_checks)
    )
