"""Identify languages using prediction by partial matching (Cleary and Witten 1984; Moffat 1990).

Each language has a static PPM context tree, built from byte n-gram counts that Spark aggregates
over all training texts. A text is assigned the language whose tree encodes it in the fewest bits.

Each byte n-gram (a "run") is packed into one integer: a leading 1 followed by its bytes, with the
most recent byte least significant. Shifting out that byte gives the n-gram's context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, log2, shiftright

from gaugeline.llm.arrays import (
    batch_by_bytes,
    factorize,
    matches_regex,
    segment_sums,
    to_utf8_buffers,
)
from gaugeline.llm.frames import releasing_memory, with_text_measures
from gaugeline.sources.scratch import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is safe to use as a start-of-text sentinel.
_START = 0xFF
_PADDING = 7
_BATCH_BYTES = 1 << 21
# Code lengths are summed as fixed-point integers so that results don't depend on batching.
_UNITS_PER_BIT = 1 << 24


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _find(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries


class ContextTree:
    """Static byte n-gram statistics for one language.

    Args:
        ngrams: Sorted, packed n-grams of 1 to ``order + 1`` bytes. Must include all their suffixes.
        counts: Occurrence count of each n-gram.
        weights: For each n-gram, its context's total count plus escape count before pruning.
        order: Maximum context length in bytes.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, weights: np.ndarray, order: int
    ):
        self.runs = ngrams
        self.counts = counts
        self.order = order
        self.contexts, starts, self.kinds = np.unique(
            ngrams >> 8, True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts)
        # Pruned probability mass goes to the escape, so retained n-grams keep their probability.
        self.pruned = weights[starts] - self.totals - self.kinds
        parent_counts = np.zeros_like(counts)
        for length in range(2, order + 2):
            mask = ngrams >> 8 * length == 1
            parent_counts[mask] = counts[
                np.searchsorted(ngrams, _ngram_suffix(ngrams[mask], length - 1))
            ]
        # After an escape, bytes seen in this context are excluded from the next shorter context.
        self.ruled_out = np.add.reduceat(parent_counts, starts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte (escape method C, full exclusion)."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = excluded_symbols = 0
        for length in range(self.order + 1, 0, -1):
            suffix = _ngram_suffix(ngrams[pending], length)
            node, has_context = _find(self.contexts, suffix >> 8)
            leaf, has_byte = _find(self.runs, suffix)
            escapes = self.kinds[node] - excluded_symbols + self.pruned[node]
            total = self.totals[node] - excluded_count + escapes
            symbol_count = np.where(has_byte, self.counts[leaf], escapes)
            is_coded = has_context & (escapes > 0)
            bits[pending[is_coded]] += np.log2(total[is_coded] / symbol_count[is_coded])
            pending = pending[~has_byte]
            node = node[~has_byte]
            has_context = has_context[~has_byte]
            excluded_count = has_context * self.ruled_out[node]
            excluded_symbols = has_context * self.kinds[node]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


def _iter_byte_ngrams(
    texts: pa.LargeStringArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of packed byte n-grams, with the text offsets within each chunk.

    N-grams that end in the start sentinel are padding between texts.
    """
    data, offsets = to_utf8_buffers(texts)
    padded = np.insert(data, np.repeat(offsets, _PADDING), _START)
    windows = np.ndarray(len(padded) - _PADDING, ">i8", padded, strides=(1,))
    offsets = offsets + _PADDING * np.arange(len(offsets))
    for start in range(0, len(windows), 2 * _BATCH_BYTES):
        chunk = windows[start : start + 2 * _BATCH_BYTES]
        yield _ngram_suffix(chunk, order + 1), (offsets - start).clip(0, len(chunk))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the total code length in bits for each language (rows) and text (columns)."""
        units = np.zeros((len(self.trees), len(texts)), np.int64)
        for ngrams, offsets in _iter_byte_ngrams(texts, self.order):
            codes, distinct = factorize(ngrams)
            # Lookups are several times faster on sorted n-grams.
            sort_idx = np.argsort(distinct)
            distinct = distinct.to_numpy()[sort_idx]
            costs = np.empty(len(sort_idx), np.int64)
            scale = _UNITS_PER_BIT * (distinct & 0xFF != _START)
            for total, tree in zip(units, self.trees.values()):
                costs[sort_idx] = np.rint(tree.bits(distinct) * scale)
                total += segment_sums(costs.take(codes), offsets)
        return units / _UNITS_PER_BIT

    def predict(self, texts: pa.LargeStringArray) -> list[np.ndarray | pa.Array]:
        """Return the predicted language, its probability and the bits per byte for each text."""
        languages = pa.array([UNDETERMINED, *self.trees])
        best_idx = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        scorable = matches_regex(texts, r"\pL") & bool(self.trees)
        if scorable.any():
            bits = self.code_lengths(texts)[:, scorable]
            best_idx[scorable] = 1 + bits.argmin(axis=0)
            score[scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[scorable] = (
                bits.min(axis=0) / np.diff(to_utf8_buffers(texts)[1])[scorable]
            )
        return [
            languages.take(best_idx),
            score,
            pa.array(bits_per_byte, mask=~scorable),
        ]


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for texts in batch_by_bytes(language_texts, _BATCH_BYTES):
                for ngrams, _ in _iter_byte_ngrams(texts, order):
                    distinct, counts = pc.value_counts(ngrams).flatten()
                    columns = [pa.repeat(language, len(counts)), distinct, counts]
                    yield pa.record_batch(columns, ["lang", "run", "n"])


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of 1 to ``order + 1`` bytes for each language."""
    count_fn = releasing_memory(partial(_count_batch_ngrams, order=order))
    max_order_counts = (
        examples.mapInArrow(count_fn, "lang string, run long, n long")
        .filter(col("run") % 256 != _START)
        .groupBy("lang", "run")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = [
        col("run") % 256**length + 256**length for length in range(1, order + 2)
    ]
    exploded = max_order_counts.select(
        "lang", explode(array(*suffixes)).alias("run"), "n"
    )
    return exploded.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _keep_most_frequent(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Prune each language at the lowest count cutoff leaving at most ``max_per_language`` n-grams.

    A suffix is at least as frequent as its n-gram, so the result is still a tree. The cutoff comes
    from a histogram, which avoids sorting all of a language's n-grams in a single task.
    """
    bucketed = counts.withColumn("grade", floor(8 * log2("n")))
    window_spec = Window.partitionBy("lang").orderBy(desc("grade"))
    histogram = bucketed.groupBy("lang", "grade").count()
    cumulative_counts = histogram.withColumn("size", F.sum("count").over(window_spec))
    top_buckets = cumulative_counts.filter(col("size") <= max_per_language)
    return bucketed.join(top_buckets, ["lang", "grade"], "left_semi").drop("grade")


def fit_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Fit one context tree per ``lang`` from the byte n-grams in ``text``.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. With
    no training text, the model has no languages.

    Args:
        docs: Training documents, read in a single full scan.
        order: Maximum context length in bytes, from 0 to 6.
        max_nodes: Maximum model size, split evenly across languages. A tree over its budget is
            pruned of its rarest n-grams and escapes to shorter contexts for them. Totals and
            escape counts are computed before pruning, so the code length is exact for any byte
            whose longest n-gram is retained.
    """
    if not 0 <= order < _PADDING:
        raise ValueError(f"order must be from 0 to {_PADDING - 1}")
    examples = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    counts = materialize(_count_ngrams(examples, order))
    n_languages = counts.select("lang").distinct().count()
    counts = counts.withColumn("context", shiftright("run", 8))
    weights = counts.groupBy("lang", "context").agg(F.sum(col("n") + 1).alias("weight"))
    top_ngrams = _keep_most_frequent(counts, max_nodes // max(n_languages, 1))
    nodes = top_ngrams.join(weights.hint("merge"), ["lang", "context"]).drop("context")
    nodes = nodes.toArrow().sort_by("run")
    trees = {}
    for language in sorted(pc.unique(nodes["lang"]).to_pylist()):
        language_nodes = nodes.filter(pc.field("lang") == language)
        columns = (language_nodes[name].to_numpy() for name in ("run", "n", "weight"))
        trees[language] = ContextTree(*columns, order)
    return LanguageModel(trees, order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` from the full ``text``, without a shuffle.

    ``score`` is the posterior probability of ``lang_pred`` under a uniform prior over the model's
    languages. ``bits_per_byte`` measures absolute fit: above 8 is worse than no compression. Ties
    are broken by language name.

    Texts that are null or contain no letters get ``und``, 0 and null, as do all texts if the model
    has no languages. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns with the same names as the three outputs are replaced.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_text_measures(docs, lambda: model.predict, schema, _BATCH_BYTES)
