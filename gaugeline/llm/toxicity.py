"""Score toxicity with a bidirectional GRU over word and character features.

A text's score is the maximum over its sliding windows, so a short toxic passage is not diluted by
a long document. Labels are document-level, so training also uses the highest-scoring window.

Each word is represented both by itself and by its character n-grams, which generalize to unseen
spellings. Both are hashed into *features*. Each feature has a learned embedding and an *evidence*
score: a smoothed target encoding of its association with toxic documents. This lets the network
learn from a few hundred documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from gaugeline.llm import arrays, gru
from gaugeline.llm.frames import stratified_sample, with_text_measures
from gaugeline.sources.scratch import materialize

_N_FEATURES = 1 << 21
_N_EMBEDDINGS = 1 << 17
_EMBEDDING_WIDTH = 4
_GRAM_BYTES = 3, 5, 7
# Input layout: bias term, word evidence, max n-gram evidence, word embedding, n-gram embedding.
_WORD_PART = slice(3, 3 + _EMBEDDING_WIDTH)
_CHARACTER_PART = slice(_WORD_PART.stop, _WORD_PART.stop + _EMBEDDING_WIDTH)
_INPUT_WIDTH = _CHARACTER_PART.stop

# Evidence is smoothed with this pseudo-count of neutral occurrences, then scaled.
_PRIOR_COUNT = 4
_EVIDENCE_SCALE = 4
_WINDOWS_PER_BATCH = 1024
_CLEAN_PER_STEP, _TOXIC_PER_STEP = 40, 24
_LEARNING_RATE, _EMBEDDING_RATE = 0.03, 0.3


@dataclass(frozen=True)
class _Spellings:
    """Hashed features of distinct words: one word feature and a list of n-gram features each."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: arrays.EncodedWords) -> "_Spellings":
        data, offsets = arrays.to_utf8_buffers(words.vocabulary)
        # A single space between words serves as the boundary marker for both.
        padded = np.pad(np.insert(data, offsets, ord(" ")), (0, 8))
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        counts = np.maximum(np.diff(offsets)[:, None] + 3 - _GRAM_BYTES, 0)
        masks = np.tile(
            np.array([256**n - 1 for n in _GRAM_BYTES], np.uint64), len(starts)
        )
        ngrams = byte_windows[
            arrays.concat_ranges(starts.repeat(len(_GRAM_BYTES)), counts.ravel())
        ]
        ngrams &= masks.repeat(counts.ravel())
        offsets = arrays.lengths_to_offsets(counts.sum(axis=1))
        return cls(
            _hash_features(words.vocabulary_hashes()), _hash_features(ngrams), offsets
        )

    def features(self) -> np.ndarray:
        return np.concatenate([self.words, self.grams])

    def take(self, indices: np.ndarray) -> "_Spellings":
        starts = self.offsets[indices]
        counts = self.offsets[indices + 1] - starts
        ngrams = self.grams[arrays.concat_ranges(starts, counts)]
        return _Spellings(
            self.words[indices], ngrams, arrays.lengths_to_offsets(counts)
        )


def _hash_features(keys: np.ndarray) -> np.ndarray:
    return (arrays.mix64(keys) & (_N_FEATURES - 1)).astype(np.int32)


def _rows(features: np.ndarray) -> np.ndarray:
    return features & (_N_EMBEDDINGS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained GRU with its embedding and evidence tables."""

    weights: gru.Weights
    embeddings: np.ndarray
    evidence: np.ndarray
    window: int
    stride: int

    def predict(self, texts: pa.LargeStringArray) -> list[np.ndarray | pa.Array]:
        """Return each text's score and the word offset of its highest-scoring window."""
        words = arrays.split_normalized_words(texts)
        spellings = _Spellings.of(words)
        vectors = self.vectors(spellings, self.evidence.take(spellings.features()))
        logits, starts = self.worst_windows(vectors, words.codes, words.offsets)
        word_offsets = pa.array(
            starts - words.offsets[:-1], mask=np.diff(words.offsets) == 0
        )
        return [gru.sigmoid(logits), word_offsets]

    def vectors(self, spellings: _Spellings, evidence: np.ndarray) -> np.ndarray:
        """Build each distinct word's input vector, given the evidence of its ``features()``."""
        starts = spellings.offsets[:-1]
        counts = np.diff(spellings.offsets)
        vectors = np.ones((len(starts), _INPUT_WIDTH), np.float32)
        vectors[:, 1] = evidence[: len(starts)]
        vectors[:, 2] = np.maximum.reduceat(evidence[len(starts) :], starts)
        vectors[:, _WORD_PART] = self.embeddings.take(_rows(spellings.words), axis=0)
        ngram_embeddings = self.embeddings.take(_rows(spellings.grams), axis=0)
        vectors[:, _CHARACTER_PART] = (
            np.add.reduceat(ngram_embeddings, starts) / counts[:, None]
        )
        return vectors

    def worst_windows(
        self, vectors: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window logit and the start offset of that window."""
        doc_lengths = np.diff(offsets)
        last_starts = np.maximum(doc_lengths - self.window, 0)
        n_windows = np.where(doc_lengths > 0, -(-last_starts // self.stride) + 1, 0)
        bounds = arrays.lengths_to_offsets(n_windows)
        doc_idx = arrays.parent_indices(bounds)
        window_idx = np.arange(len(doc_idx)) - bounds[doc_idx]
        starts = offsets[doc_idx] + np.minimum(
            window_idx * self.stride, last_starts[doc_idx]
        )
        lengths = np.minimum(doc_lengths, self.window)[doc_idx]
        logits = np.empty(len(starts))
        by_length = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = by_length[batch_start : batch_start + _WINDOWS_PER_BATCH]
            input_ids, mask = _pad_windows(codes, starts[batch], lengths[batch])
            logits[batch] = gru.compute_logits(
                self.weights, vectors.take(input_ids, axis=0), mask
            )
        max_idx = np.lexsort((-logits, doc_idx))[bounds[:-1][n_windows > 0]]
        max_logits = np.full(len(doc_lengths), -np.inf)
        max_starts = offsets[:-1].copy()
        max_logits[n_windows > 0], max_starts[n_windows > 0] = (
            logits[max_idx],
            starts[max_idx],
        )
        return max_logits, max_starts


def _pad_windows(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded batch with one window per column, and a mask of the non-padding positions."""
    positions = np.arange(lengths.max())[:, None]
    return codes.take(starts + positions, mode="clip"), positions < lengths


class _Trainer:
    """Fits a toxicity model to a sample of labelled texts."""

    def __init__(self, texts: pa.LargeStringArray, labels: np.ndarray):
        words = arrays.split_normalized_words(texts)
        self._spellings = _Spellings.of(words)
        self._docs, seen = ([], []), set()
        self._counts = np.zeros((2, _N_FEATURES), np.int64)
        doc_codes = np.split(words.codes, words.offsets[1:-1])
        for codes, shingles, label in zip(doc_codes, words.shingles(5), labels):
            # Deduplicate to avoid target leakage. Most near-duplicates share their minimum shingle.
            if len(codes) and (dedup_key := (label, shingles.min())) not in seen:
                seen.add(dedup_key)
                vocab, local_codes = np.unique(codes, return_inverse=True)
                self._docs[label].append((vocab, local_codes.astype(np.int32)))
                np.add.at(
                    self._counts[label], self._spellings.take(vocab).features(), 1
                )
        clean, toxic = self._counts.sum(axis=1) + 1
        self._odds = toxic / clean

    def fit(
        self, n_units: int, window: int, stride: int, steps: int, seed: int
    ) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        weights = gru.init_weights(_INPUT_WIDTH, n_units, rng)
        embeddings = np.zeros((_N_EMBEDDINGS, _EMBEDDING_WIDTH), np.float32)
        model = ToxicityModel(
            weights, embeddings, self._evidence(self._counts), window, stride
        )
        n_clean, n_toxic = map(len, self._docs)
        if not n_clean or not n_toxic:
            weights["output"][:], weights["bias"][:] = 0, np.log(
                (n_toxic + 1) / (n_clean + 2)
            )
            return model
        optimizer = gru.Adam(weights)
        for step in range(steps):
            grads = self._learn_from_batch(model, rng)
            optimizer.step(grads, _LEARNING_RATE * min(1, 2 - 2 * step / steps))
        return model

    def _evidence(self, counts: np.ndarray) -> np.ndarray:
        clean, toxic = counts
        association = (toxic - self._odds * clean) / (toxic + clean + _PRIOR_COUNT)
        return (_EVIDENCE_SCALE * association).astype(np.float32)

    def _unbiased_vectors(
        self, model: ToxicityModel, words: np.ndarray, label: int
    ) -> np.ndarray:
        """Build one document's input vectors with leave-one-out evidence to avoid target leakage."""
        spellings = self._spellings.take(words)
        codes, features = arrays.factorize(spellings.features())
        counts = self._counts[:, features]
        counts[label] -= np.bincount(codes)
        return model.vectors(spellings, self._evidence(counts)[codes])

    def _learn_from_batch(
        self, model: ToxicityModel, rng: np.random.Generator
    ) -> gru.Weights:
        """Update the embeddings on one batch, and return the gradients of the other weights."""
        labels = np.repeat([0, 1], [_CLEAN_PER_STEP, _TOXIC_PER_STEP])
        docs = (
            self._docs[label][rng.integers(len(self._docs[label]))] for label in labels
        )
        vocabs, local_codes = zip(*docs)
        vectors = np.vstack(
            [self._unbiased_vectors(model, *doc) for doc in zip(vocabs, labels)]
        )
        doc_lengths = np.array([len(doc_codes) for doc_codes in local_codes])
        vocab_offsets = arrays.lengths_to_offsets([len(vocab) for vocab in vocabs])
        codes = np.concatenate(local_codes) + vocab_offsets[:-1].repeat(doc_lengths)
        _, starts = model.worst_windows(
            vectors, codes, arrays.lengths_to_offsets(doc_lengths)
        )
        input_ids, mask = _pad_windows(
            codes, starts, np.minimum(doc_lengths, model.window)
        )
        grads, d_inputs = gru.compute_gradients(
            model.weights, vectors[input_ids], mask, labels
        )

        spellings = self._spellings.take(np.concatenate(vocabs)[input_ids[mask]])
        updates = _EMBEDDING_RATE * d_inputs[mask]
        counts = np.diff(spellings.offsets)
        ngram_updates = (updates[:, _CHARACTER_PART] / counts[:, None]).repeat(
            counts, axis=0
        )
        rows = _rows(spellings.features())
        for column, update in enumerate(
            np.concatenate([updates[:, _WORD_PART], ngram_updates]).T
        ):
            model.embeddings[:, column] -= np.bincount(rows, update, _N_EMBEDDINGS)
        return grads


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 3000,
    sample_bytes: int = 1 << 24,
    n_units: int = 8,
    window: int = 128,
    stride: int = 96,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a bounded, seeded sample of the labelled documents.

    Null or conflicting labels and texts without words are ignored. If either class is missing,
    training is skipped and the model predicts the smoothed toxic class prior for every text.

    Args:
        docs: The documents.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1).
        sample_per_class: Maximum number of training documents per class.
        sample_bytes: Maximum bytes of text to collect, half per class. Texts are never truncated,
            and those larger than a sixteenth of this limit are skipped.
        n_units: Hidden state size per direction.
        window: Words per window.
        stride: Words between consecutive window starts, at most ``window``.
        steps: Number of gradient steps, with 64 documents each.
        seed: Random seed for sampling, weight initialization and batch selection.
    """
    if not 0 < stride <= window:
        raise ValueError("stride must be from 1 to window, or words would go unread")
    sample = materialize(
        stratified_sample(docs, labels, "toxic", sample_per_class, seed)
    )
    sizes = sample.select("doc_id", "label", octet_length("text").alias("size"))
    label_window = Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    cumulative_sizes = sizes.filter(col("size") <= sample_bytes / 16).select(
        "doc_id", F.sum("size").over(label_window).alias("filled")
    )
    within_budget = broadcast(
        cumulative_sizes.filter(col("filled") <= sample_bytes / 2)
    )
    table = (
        sample.join(within_budget, "doc_id", "left_semi").toArrow().sort_by("doc_id")
    )
    texts = table["text"].combine_chunks().cast(pa.large_string())
    return _Trainer(texts, table["label"].to_numpy()).fit(
        n_units, window, stride, steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_word`` for each full ``text``, without a shuffle.

    ``worst_word`` is the zero-based word offset of the most toxic window; ties go to the first.
    Null texts and texts without words get 0 and null. All rows are preserved, including duplicates,
    and empty input gives empty output. Existing columns with these two names are overwritten.
    """
    return with_text_measures(
        docs, lambda: model.predict, "score double, worst_word long", 1 << 22
    )
