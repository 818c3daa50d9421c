"""Detect benchmark contamination in documents, tolerating word-level edits.

An item-sized sliding window starts at every word of every document. A lossless prefilter discards
windows that share too few bigrams with the benchmark to match any item. The remaining windows are
embedded and hashed as in :mod:`gaugeline.llm.cgk`, and each collision with an item is verified by
exact edit distance. Short items use exact matching instead. Documents are only scanned, never
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from gaugeline.llm import arrays
from gaugeline.llm.cgk import WalkHasher, find_best_match
from gaugeline.llm.frames import broadcast_if_small, releasing_memory
from gaugeline.sources.scratch import materialize

_LEAK_FIELDS = "doc_id", "item_id", "n_words", "edits", "end_word"
_PAIR_BITS = 22
_KEY_BITS = 20
_WINDOWS_PER_BATCH = 512
# Approximate word tokenization, accurate enough for sizing the shards.
_WORD_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{N}&&[^\p{IsHan}]]++"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    Attributes:
        max_edit_percent: Maximum word edits as a percentage of item length, rounded down.
        min_words: Items shorter than this must match exactly. Very short items also occur in
            uncontaminated text; use ``n_words`` to identify those matches.
        max_words: Longer items are split into equal chunks of at most this length. Any passage of
            the chunk length, at any word offset, counts as a leak on its own.
        recall: Probability that a single window with the maximum number of randomly placed edits
            collides with its item. Neighbouring windows raise the overall recall, and exact
            matches are always found.
        shard_bytes: Approximate amount of benchmark text indexed and broadcast at once. Each shard
            takes one pass over the documents. A long item's size is multiplied by ``max_words``.
        seed: Seed for the CGK random walks.
    """

    max_edit_percent: int = 15
    min_words: int = 8
    max_words: int = 64
    recall: float = 0.99
    shard_bytes: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.max_edit_percent < 50 and 0 < self.recall <= 1):
            raise ValueError(
                "max_edit_percent must be from 0 to 49, and recall above 0 up to 1"
            )
        if not 2 <= self.min_words <= self.max_words // 2:
            raise ValueError("min_words must be from 2 to half of max_words")

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for a passage of ``n_words`` words."""
        return n_words * self.max_edit_percent // 100


def _passage_spans(n_words: int, max_words: int) -> list[tuple[int, int]]:
    """Return (start, length) of an item's chunks and of all windows of the shortest chunk size."""
    chunks = np.array_split(np.arange(n_words), -(-n_words // max_words))
    length = len(chunks[-1])
    sliding_spans = {(start, length) for start in range(n_words - length + 1)}
    return sorted(sliding_spans | {(int(chunk[0]), len(chunk)) for chunk in chunks})


def _width_bucket(n_words: int) -> int:
    """Round a length down to three significant bits to limit the number of window widths."""
    shift = max(n_words.bit_length() - 3, 0)
    return n_words >> shift << shift


def _bigram_slots(words: np.ndarray) -> np.ndarray:
    """Hash each bigram to a table slot. Two identical words map to slot 0, which is ignored."""
    slots = arrays.combine(words[:-1], words[1:]) >> 64 - _PAIR_BITS
    return (slots.view(np.int64) + 1) * (words[:-1] != words[1:])


class _WidthIndex:
    """Hash index of the passages that share one window width."""

    def __init__(
        self, width: int, passages: dict[int, np.ndarray], config: LeakSearchConfig
    ):
        max_length = max(map(len, passages.values()))
        self.width = width
        self._span = max_length + config.edits(max_length)
        # An edit breaks at most two bigrams, so any matching span retains at least this many.
        self._min_pairs = min(
            np.count_nonzero(_bigram_slots(words)) - 2 * config.edits(len(words))
            for words in passages.values()
        )
        self._hasher = WalkHasher.for_recall(
            width, config.edits(max_length), config.recall, config.seed
        )
        prefixes = np.array([words[:width] for words in passages.values()]).astype(
            np.uint32
        )
        batches = np.split(
            prefixes, range(_WINDOWS_PER_BATCH, len(prefixes), _WINDOWS_PER_BATCH)
        )
        keys = np.concatenate(
            [self._hasher.keys(batch) for batch in batches], axis=1
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._passages = np.array([*passages], "i4")[order % len(prefixes)]
        self._may_exist = np.zeros(1 << _KEY_BITS, bool)
        self._may_exist[keys >> 64 - _KEY_BITS] = True

    def possible_starts(self, bigram_positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return the starts of windows that cover enough of the sorted ``bigram_positions``."""
        if self._min_pairs <= 0:
            return np.arange(n_words)
        last_pos = bigram_positions[self._min_pairs - 1 :]
        latest = bigram_positions[: len(last_pos)]
        earliest = np.maximum(last_pos + 2 - self._span, 0)
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return arrays.concat_ranges(earliest, latest + 1 - earliest)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield hash collisions, packed as passage id (high 32 bits) and window start (low 32)."""
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            positions = starts[batch, None] + np.arange(self.width)
            windows = words.take(positions, mode="clip") * (
                positions < ends[batch, None]
            )
            keys = self._hasher.keys(windows.astype(np.uint32))
            table_idx, window_idx = np.nonzero(self._may_exist[keys >> 64 - _KEY_BITS])
            left = np.searchsorted(self._keys, keys[table_idx, window_idx], "left")
            counts = (
                np.searchsorted(self._keys, keys[table_idx, window_idx], "right") - left
            )
            passage_ids = self._passages[arrays.concat_ranges(left, counts)].astype(
                np.int64
            )
            yield np.unique(
                passage_ids << 32 | starts[batch][window_idx].repeat(counts)
            )


class BenchmarkIndex:
    """In-memory search index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        words = arrays.split_normalized_words(
            items["text"].combine_chunks().cast(pa.large_string())
        )
        self._search = config
        self._item_ids = []
        self._passages = []
        self._places, self._verbatim = [], {}
        by_width = defaultdict(dict)
        texts = np.split(words.hashes(), words.offsets[1:-1])
        for item_id, text, base in zip(
            items["item_id"].to_pylist(), texts, words.offsets.tolist()
        ):
            for start, length in (
                _passage_spans(len(text), config.max_words) if len(text) else ()
            ):
                passage_id = len(self._passages)
                passage = text[start : start + length]
                if length < config.min_words:
                    key = reduce(arrays.combine, passage[:, None]).item()
                    self._verbatim.setdefault(length, {}).setdefault(key, []).append(
                        passage_id
                    )
                else:
                    by_width[_width_bucket(length)][passage_id] = passage
                self._item_ids.append(item_id)
                self._passages.append(passage)
                self._places.append(range(base + start, base + start + length))
        # Each slot holds a bitmask of the widths whose passages contain a bigram in that slot.
        self._pair_bits = np.zeros((1 << _PAIR_BITS) + 1, np.uint16)
        self._widths = []
        for i, (width, passages) in enumerate(sorted(by_width.items())):
            self._widths.append(
                (bit := 1 << i % 16, _WidthIndex(width, passages, config))
            )
            self._pair_bits[
                np.concatenate(list(map(_bigram_slots, passages.values())))
            ] |= bit
        self._pair_bits[0] = 0

    def leaks(
        self, texts: pa.LargeStringArray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item id, passage length, edits, end word) for each matched passage.

        Passages that overlap within an item are deduplicated, preferring the lowest edit distance
        and then the earliest match.
        """
        words = arrays.split_normalized_words(texts)
        hashes = words.hashes()
        reported = defaultdict(set)
        matches = [
            *self._close(hashes, words.offsets),
            *self._exact(hashes, words.offsets),
        ]
        for text_idx, edits, end, passage_id in sorted(matches):
            if reported[text_idx].isdisjoint(span := self._places[passage_id]):
                reported[text_idx].update(span)
                yield text_idx, self._item_ids[passage_id], len(span), edits, end

    def _exact(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, 0, end word, passage id) for each short item's first exact match."""
        keys = hashes
        for length in range(1, max(self._verbatim, default=0) + 1):
            if lookup := self._verbatim.get(length):
                starts = np.flatnonzero(np.isin(keys, np.array([*lookup], keys.dtype)))
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                valid = starts + length <= offsets[text_indices + 1]
                ends = {}
                for text_idx, start in zip(
                    text_indices[valid].tolist(), starts[valid].tolist()
                ):
                    ends.setdefault(
                        (text_idx, keys[start].item()),
                        start + length - offsets[text_idx],
                    )
                for (text_idx, key), end in ends.items():
                    yield from (
                        (text_idx, 0, int(end), passage_id)
                        for passage_id in lookup[key]
                    )
            keys = arrays.combine(keys[:-1], hashes[length:])

    def _close(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, edits, end word, passage id) for each passage's best fuzzy match."""
        for (text_idx, passage_id), spans in self._candidates(hashes, offsets).items():
            pattern = self._passages[passage_id].tolist()
            matches = []
            for start, stop in spans:
                edits, end = find_best_match(pattern, hashes[start:stop].tolist())
                matches.append((edits, int(start + end - offsets[text_idx])))
            if min(matches)[0] <= self._search.edits(len(pattern)):
                yield text_idx, *min(matches), passage_id

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return merged word spans around hash collisions, keyed by (text index, passage id)."""
        masks = self._pair_bits.take(_bigram_slots(words))
        bigram_positions = np.flatnonzero(masks)
        masks = masks[bigram_positions]
        candidates = defaultdict(list)
        bounds = offsets.tolist()
        for bit, index in self._widths:
            starts = index.possible_starts(
                bigram_positions[masks & bit > 0], len(words)
            )
            ends = offsets[np.searchsorted(offsets, starts, "right")]
            for packed in index.collisions(words, starts, ends):
                passage_ids, hits = np.divmod(packed, 1 << 32)
                text_indices = np.searchsorted(offsets, hits, "right") - 1
                for text_idx, passage_id, hit in zip(
                    text_indices.tolist(), passage_ids.tolist(), hits.tolist()
                ):
                    length = len(self._passages[passage_id])
                    spans = candidates[text_idx, passage_id]
                    start = max(hit - length, bounds[text_idx])
                    if spans and start <= spans[-1][1]:
                        start = spans.pop()[0]
                    spans.append((start, min(hit + 2 * length, bounds[text_idx + 1])))
        return candidates

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan batches of documents and yield batches of detected leaks."""
        schema = pa.schema(dict.fromkeys(_LEAK_FIELDS, pa.int64()))
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for texts in arrays.batch_by_bytes(batch["text"], 1 << 21):
                rows = (
                    (doc_ids[text_idx], *leak) for text_idx, *leak in self.leaks(texts)
                )
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_LEAK_FIELDS, r)) for r in rows], schema
                )
                del doc_ids[: len(texts)]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and matched benchmark passage.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. The result has ``doc_id``,
    ``item_id``, ``n_words`` (passage length), ``edits`` (edit distance of the best match) and
    ``end_word`` (number of words up to the end of that match). Ties go to the earliest match.
    Matching ignores case, punctuation and whitespace. When passages overlap within an item, only
    the best match is reported.

    Null and empty texts in either input never match. Null ids are preserved, and duplicate
    documents are reported separately. The result is empty if either input is empty. Other columns
    are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    items = items.filter(col("text").isNotNull())
    is_long = regexp_count("text", lit(_WORD_PATTERN)) > config.max_words
    size = octet_length("text").cast("long") * when(
        is_long, config.max_words
    ).otherwise(1)
    # Items are never split across shards, so cap each item's size at one shard.
    total_bytes = items.agg(F.sum(least(size, lit(config.shard_bytes)))).first()[0] or 0
    n_shards = total_bytes // config.shard_bytes + 1
    schema = ", ".join(f"{name} long" for name in _LEAK_FIELDS)
    leak_dfs = []
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        index = BenchmarkIndex(shard_items.distinct().toArrow(), config)
        leak_dfs.append(
            materialize(docs.mapInArrow(releasing_memory(index.scan), schema))
        )
    return reduce(DataFrame.union, leak_dfs)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``min_edits`` per row of ``docs``."""
    summary = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        count_distinct("item_id").alias("n_items"), F.min("edits").alias("min_edits")
    )
    join_cond = col("doc_id").eqNullSafe(col("leaking"))
    joined = docs.select("doc_id").join(
        broadcast_if_small(materialize(summary)), join_cond, "left"
    )
    contaminated = col("min_edits").isNotNull().alias("contaminated")
    return joined.select("doc_id", contaminated, "n_items", "min_edits").fillna(
        {"n_items": 0}
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``leaks``, using a null-safe anti join."""
    leak_ids = broadcast_if_small(leaks.select("doc_id"))
    return docs.join(
        leak_ids, docs["doc_id"].eqNullSafe(leak_ids["doc_id"]), "left_anti"
    )
