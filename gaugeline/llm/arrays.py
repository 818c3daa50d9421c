"""Batches of texts as flat NumPy arrays, for use inside tasks.

Lists of lists are held as one array of values and one of ``offsets``, where list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte value whether it is among ``members``."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")

_ASCII_SEPARATORS = byte_lookup_table(
    code for code in range(128) if not chr(code).isalnum()
)

# A character of a script written without spaces, or any other separator beyond ASCII.
_UNICODE_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or booleans, 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.int64)
    return totals


def mix64(keys: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit keys evenly over all bits, one to one (the SplitMix64 finalizer)."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def combine(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend the hashes of sequences by one element."""
    return keys * 0x9E3779B97F4A7C15 + following


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each value's position among the distinct values, and those values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def to_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts``, which are not copied, and their offsets."""
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The inverse of :func:`utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def batch_by_bytes(texts: pa.Array, size: int) -> Iterator[pa.LargeStringArray]:
    """Consecutive batches of at most ``size`` bytes, or of one longer text. Nulls become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
        )
        yield texts[start:stop]
        start = stop


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, as ``codes`` that point into a ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeStringArray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every batch."""
        words = self.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        return self.vocabulary_hashes()[self.codes]

    def shingles(self, width: int) -> list[np.ndarray]:
        """Per text, a hash of each run of ``width`` words, or of its words if they are fewer."""
        hashes = self.hashes()
        lengths = np.diff(self.offsets)
        # Zeros after each text keep runs from reaching into the next.
        starts = self.offsets[:-1] + width * np.arange(len(lengths))
        padded = np.zeros(len(hashes) + width * (len(lengths) + 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = hashes
        runs = padded[:-width]
        for shift in range(1, width):
            runs = combine(runs, padded[shift : shift - width])
        runs = mix64(runs)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        return [runs[start : start + count] for start, count in zip(starts, counts)]


def _word_start_mask(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(inside)]
    opens[firsts] = inside[firsts]
    return opens


def count_words(texts: pa.LargeStringArray) -> np.ndarray:
    """The number of runs of characters between ASCII white space in each text."""
    data, offsets = to_utf8_buffers(texts)
    return segment_sums(_word_start_mask((~WHITESPACE).take(data), offsets), offsets)


def split_words(
    texts: pa.LargeStringArray, separators: np.ndarray = WHITESPACE
) -> EncodedWords:
    """The runs of characters between ``separators``, which must be ASCII."""
    data, offsets = to_utf8_buffers(texts)
    inside = (~separators).take(data)
    opens = _word_start_mask(inside, offsets)
    kept = data[inside]
    bounds = np.append(np.flatnonzero(opens[inside]), len(kept))
    codes, vocabulary = factorize(from_utf8_buffers(kept, bounds))
    return EncodedWords(
        codes, np.searchsorted(np.flatnonzero(opens), offsets), vocabulary
    )


def split_normalized_words(texts: pa.LargeStringArray) -> EncodedWords:
    """Runs of letters and digits in lower case. Chinese and Japanese characters stand alone."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    return split_words(spaced, _ASCII_SEPARATORS)


def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    """Whether the regular expression is found in each text."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
