"""Count tokens with a pretrained tokenizer, without storing the tokens.

Texts are split into segments at whitespace that no token can span. Each task encodes a distinct
segment once, in batches of equal byte size, and keeps only the token counts.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import (
    batch_by_bytes,
    byte_lookup_table,
    factorize,
    from_utf8_buffers,
    segment_sums,
    to_utf8_buffers,
)
from gaugeline.llm.frames import with_text_measures

_LengthsFn = Callable[[list[str]], list[int]]
# A splitter maps UTF-8 bytes and text offsets to segments and each text's offset into them.
_Pieces = tuple[pa.Array, np.ndarray]
_Splitter = Callable[[np.ndarray, np.ndarray], _Pieces]

_BYTES_PER_CALL = 1 << 16
_CACHE_BYTES = 1 << 24

# The UTF-8 bytes that can end or begin a whitespace character or a space marker.
_MAY_END_SPACE = byte_lookup_table(
    [*range(0x21), *range(0x7F, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)
_MAY_BEGIN_SPACE = byte_lookup_table([*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])

# Match vocabulary entries that span a space or a newline, in their common tokenizer encodings.
_SPANS_SPACE_PATTERN = re.compile("[!-~][ Ġ▁]")
_SPANS_NEWLINE_PATTERN = re.compile("[!-~][\nĊ]")

# A splitter is used only if it preserves the token count of this text.
_PROBE_TEXT = "Unquestionably it's 12,345 (naïve)  words;\n\nperhaps - in  the\tend.\nOne\nmore line "


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    batch_bytes: int = 1 << 24,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, without a shuffle.

    No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens inside a text
    follow the tokenizer library's default handling. Texts are not split if the tokenizer has
    tokens that can span spaces.

    Null and empty texts count as 0. All rows are preserved, including duplicates, and empty input
    gives empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten.

    Args:
        docs: DataFrame with a ``text`` column.
        tokenizer: Path to a ``tokenizers`` file (.json) or a SentencePiece model (.model). It is
            read on the driver and shipped to the executors.
        tokenizer_dir: Base directory for a relative ``tokenizer``. Defaults to ``$TOKENIZER_DIR``.
        batch_bytes: Bytes of text that a task processes per batch.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    counter_factory = partial(TokenCounter, path.suffix, path.read_bytes())
    return with_text_measures(
        docs, counter_factory, "n_bytes long, n_tokens long", batch_bytes
    )


def _load_json(content: bytes) -> tuple[_LengthsFn, Iterable[str]]:
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode_batch_fast(texts, add_special_tokens=False)))

    return get_token_counts, model.get_vocab()


def _load_sentencepiece(content: bytes) -> tuple[_LengthsFn, Iterable[str]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    return get_token_counts, map(model.id_to_piece, range(len(model)))


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}


class TokenCounter:
    """Tokenizer wrapper that returns the byte and token counts of each text in a batch."""

    def __init__(self, suffix: str, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._lengths, vocabulary = _LOADERS[suffix](content)
        self._known = pa.array([], pa.large_string())
        self._known_lengths = np.zeros(0, np.int64)
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        expected = self._lengths([_PROBE_TEXT])
        splitters = _candidate_splitters("\0".join(vocabulary))
        self._cut = next(
            (fn for fn in splitters if self._count(probe, fn) == expected), _no_split
        )

    def __call__(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        return [np.diff(to_utf8_buffers(texts)[1]), self._count(texts, self._cut)]

    def _count(self, texts: pa.LargeStringArray, splitter: _Splitter) -> np.ndarray:
        segments, offsets = splitter(*to_utf8_buffers(texts))
        codes, unique_segments = factorize(segments)
        cache_indices = (
            pc.index_in(unique_segments, self._known).fill_null(-1).to_numpy().copy()
        )
        uncached = unique_segments.filter(cache_indices < 0)
        lengths = [self._known_lengths]
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        for batch in batch_by_bytes(uncached, _BYTES_PER_CALL):
            lengths.append(self._lengths(batch.to_numpy(zero_copy_only=False).tolist()))
        lengths = np.concatenate(lengths)
        if self._known.nbytes + uncached.nbytes <= _CACHE_BYTES:
            self._known, self._known_lengths = (
                pa.concat_arrays([self._known, uncached]),
                lengths,
            )
        return segment_sums(lengths[cache_indices][codes], offsets)


def _candidate_splitters(vocabulary: str) -> Iterator[_Splitter]:
    """Yield the splitters compatible with the vocabulary, finest-grained first."""
    if not _SPANS_SPACE_PATTERN.search(vocabulary):
        if not _SPANS_NEWLINE_PATTERN.search(vocabulary):
            yield partial(_split_before_whitespace, b" \n")
        yield partial(_split_before_whitespace, b" ")
        yield _split_on_spaces


def _isolated_whitespace_mask(
    blanks: bytes, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``blanks`` bytes between two visible characters of the same text."""
    is_isolated = np.append(byte_lookup_table(blanks)[data], False)
    is_isolated[1:] &= ~_MAY_END_SPACE[data]
    is_isolated[:-2] &= ~_MAY_BEGIN_SPACE[data[1:]]
    is_isolated[offsets] = is_isolated[offsets - 1] = False
    return is_isolated


def _no_split(data: np.ndarray, offsets: np.ndarray) -> _Pieces:
    return from_utf8_buffers(data, offsets), np.arange(len(offsets))


def _split_before_whitespace(
    blanks: bytes, data: np.ndarray, offsets: np.ndarray
) -> _Pieces:
    """Split at isolated whitespace, keeping it at the start of the next segment."""
    is_boundary = _isolated_whitespace_mask(blanks, data, offsets)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, bounds), np.searchsorted(bounds, offsets)


def _split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> _Pieces:
    """Split on isolated spaces and drop them, for tokenizers that prepend a space to each input."""
    is_space = _isolated_whitespace_mask(b" ", data, offsets)
    is_boundary = is_space.copy()
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    removed_before = np.cumsum(is_space[bounds]) - is_space[bounds]
    return from_utf8_buffers(
        data[~is_space[:-1]], bounds - removed_before
    ), np.searchsorted(bounds, offsets)
