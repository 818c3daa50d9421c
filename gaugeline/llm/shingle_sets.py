"""Build shingle sets and compare them by exact Jaccard similarity within a size-limited group."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.arrays import factorize, run_starts, split_words

_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.LargeStringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    sorted_shingles = map(np.sort, split_words(pc.ascii_lower(texts)).shingles(width))
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices.

    Only off-diagonal entries are valid, because elements unique to one set are skipped.
    """
    codes, _ = factorize(np.concatenate(sets))
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    set_indices = set_indices[shared_mask]
    columns = np.cumsum(is_shared)[codes[shared_mask]] - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = is_shared.sum()
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        membership = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership[set_indices[in_chunk], columns[in_chunk] - start] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``.
    """
    lengths = np.array(list(map(len, sets)))
    intersections = intersection_sizes(sets)
    unions = lengths[:, None] + lengths - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    roots = np.arange(len(sets))
    while True:
        min_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1).clip(max=roots)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
