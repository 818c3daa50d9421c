"""Group near-duplicate documents by min-max hashing (Ji et al. 2013).

1. Compute all signatures in one pass. Each permutation of the shingles gives two signature values,
   its minimum and maximum, so a signature takes half the hash evaluations of standard MinHash.
2. Deduplicate documents with identical shingle sets, keeping the smallest ID.
3. Split signatures into LSH bands. Buckets with the same minimum ID form one candidate group.
4. Link the candidates in each group by their full shingle sets (see :mod:`gaugeline.llm.crowds`).
5. Find the connected components of the links to get the duplicate groups.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    min_by,
    struct,
    to_json,
)

from gaugeline.llm import arrays
from gaugeline.llm.crowds import CandidateLinker
from gaugeline.llm.frames import broadcast_if_small, with_text_measures
from gaugeline.llm.shingle_sets import shingle_sets
from gaugeline.operators.graph import connected_components
from gaugeline.sources.scratch import materialize

_SHINGLES_PER_BATCH = 1024


class MinMaxHasher:
    """Min-max LSH with a false negative rate of at most ``miss_rate`` at ``threshold``."""

    def __init__(self, threshold: float, band_rows: int, miss_rate: float, seed: int):
        band_miss_rate = max(1 - threshold**band_rows, miss_rate)
        n_band_pairs = math.ceil(math.log(miss_rate) / math.log(band_miss_rate) / 2)
        shape = 2, n_band_pairs * band_rows, 1
        factors, self._shifts = np.random.default_rng(seed).integers(
            2**32, size=shape, dtype="u4"
        )
        # An odd multiplier makes each hash function a permutation of the 32-bit integers.
        self._factors = factors | 1
        self._band_rows = band_rows

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash for each permutation, followed by the maximum for each.

        The probability that two signatures match at a given position equals the Jaccard similarity.
        """
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = self._factors * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            permuted += self._shifts
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.concatenate([min_hashes, max_hashes])

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band for each shingle set."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        bands = signatures.reshape(len(sets), -1, self._band_rows)
        keys = np.arange(bands.shape[1], dtype=np.uint64)
        for row in range(self._band_rows):
            keys = arrays.combine(arrays.mix64(keys), bands[:, :, row])
        return keys.view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
    tile_docs: int = 128,
    tile_shingles: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's shingle set holds the 64-bit hashes of all distinct n-grams of ``shingle_words``
    words in its full text. Words are split on ASCII whitespace, with A to Z lowercased. A text with
    fewer words forms a single shingle. Two documents are linked if their Jaccard similarity is
    greater than or equal to ``threshold``. ``component_id`` is the smallest ID in the connected
    component, and that document is marked as ``kept``.

    Null or blank text has an empty set and no links. A row with a null ID has no links and a null
    component, and is kept. Rows with the same ID are treated as one document with the links of all
    their texts. Empty input gives an empty result, and other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        shingle_words: Words per shingle.
        threshold: Minimum Jaccard similarity for a link, in (0, 1].
        band_rows: Signature values per band. Higher values give fewer false positive candidates
            but require more bands.
        miss_rate: False negative rate for pairs exactly at the threshold; sets the number of bands.
        tile_docs: Approximate number of documents from a candidate group to compare at a time.
        tile_shingles: The equivalent limit in shingles. Neither limit affects the result.
        seed: Random seed for the permutations.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    hasher = MinMaxHasher(threshold, band_rows, miss_rate, seed)
    signatures = materialize(_compute_signatures(docs, hasher, shingle_words))
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    unique_docs = materialize(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            first("n_shingles").alias("n_shingles"),
            first("buckets").alias("buckets"),
        )
    )
    duplicated_docs = unique_docs.filter(col("doc_id") != col("last_id"))
    canonical_ids = broadcast_if_small(
        duplicated_docs.select("digest", col("doc_id").alias("root"))
    )
    exact_match_links = valid_signatures.join(canonical_ids, "digest").select(
        "doc_id", "root"
    )

    candidate_groups = materialize(_build_candidate_groups(unique_docs))
    candidate_ids = broadcast_if_small(candidate_groups.select("doc_id"))
    texts = materialize(docs.join(candidate_ids, "doc_id", "left_semi").distinct())
    rational_threshold = Fraction(threshold).limit_denominator()
    linker = CandidateLinker(
        texts, shingle_words, rational_threshold, tile_docs, tile_shingles
    )
    roots = connected_components(
        linker.links(candidate_groups).union(exact_match_links)
    )

    component_id = coalesce("root", "doc_id")
    joined = signatures.join(
        broadcast_if_small(roots), col("doc_id") == col("node"), "left"
    )
    is_canonical = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return joined.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    If several rows share a retained ID, the first by text, then by JSON representation, is kept.
    All rows with a null ID are kept.
    """
    groups = near_duplicate_groups(docs, **options).filter(col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    ids_to_dedupe = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    repeated_ids = ids_to_dedupe.filter("kept")
    if repeated_ids.isEmpty():
        return filter_by_ids(ids_to_dedupe, "left_anti")
    row = struct("*")
    min_row = min_by(row, struct("text", to_json(row))).alias("row")
    deduplicated = (
        filter_by_ids(repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(min_row)
        .select("row.*")
    )
    return filter_by_ids(ids_to_dedupe, "left_anti").union(deduplicated)


def _compute_signatures(
    docs: DataFrame, hasher: MinMaxHasher, shingle_words: int
) -> DataFrame:
    def hash_batch(texts: pa.LargeStringArray) -> list[pa.Array]:
        sets = shingle_sets(texts, shingle_words)
        buckets = hasher.buckets(sets)
        offsets = np.arange(0, buckets.size + 1, buckets.shape[1], dtype=np.int32)
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            pa.ListArray.from_arrays(offsets, buckets.ravel()),
        ]

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_text_measures(docs, lambda: hash_batch, schema).drop("text")


def _build_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Assign documents that share an LSH bucket to the same candidate group.

    Returns ``crowd`` (the candidate group ID), ``doc_id`` and ``n_shingles``.
    """
    doc_buckets = unique_docs.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("crowd"), count("*").alias("n")
    )
    shared_buckets = materialize(bucket_stats.filter(col("n") > 1).drop("n"))
    members = (
        doc_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .select("crowd", "doc_id")
        .distinct()
    )
    return members.join(unique_docs.select("doc_id", "n_shingles"), "doc_id")
