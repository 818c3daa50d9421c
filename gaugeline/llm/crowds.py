"""Link near-duplicate documents within candidate groups of any size.

Each candidate group (``crowd``) is partitioned into *tiles* of bounded size. A task compares the
full shingle sets in one tile and returns at most one edge per document instead of every pair. This
fully resolves small groups and merges a large group of true duplicates into one component.

Documents outside a large group's largest component are *outliers* (``is_stray``). An exact bound
prunes most of them for having too many *private* shingles, which occur in no other component. The
rest are compared with the whole group tile by tile, so partitioning loses no links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaugeline.llm.arrays import batch_by_bytes, run_starts
from gaugeline.llm.frames import broadcast_if_small, releasing_memory
from gaugeline.llm.shingle_sets import cluster_by_jaccard, shingle_sets
from gaugeline.operators.graph import connected_components
from gaugeline.sources.scratch import materialize

# A group is replicated once per outlier block, so those blocks are made larger.
_STRAY_BLOCK_FACTOR = 4
# Up to this many blocks, replication is cheaper than a join on the outliers' shingles.
_FEW_STRAY_BLOCKS = 4
# Bytes of text per shingle aggregation batch. Shingles use over 10x the memory of their text.
_MERGED_BYTES = 1 << 21


def _assign_block(n_blocks_col: str) -> Column:
    """Assign a document to a block by hashing its id, salted with the group id."""
    return pmod(xxhash64("crowd", "doc_id"), n_blocks_col)


def _below(limit: Column) -> Column:
    return sequence(lit(0), limit - 1)


def _batch_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [
        shingles
        for texts in batch_by_bytes(batch["text"], 1 << 20)
        for shingles in shingle_sets(texts, width)
    ]


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Explode each text into (``shingle``, ``owner``) rows, in batches of bounded size."""
    for batch in batches:
        remaining_owners = batch["owner"].to_numpy()
        for texts in batch_by_bytes(batch["text"], _MERGED_BYTES):
            sets = shingle_sets(texts, width)
            owners, remaining_owners = np.split(remaining_owners, [len(sets)])
            shingles = np.concatenate(sets).view(np.int64)
            sizes = list(map(len, sets))
            yield pa.record_batch({"shingle": shingles, "owner": owners.repeat(sizes)})


def span_owners(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's min (``owner``) and max (``last``) owner per bounded batch of texts."""
    for exploded in _explode_shingles(batches, width):
        order = np.argsort(exploded["shingle"].to_numpy())
        shingles, owners = (column.to_numpy()[order] for column in exploded.columns)
        starts = run_starts(shingles)
        min_owner, max_owner = (
            ufunc.reduceat(owners, starts) for ufunc in (np.minimum, np.maximum)
        )
        yield pa.record_batch(
            {"shingle": shingles[starts], "owner": min_owner, "last": max_owner}
        )


def _with_owner_hash(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("owner", xxhash64("doc_id", "text"))


def _count_private_shingles(texts_df: DataFrame, private_df: DataFrame) -> DataFrame:
    """Compute ``n_private`` per ``doc_id`` by counting ``private_df`` rows with its ``owner``."""
    counts_df = texts_df.select("doc_id", "owner").join(
        private_df.groupBy("owner").count(), "owner", "left"
    )
    # An id may have several texts. Take the minimum, since a match on any of them links the id.
    return (
        counts_df.fillna(0, ["count"])
        .groupBy("doc_id")
        .agg(F.min("count").alias("n_private"))
    )


def _join_summary(members_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Join a per-group summary, materialized first to allow a broadcast join or skew join."""
    return members_df.join(broadcast_if_small(materialize(summary_df)), "crowd")


@dataclass(frozen=True)
class CandidateLinker:
    """Compares documents by the Jaccard similarity of their shingle sets.

    Attributes:
        texts: ``doc_id`` and ``text`` of every candidate document.
        width: Words per shingle.
        threshold: Minimum similarity required to link two documents.
        block_docs: Target number of documents per block. A tile is usually one block.
        block_shingles: Target number of shingles per block.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    block_docs: int
    block_shingles: int

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Return edges (``node``, ``root``) that connect similar documents within each group.

        The edges give the same connected components as the full set of similar pairs.
        ``candidates_df`` has ``doc_id``, ``n_shingles`` and the group key ``crowd``, which is the
        id of one of the group's members.
        """
        n_blocks = ceil(F.sum(self._share())).alias("blocks")
        sized_df = _join_summary(
            candidates_df, candidates_df.groupBy("crowd").agg(n_blocks)
        )
        # Replicate the group's representative document to every block.
        tile_ids = when(col("doc_id") == col("crowd"), _below(col("blocks")))
        tile_ids = tile_ids.otherwise(array(_assign_block("blocks")))
        edges_df = self._connect(
            sized_df.select("crowd", explode(tile_ids).alias("tile"), "doc_id")
        )
        multi_block_df = sized_df.filter(col("blocks") > 1).drop("blocks")
        if multi_block_df.isEmpty():
            return edges_df
        roots_df = connected_components(edges_df)
        unresolved_df = materialize(self._unsettled(multi_block_df, roots_df))
        if unresolved_df.isEmpty():
            return roots_df
        pruned_df = self._able_to_link(
            unresolved_df, self._private_to_text(unresolved_df)
        )
        return roots_df.union(
            self._connect(self._stray_tiles(self._thinned(pruned_df)))
        )

    def _share(self) -> Column:
        """Return the fraction of a block's capacity that a document uses."""
        fraction = greatest(
            col("n_shingles") / self.block_shingles, lit(1 / self.block_docs)
        )
        return least(fraction, lit(1.0))

    @staticmethod
    def _unsettled(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
        """Return the members of groups that still span multiple connected components.

        Adds ``part`` (the component id), ``is_stray`` (true outside the largest component) and
        ``smallest`` (the size of the group's smallest shingle set).
        """
        labeled_df = members_df.join(
            broadcast_if_small(roots_df), col("doc_id") == col("node"), "left"
        )
        labeled_df = labeled_df.select(
            *members_df.columns, coalesce("root", "doc_id").alias("part")
        )
        components_df = labeled_df.groupBy("crowd", "part").agg(
            count("*").alias("size"), F.min("n_shingles").alias("smallest")
        )
        summary_df = components_df.groupBy("crowd").agg(
            count("*").alias("n_parts"),
            F.max(struct("size", "part"))["part"].alias("main"),
            F.min("smallest").alias("smallest"),
        )
        unresolved_df = _join_summary(labeled_df, summary_df.filter(col("n_parts") > 1))
        is_outlier = (col("part") != col("main")).alias("is_stray")
        return unresolved_df.select(*members_df.columns, "part", is_outlier, "smallest")

    def _able_to_link(
        self, members_df: DataFrame, private_counts_df: DataFrame
    ) -> DataFrame:
        """Drop outliers whose Jaccard upper bound, given ``n_private``, is below the threshold."""
        max_overlap = col("n_shingles") - col("n_private")
        min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
        numerator, denominator = self.threshold.as_integer_ratio()
        may_link = max_overlap * denominator >= min_union * numerator
        joined_df = members_df.join(private_counts_df, "doc_id")
        return materialize(
            joined_df.filter(may_link | ~col("is_stray")).drop("n_private")
        )

    def _thinned(self, members_df: DataFrame) -> DataFrame:
        """Apply the tighter, more expensive bound to groups that still have many outliers."""
        skewed_groups_df = materialize(
            self._blocks(members_df).filter(col("strays") > _FEW_STRAY_BLOCKS)
        )
        if skewed_groups_df.isEmpty():
            return members_df
        skewed_df, rest_df = (
            members_df.join(skewed_groups_df, "crowd", how)
            for how in ("left_semi", "left_anti")
        )
        return rest_df.unionByName(
            self._able_to_link(skewed_df, self._private_to_part(skewed_df))
        )

    def _private_to_text(self, members_df: DataFrame) -> DataFrame:
        """Count the shingles that occur in no other text, without joining on shingles.

        This prunes groups that only share boilerplate, as well as heavily edited copies.
        """
        texts_df = _with_owner_hash(self.texts.join(members_df, "doc_id", "left_semi"))
        ranges_df = self._owner_spans(texts_df)
        return _count_private_shingles(
            texts_df, ranges_df.filter(col("owner") == col("last"))
        )

    def _private_to_part(self, members_df: DataFrame) -> DataFrame:
        """Count each outlier's shingles that occur in no other component.

        This also prunes outliers that have any number of near-duplicates of their own.
        """
        explode_fn = releasing_memory(partial(_explode_shingles, width=self.width))
        components_df = members_df.groupBy("doc_id", "part").agg(
            bool_or("is_stray").alias("is_stray")
        )
        texts_df = self.texts.join(
            broadcast_if_small(materialize(components_df)), "doc_id"
        )
        ranges_df = self._owner_spans(texts_df.withColumnRenamed("part", "owner"))
        shared_df = materialize(
            ranges_df.filter(col("owner") != col("last")).select("shingle")
        )
        texts_df = _with_owner_hash(texts_df)
        shingles_df = texts_df.filter("is_stray").mapInArrow(
            explode_fn, "shingle long, owner long"
        )
        return _count_private_shingles(
            texts_df,
            shingles_df.join(broadcast_if_small(shared_df), "shingle", "left_anti"),
        )

    def _owner_spans(self, texts_df: DataFrame) -> DataFrame:
        """Find each shingle's min (``owner``) and max (``last``) owner, pre-aggregating by batch."""
        pre_aggregate = releasing_memory(partial(span_owners, width=self.width))
        grouped = texts_df.mapInArrow(
            pre_aggregate, "shingle long, owner long, last long"
        ).groupBy("shingle")
        return grouped.agg(F.min("owner").alias("owner"), F.max("last").alias("last"))

    def _blocks(self, members_df: DataFrame) -> DataFrame:
        """Count each group's outlier (``strays``) and largest-component (``settled``) blocks."""
        return members_df.groupBy("crowd").agg(
            *(
                ceil(
                    F.sum(condition.cast("int") * self._share()) / _STRAY_BLOCK_FACTOR
                ).alias(name)
                for name, condition in [
                    ("strays", col("is_stray")),
                    ("settled", ~col("is_stray")),
                ]
            )
        )

    def _stray_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that pair each outlier with every other member of its group."""
        is_outlier = col("is_stray")
        n_outlier_blocks = col("strays")
        sizes_df = self._blocks(members_df)
        # Outlier blocks are numbered first and pair with every block; the rest pair only with them.
        n_blocks = n_outlier_blocks + col("settled")
        block_id = when(is_outlier, _assign_block("strays")).otherwise(
            n_outlier_blocks + _assign_block("settled")
        )
        other_block_id = explode(
            _below(when(is_outlier, n_blocks).otherwise(n_outlier_blocks))
        )
        pairs_df = _join_summary(
            members_df, sizes_df.filter(n_outlier_blocks > 0)
        ).withColumn("other", other_block_id)
        tile_id = least(block_id, "other") * n_blocks + greatest(block_id, "other")
        return pairs_df.filter(block_id != col("other")).select(
            "crowd", tile_id.alias("tile"), "doc_id"
        )

    def _connect(self, tiles_df: DataFrame) -> DataFrame:
        width, threshold = self.width, self.threshold

        def link_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            doc_ids, sets = [], []
            for batch in batches:
                doc_ids += batch["doc_id"].to_pylist()
                sets += _batch_shingle_sets(batch, width)
            # Point edges at the smallest id to minimize connected components iterations.
            nodes = np.sort(doc_ids)
            roots = nodes[
                cluster_by_jaccard([sets[i] for i in np.argsort(doc_ids)], threshold)
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

        grouped = self.texts.join(tiles_df, "doc_id").groupBy("crowd", "tile")
        return grouped.applyInArrow(link_tile, "node long, root long")
