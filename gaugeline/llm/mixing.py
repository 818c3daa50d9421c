"""Mix sources to target weights, matching each word budget as closely as whole documents allow.

Each source is repeated for as many full epochs as fit in its target. Filling the remaining budget
is a subset-sum problem, solved on a histogram of document lengths so that it stays small for large
corpora: n total words give fewer than sqrt(2n) distinct lengths. Seeded sampling then selects the
documents of each length.
"""

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from gaugeline.llm import arrays
from gaugeline.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    with_text_measures,
)
from gaugeline.sources.scratch import materialize

Source = str | None

# Words of each budget reserved for the knapsack solver. The rest is allocated proportionally
# across lengths to preserve the source's length distribution.
_KNAPSACK_WORDS = 1 << 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count.

    Words are split on ASCII whitespace. A document with no words has size 0.
    """

    def count_words(texts: pa.LargeStringArray) -> list[np.ndarray]:
        return [arrays.count_words(texts)]

    doc_sizes = with_text_measures(docs, lambda: count_words, "size long")
    return materialize(doc_sizes.select("doc_id", col("source").cast("string"), "size"))


def source_sizes(doc_sizes: DataFrame, max_sources: int = 100_000) -> dict[Source, int]:
    """Return the total ``size`` of each source, in code point order with null last.

    Raises:
        ValueError: If the number of sources exceeds ``max_sources``.
    """
    totals = doc_sizes.groupBy("source").agg(coalesce(F.sum("size"), lit(0)))
    rows = totals.orderBy(asc_nulls_last("source")).take(max_sources + 1)
    if len(rows) > max_sources:
        raise ValueError(
            f"over {max_sources} sources; group them before giving them weights"
        )
    return dict(rows)


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over ``max_epochs`` of a source."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget_left * positive_weights[source] / weight_left,
            max_epochs * sizes[source],
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - positive_weights[source]
    return targets


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the quota per length, at most ``counts``, giving the total closest to ``budget``.

    Lengths must be positive. Ties go to the lower total, and ``rng`` chooses among solutions with
    the same total.
    """
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any count, giving a 0/1 knapsack.
    bundles = []
    for length_idx, count in enumerate(
        np.minimum(counts, 2 * budget // lengths).tolist()
    ):
        powers = [1 << bit for bit in range(count.bit_length())]
        bundles += [(length_idx, min(power, count - power + 1)) for power in powers]
    reachable = np.zeros(2 * budget + 1, bool)
    last_bundle = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        length_idx, count = bundles[bundle_idx]
        bundle_size = count * lengths[length_idx]
        new_totals = bundle_size + np.flatnonzero(
            reachable[:-bundle_size] > reachable[bundle_size:]
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        length_idx, count = bundles[last_bundle[total]]
        quotas[length_idx] += count
        total -= count * lengths[length_idx]
    return quotas


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the document quota per length for ``budget`` words. ``lengths`` must be ascending."""
    sample_fraction = Fraction(max(budget - _KNAPSACK_WORDS, 0), int(lengths @ counts))
    quotas, carry = np.zeros_like(counts), Fraction(0)
    # Carry the rounding remainder from longer documents over to shorter ones.
    for length_idx in reversed(range(len(lengths))):
        length = int(lengths[length_idx])
        count = int(counts[length_idx])
        carry += sample_fraction * length * count
        quotas[length_idx] = min(count, carry // length)
        carry -= length * int(quotas[length_idx])
    remaining = budget - int(lengths @ quotas)
    return quotas + bounded_knapsack(
        lengths, counts - quotas, remaining, np.random.default_rng(seed)
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Deterministically compute how many ``copies`` of each document to include in the mix.

    Returns one row per row of ``doc_sizes``: ``doc_id``, ``source``, ``size``, ``source_size``,
    the source's ``target``, ``copies``, and ``taken`` (copies times size). Copy counts within a
    source differ by at most one.

    Null is treated as a regular source, and sources without a weight get no copies. Documents with
    a size of 0 or null are never selected. Duplicate rows count as separate documents, and the seed
    breaks ties between equal sizes. Empty input gives an empty plan. Other columns are ignored.

    Args:
        doc_sizes: ``doc_id``, ``source`` and ``size``, from :func:`document_sizes` or in tokens.
        weights: Relative weight of each source.
        budget: Target total size of the mix.
        max_epochs: Maximum number of copies of any document.
        seed: Random seed for document sampling.
    """
    size = coalesce(col("size").cast("long"), lit(0))
    doc_sizes = doc_sizes.select("doc_id", "source", size.alias("size"))
    docs = doc_sizes.join(
        broadcast(_plan_sources(doc_sizes, weights, budget, max_epochs)),
        col("source").eqNullSafe(col("name")),
    )
    flagged_docs = _sample_by_quota(docs, _compute_quotas(docs, seed), seed)
    copies = when(col("size") > 0, col("epochs") + col("drawn").cast("long")).otherwise(
        0
    )
    output_columns = "doc_id", "source", "size", "source_size", "target"
    return flagged_docs.select(
        *output_columns, copies.alias("copies"), (copies * col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, numbering its copies from 1 in ``epoch``.

    An existing ``epoch`` column is overwritten. Rows with the same ID, including null, all get the
    maximum number of copies planned for that ID.
    """
    join_key = unique_column_name()
    copies_col = unique_column_name()
    copy_counts = plan.filter(col("copies") > 0).groupBy(col("doc_id").alias(join_key))
    copy_counts = broadcast_if_small(
        materialize(copy_counts.agg(F.max("copies").alias(copies_col)))
    )
    joined = docs.join(copy_counts, col("doc_id").eqNullSafe(col(join_key)))
    return joined.withColumn("epoch", explode(sequence(lit(1), copies_col))).drop(
        join_key, copies_col
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's target and split it into full ``epochs`` and a ``remainder``."""
    sizes, plans = source_sizes(doc_sizes), []
    targets = capped_targets(sizes, weights, budget, max_epochs)
    for source_idx, (source, target) in enumerate(targets.items()):
        epochs, remainder = divmod(round(target), sizes[source] or 1)
        plans.append(
            (source_idx, source, sizes[source], float(target), epochs, remainder)
        )
    types = [pa.int32(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    names = "number", "name", "source_size", "target", "epochs", "remainder"
    table = pa.Table.from_struct_array(pa.array(plans, pa.struct(zip(names, types))))
    return doc_sizes.sparkSession.createDataFrame(table)


def _compute_quotas(docs: DataFrame, seed: int) -> DataFrame:
    """Compute the document ``count`` and sampling ``quota`` per source ``number`` and ``size``."""

    def fit_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        quotas = fit_budget(lengths, counts, histogram["remainder"][0].as_py(), seed)
        return histogram.drop_columns("remainder").append_column(
            "quota", pa.array(quotas)
        )

    eligible_docs = docs.filter((col("size") > 0) & (col("remainder") > 0))
    histograms = (
        eligible_docs.groupBy("number", "remainder", "size").count().groupBy("number")
    )
    quotas = histograms.applyInArrow(
        fit_quotas, "number int, size long, count long, quota long"
    )
    return materialize(quotas.filter(col("quota") > 0))


def _sample_by_quota(docs: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly ``quota`` rows per source and size.

    The n documents in each stratum are hashed into about sqrt(n) buckets. The quota is allocated
    across buckets and rows are ranked within each, so no task has to sort an entire stratum.
    """
    group_keys = ["number", "size"]
    doc_hash = xxhash64("doc_id", lit(seed))
    quotas = broadcast_if_small(quotas)
    bucketed = docs.join(quotas, group_keys).withColumn(
        "cell", pmod(doc_hash, ceil(sqrt("count")))
    )
    buckets = bucketed.groupBy(*group_keys, "quota", "cell").agg(
        F.count("*").alias("members")
    )
    running_count = F.sum("members").over(
        Window.partitionBy(*group_keys).orderBy("cell")
    )
    remaining_quota = col("quota") - running_count + col("members")
    buckets = buckets.select(*group_keys, "cell", remaining_quota.alias("places"))
    rank = row_number().over(
        Window.partitionBy(*group_keys, "cell").orderBy(doc_hash, "doc_id")
    )
    ranked = bucketed.withColumn("rank", rank).join(buckets, [*group_keys, "cell"])
    flagged_docs = ranked.select(
        *docs.columns, (col("rank") <= col("places")).alias("drawn")
    )
    without_quota = docs.join(quotas, group_keys, "left_anti")
    return flagged_docs.unionByName(without_quota.withColumn("drawn", lit(False)))
