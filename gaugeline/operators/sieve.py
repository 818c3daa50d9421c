"""Pre-filter a large table with a Bloom filter to reduce the data shuffled by a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_words: int = 2**20
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``keys_df``, plus any false positives.

    The keys, which must have the same types on both sides, are hashed into a bitmap of at most
    ``max_words`` 64-bit words, which is broadcast to avoid shuffling ``df``. Its size is bounded
    regardless of the number of keys; a fuller bitmap only raises the false positive rate.
    """
    bit_index = pmod(xxhash64(*keys), lit(64 * max_words))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")
