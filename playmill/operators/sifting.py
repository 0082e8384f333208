"""Prefiltering with a Bloom filter, so that only the few rows that may match a set of keys need to be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.sources.scratch import materialize

# The Bloom filter has one 64-bit word per few keys, up to this limit. More keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys`` and rows whose key may be.

    ``key_count`` is the approximate number of keys. Each row appears in exactly one output, together with all rows
    that share its key. ``df`` is not shuffled.
    """
    num_words = min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    typed_key = F.col(key).try_cast(keys.schema[key].dataType)
    word_index = F.pmod(F.xxhash64(typed_key), F.lit(num_words)).alias("filter_word")
    bit_positions = (
        F.pmod(F.xxhash64(typed_key, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(3)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        keys.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits"))
    )
    joined = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "filter_word", "left"
    )
    may_match = F.col(key).isNotNull() & F.col("filter_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    return joined.filter(~may_match).select(df.columns), joined.filter(
        may_match
    ).select(df.columns)
