"""Bloom filtering to reduce shuffle volume in joins where few rows have a match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds the broadcast size. With five million keys, the false positive rate is about 1 in 16.
FILTER_WORDS = 2**19


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup`` and definite non-matches.

    Bloom filters allow false positives, so the first DataFrame still needs an exact join. The keys
    must have the same types in both inputs, and null keys match each other.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (40, 46, 52)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    word_index = F.pmod(key_hash, FILTER_WORDS)
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)
