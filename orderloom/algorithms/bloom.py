"""A blocked Bloom filter stored as a table of 64-bit words.

Each key sets a few bits of a single word (Putze, Sanders and Singler, 2007). Building takes one
aggregation and probing takes one join, so the filter never has to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

# Four keys per word and five bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5


def required_word_count(key_count: int) -> int:
    return key_count // KEYS_PER_WORD + 1


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count)).alias("word_no")


def _key_bitmask(key: str) -> Column:
    hash_expr = f"xxhash64('bits', {key})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    return expr(" | ".join(bits))


def build_filter(df: DataFrame, key: str, word_count: int) -> DataFrame:
    """Build a Bloom filter on `key` as (`word_no`, `bits`) rows, omitting empty words."""
    return df.groupBy(_word_index(key, word_count)).agg(
        bit_or(_key_bitmask(key)).alias("bits")
    )


def probe_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, word_count: int, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false only for keys definitely absent from the filter."""
    bitmask = _key_bitmask(key)
    indexed_df = df.select("*", _word_index(key, word_count))
    joined_df = indexed_df.join(bloom_df.select("word_no", "bits"), "word_no", "left")
    all_bits_set = col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.select(*df.columns, all_bits_set.alias(output_col))
