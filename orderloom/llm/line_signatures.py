"""Line similarity criteria and compact line signatures that prune most candidate pairs."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from orderloom.functions.rows import alias_columns
from orderloom.llm.documents import WORD, corpus_sort_key
from orderloom.llm.packing import num_blocks
from orderloom.llm.staging import configured, shuffle_partitions
from orderloom.session import checkpoint

# A token packs a word's frequency level followed by this many bits of its hash.
_HASH_BITS = 56
LEVELS_PER_DOUBLING = 2

# Spark aggregates fastest when the groups fit in the first-level hash map these settings control.
_TABLE_BITS_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_COLUMNAR_TABLE_SETTING = "spark.sql.codegen.aggregate.map.vectorized.enable"
_MIN_TABLE_BITS, _MAX_TABLE_BITS = 10, 20

# Each counting task emits one row per bucket it sees, so fewer, larger tasks shuffle less data.
_PARTITIONS_PER_COUNTER = 8

_UNROLLED_WORDS = 64
_OTHER_SPACES = "\t\x0b\f\r"

# The bitmap filter is weak on long lines, so require one more shared prefix word (a "witness")
# per this many words.
_WORDS_PER_WITNESS = 96
MAX_WITNESSES = 4


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match at a Jaccard similarity >= `threshold`. Other fields only affect performance.

    Words are counted in `rarity_buckets` hash buckets, and every task receives one byte per bucket.
    The prefix join runs in `waves` passes, only one of which is on disk at a time. By default, only
    Spark built-in functions are used. With `native=False`, NumPy counts and sorts the words
    instead, which is faster but requires Python on the executors.
    """

    threshold: float = 0.8
    rarity_buckets: int = 1 << 20
    waves: int = 2
    native: bool = True

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.waves < 1
            or self.rarity_buckets.bit_count() != 1
        ):
            raise ValueError(
                "expected a threshold in (0, 1], a wave, and 2 ** n rarity buckets"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def witnesses(self, size: Column) -> Column:
        """Return how many prefix words a line of this size must share with any longer match."""
        target_count = least(num_blocks(size, _WORDS_PER_WITNESS), lit(MAX_WITNESSES))
        return least(target_count, _ceil_fraction(size, self._ratio))

    def prefix_length(self, size: Column) -> Column:
        return (size - _ceil_fraction(size, self._ratio) + self.witnesses(size)).cast(
            "int"
        )

    def in_head(self, size: Column, suffix_length: Column) -> Column:
        """Check if a word with `suffix_length` words after it is in the indexing prefix.

        The indexing prefix is the shorter prefix that suffices for matching against longer lines.
        """
        return suffix_length + self.witnesses(size) >= self.overlap(size, size)

    def may_match(self, x: str, y: str) -> Column:
        """Check if postings aliased `x` and `y` pass the length, bitmap and positional filters."""

        def get_column_pair(name: str) -> tuple[Column, Column]:
            return col(f"{x}.{name}").cast("long"), col(f"{y}.{name}").cast("long")

        sizes, tokens, line_ids = map(get_column_pair, ("size", "token", "line"))
        min_size = least(*sizes)
        min_overlap = self.overlap(*sizes)
        upper_diff, both_diff = (
            one.bitwiseXOR(other)
            for one, other in map(get_column_pair, ("upper", "both"))
        )
        hamming_distance = bit_count(upper_diff) + bit_count(
            upper_diff.bitwiseXOR(both_diff)
        )
        return (
            (tokens[0] == tokens[1])
            & (
                min_size * self._ratio.denominator
                >= greatest(*sizes) * self._ratio.numerator
            )
            & (hamming_distance <= sizes[0] + sizes[1] - 2 * min_overlap)
            & (
                least(*get_column_pair("behind")) + self.witnesses(min_size)
                >= min_overlap
            )
            & (line_ids[0] != line_ids[1])
        )

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of shared words that makes lines of these sizes similar."""
        return _ceil_fraction(size + other_size, self._ratio / (1 + self._ratio))


def split_lines(texts: DataFrame, feature_col: Column) -> DataFrame:
    """Explode texts into non-blank lines.

    Each row has an id (`line`), a sort key (`place`), a 128-bit hash and `feature_col`, which is
    evaluated on the line's `text`.
    """
    id_cols = alias_columns(
        line=monotonically_increasing_id(),
        place=corpus_sort_key("line_no"),
        high=xxhash64("text"),
        low=xxhash64(lit(1), "text"),
    )
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    has_word = (F.ascii("text") > ord(" ")) | col("text").rlike(WORD)
    return lines.filter(has_word).select(*id_cols, feature_col)


def signed_lines(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the `split_lines` rows with each line's distinct word count, prefix and bitmap.

    Each word flips one of the bitmap's 128 bits. `upper` is one half and `both` is the XOR of the
    two halves.
    """
    levels = _frequency_levels(texts, similarity.rarity_buckets)
    size = F.size("words")
    zero = lit(0).cast("long")
    one = lit(1).cast("long")

    def encode_token(word_hash: Column) -> Column:
        level = col("levels")[word_hash.bitwiseAND(similarity.rarity_buckets - 1)].cast(
            "long"
        )
        truncated_hash = shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        # Make the elements non-nullable so that Spark sorts the array as primitives.
        return coalesce(shiftleft(level, _HASH_BITS).bitwiseOR(truncated_hash), zero)

    def shift_by_hash(bit: Column, word_hash: Column) -> Column:
        return call_function("shiftleft", bit, word_hash.bitwiseAND(63).cast("int"))

    rarest_first = sort_array(transform("words", encode_token))
    signature = alias_columns(
        size=size,
        prefix=F.slice(rarest_first, 1, similarity.prefix_length(size)),
        both=_xor_of_words(lambda word_hash: shift_by_hash(one, word_hash)),
        upper=_xor_of_words(
            lambda word_hash: shift_by_hash(
                shiftrightunsigned(word_hash, 63), word_hash
            )
        ),
    )
    hashes = array_distinct(transform(split("text", " "), lambda word: xxhash64(word)))
    word_hashes = array_remove(hashes, xxhash64(lit(""))).alias("words")
    lines = split_lines(
        texts.withColumn("text", _normalize_whitespace(col("text"))), word_hashes
    )
    return (
        lines.withColumn("levels", levels)
        .select("*", *signature)
        .drop("words", "levels")
    )


def build_postings(signatures: DataFrame) -> DataFrame:
    """Return one row per prefix `token` with line id, size, bitmap and suffix length (`behind`)."""
    exploded = signatures.select("*", posexplode("prefix").alias("at", "token"))
    return exploded.selectExpr(
        "line", "token", "both", "upper", "size", "size - at - 1 as behind"
    )


def count_shared_words(one: Column, other: Column) -> Column:
    """Count the distinct words that two lines of text have in common."""
    words = (split(_normalize_whitespace(text), " ") for text in (one, other))
    return F.size(array_remove(array_intersect(*words), ""))


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Return `size * ratio`, rounded up."""
    return num_blocks(size.cast("long") * ratio.numerator, ratio.denominator)


def _xor_of_words(to_bitmask: Callable[[Column], Column]) -> Column:
    """Apply `to_bitmask` to each element of the `words` column and XOR the results.

    Spark compiles plain expressions but interprets lambdas, so the leading words are unrolled.
    """
    zero = lit(0).cast("long")
    unrolled_terms = (
        coalesce(to_bitmask(get("words", i)), zero) for i in range(_UNROLLED_WORDS)
    )
    tail = F.slice("words", _UNROLLED_WORDS + 1, F.size("words"))
    tail_xor = aggregate(
        tail, zero, lambda acc, word_hash: acc.bitwiseXOR(to_bitmask(word_hash))
    )
    return reduce(lambda acc, term: acc.bitwiseXOR(term), unrolled_terms, tail_xor)


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace except line feeds with spaces; one-character splits are fastest."""
    has_other_spaces = reduce(or_, (text.contains(space) for space in _OTHER_SPACES))
    return when(
        has_other_spaces, regexp_replace(text, f"[{_OTHER_SPACES}]", " ")
    ).otherwise(text)


def _frequency_levels(texts: DataFrame, buckets: int) -> Column:
    """Return an array of log-scaled word frequencies, with one byte per hash bucket.

    A scalar subquery sends it to tasks in packed form, whereas a literal would box every byte.
    """
    spark = texts.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_cores, shuffle_partitions(spark) // _PARTITIONS_PER_COUNTER)
    words = split(replace(_normalize_whitespace(col("text")), lit("\n"), lit(" ")), " ")
    bucket = xxhash64("word").bitwiseAND(buckets - 1).cast("int").alias("bucket")
    level = floor(log2("count") * LEVELS_PER_DOUBLING)
    entries = sort_array(collect_list(col("bucket").cast("long") * 256 + level))
    levels = (
        texts.coalesce(num_tasks)
        .select(explode(words).alias("word"))
        .groupBy(bucket)
        .count()
        .join(spark.range(buckets).selectExpr("int(id) as bucket"), "bucket", "right")
        .fillna(1)
        .agg(transform(entries, lambda entry: (entry % 256).cast("tinyint")))
    )
    table_bits = min(max(buckets.bit_length() - 1, _MIN_TABLE_BITS), _MAX_TABLE_BITS)
    with configured(
        spark, {_TABLE_BITS_SETTING: str(table_bits), _COLUMNAR_TABLE_SETTING: "true"}
    ):
        return checkpoint(levels).scalar()
