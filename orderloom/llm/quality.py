"""Quality filters with adaptive thresholds per language and source.

Text statistics are computed once. Each signal is sketched per language and source, thresholds are
derived from the sketch quantiles, and the thresholds are joined back to the documents. A threshold
is a multiple of the tail width away from the median, so a source without outliers loses no rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from orderloom.algorithms.skew import broadcast_or_salted_join
from orderloom.functions.rows import alias_columns
from orderloom.llm import sketches
from orderloom.llm.arrays import (
    as_binaries,
    as_struct,
    coverage_mask,
    list_sums,
    parent_indices,
    find_runs,
)
from orderloom.llm.batches import apply_text_kernel
from orderloom.llm.documents import doc_id, text_or_empty
from orderloom.llm.staging import stored
from orderloom.llm.words import Words, window_hashes
from orderloom.session import checkpoint

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]


class Signal(NamedTuple):
    """A ratio of two counts. The tail width is at least `min_tail`, even for constant values."""

    part: str
    whole: str
    min_tail: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", min_tail=0.4, low_is_bad=True),
    "symbols": Signal("n_symbols", "n_words", min_tail=0.02),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", min_tail=0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", min_tail=0.05),
}


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the two base rules and the quantile-based thresholds.

    A threshold is `reach` times as far from the median as the `tail` (or `1 - tail`) quantile.
    A language and source group with fewer than `min_documents` falls back to the language's
    thresholds, and a language with too few documents falls back to the corpus-wide thresholds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    tail: float = 0.1
    reach: float = 4.0
    min_documents: int = 50


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each document's `COUNTS`, `base_failed` and `kept` flags, and `out_of_limits` signals.

    Documents that fail a base rule, including null and empty texts, do not affect the thresholds.
    A null language or source forms its own group. Duplicate rows are each counted, and thresholds
    are inclusive.
    """
    counts = apply_text_kernel(
        _compute_text_counts,
        text_or_empty(),
        ", ".join(f"{name} long" for name in COUNTS),
    )
    group = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    stats_df = docs.select(doc_id(), *alias_columns(group=group, counts=counts))
    stats_df = stored(stats_df.select("doc_id", "group", "counts.*"))
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    flagged_df = stats_df.withColumn(
        "base_failed", (col("n_words") < policy.min_words) | is_repetitive
    )

    def label_violation(name: str, signal: Signal) -> Column:
        limits = col("limits")[name]
        return when(~signal.value().between(limits["lowest"], limits["highest"]), name)

    limits_df = adaptive_limits(flagged_df.filter(~col("base_failed")), policy)
    violations = array_compact(
        array(*(label_violation(*item) for item in SIGNALS.items()))
    )
    passes_checks = ~col("base_failed") & (size(violations) == 0)
    return broadcast_or_salted_join(flagged_df, limits_df, ["group"], "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        *alias_columns(kept=passes_checks, out_of_limits=violations),
    )


def adaptive_limits(stats_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return a `limits` map from signal to (lowest, highest) per language and source `group`."""
    signal_structs = [
        struct(*alias_columns(signal=lit(n), value=s.value()))
        for n, s in SIGNALS.items()
    ]
    language = struct("group.lang").alias("language")
    signals_df = stats_df.select("group", language, inline(array(*signal_structs)))
    sketches_df = checkpoint(
        sketches.build_sketches(signals_df, ["signal", "language", "group"], "value")
    )

    def compute_quantiles(name: str, *keys: str) -> DataFrame:
        probabilities = {"low": policy.tail, "median": 0.5, "high": 1 - policy.tail}
        quantiles_df = sketches.quantiles(
            sketches.merge_sketches(sketches_df, keys), keys, **probabilities
        )
        return quantiles_df.select(*keys, struct("n", *probabilities).alias(name))

    # Broadcast the corpus-wide quantiles, which have only one row per signal.
    fallback_df = compute_quantiles("of_language", "signal", "language").join(
        broadcast(compute_quantiles("of_corpus", "signal")), "signal"
    )
    group_quantiles_df = compute_quantiles("of_group", "signal", "language", "group")
    quantiles = (
        when(col("of_group.n") >= policy.min_documents, col("of_group"))
        .when(col("of_language.n") >= policy.min_documents, col("of_language"))
        .otherwise(col("of_corpus"))
    )

    def build_limits(name: str, signal: Signal) -> Column:
        median = quantiles["median"]
        min_tail = lit(signal.min_tail)
        lower = median - policy.reach * greatest(median - quantiles["low"], min_tail)
        upper = median + policy.reach * greatest(quantiles["high"] - median, min_tail)
        limits = alias_columns(
            lowest=lower if signal.low_is_bad else lit(0.0), highest=upper
        )
        return when(col("signal") == name, struct(*limits))

    map_entry = struct(
        "signal", coalesce(*(build_limits(*item) for item in SIGNALS.items()))
    )
    return (
        broadcast_or_salted_join(
            group_quantiles_df, fallback_df, ["signal", "language"]
        )
        .groupBy("group")
        .agg(map_from_entries(collect_list(map_entry)).alias("limits"))
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    normalized_texts = as_binaries(words.data, words.offsets[words.bounds]).view(
        pa.large_string()
    )
    line_stats = np.array(
        [_line_counts(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    return as_struct(
        n_words=words.counts,
        word_chars=pc.utf8_length(normalized_texts).to_numpy() - words.counts,
        n_symbols=line_stats[:, 0],
        n_dup_lines=line_stats[:, 1],
        n_repeat_words=_count_repeated_words(words),
        n_lines=line_stats[:, 2],
    )


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count a text's symbols, duplicate non-blank lines and total non-blank lines."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        len(lines),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    starts, ngrams_per_text = words.windows(REPEAT_WORDS)
    keys = window_hashes(words.hashes(), REPEAT_WORDS)[starts] + parent_indices(
        ngrams_per_text
    ).view(np.uint64)
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeat_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    return list_sums(
        coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WORDS),
        words.bounds,
    )
