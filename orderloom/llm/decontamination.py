"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets, ordered by ascending corpus
frequency. A document that meets the containment threshold must contain one of the window's rarest
shingles (its prefix), so only those are joined. Each match gives a candidate position for the
window, which is checked against positional and length bounds and verified by comparing the words.

Tasks pre-filter shingles with a Bloom filter of bounded size. All joins use the words themselves as
keys, so a benchmark that saturates the filter slows the job down but does not change the result.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from orderloom.algorithms.skew import salted_join
from orderloom.functions.rows import bind, with_columns_no_pushdown
from orderloom.llm.arrays import as_lists, as_struct, lengths_to_offsets, parent_indices
from orderloom.llm.batches import apply_text_kernel
from orderloom.llm.documents import doc_key, keyed_rows, text_or_empty
from orderloom.llm.staging import Stage, scratch, stored
from orderloom.llm.words import ALPHANUMERIC, Words, window_hashes

MAX_FILTER_BITS = 1 << 27

# Matches the same words as `ALPHANUMERIC`, provided A-Z have been lowercased.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BITS_PER_SHINGLE = 256
_SHINGLE_HITS_SCHEMA = (
    "array<struct<position:long,shingle:string,context_start:long,context:string>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage in a document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where at least a `containment` fraction of its shingles appear at their expected
    offsets. A containment of 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.containment <= 1
            or min(self.window_words, self.shingle_words) < 1
        ):
            raise ValueError(
                "containment must lie in (0, 1], and the counts must be positive"
            )

    def shingles(self, words: Column) -> Column:
        return _word_ngrams(words, self.shingle_words)

    def needed(self, shingles: Column) -> Column:
        """Return the minimum number of a window's shingles that must match."""
        return ceil(size(shingles) * lit(self.containment).cast("decimal(10,9)"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_hit (words covered by any match) and item_ids (sorted as strings).

    Case and punctuation are ignored. A null text has no words, and an item without words has no
    window. An item with a null id counts towards n_hit but is omitted from item_ids.
    """
    return _build_contamination_report(docs, benchmark, overlap).select(
        "doc.doc_id", "n_words", "n_hit", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark window."""
    contaminated = (
        _build_contamination_report(docs, benchmark, overlap)
        .filter("n_hit > 0")
        .select("doc")
        .distinct()
    )
    return (
        keyed_rows(docs, doc_key())
        .join(contaminated, "doc", "left_anti")
        .select("row.*")
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    with scratch(docs.sparkSession) as stage:
        item_windows = stage(_item_windows(benchmark, overlap))
        prefixes = stage(
            _select_prefix_shingles(
                item_windows.select("window").distinct(), docs, overlap, stage
            )
        )
        scan_result = _Lookout.of(prefixes).sightings(
            text_or_empty(), reach=overlap.window_words - 1
        )
        scanned = stage(
            docs.select(doc_key(), scan_result.alias("seen")).select("doc", "seen.*")
        )
        matches = stage(_find_occurrences(scanned, prefixes, overlap))

        word_position = explode(
            sequence("start", col("start") + col("length") - 1)
        ).alias("word")
        hit_counts = (
            matches.select("doc", word_position)
            .distinct()
            .groupBy("doc")
            .count()
            .toDF("doc", "n_hit")
        )
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        matched_windows = matches.select("doc", "window").distinct()
        matched_items = salted_join(
            matched_windows, item_windows, ["window"], keys_like=matches
        )
        defaults = {"n_hit": lit(0), "item_ids": array()}
        return stored(
            scanned.select("doc", "n_words")
            .join(
                hit_counts.join(matched_items.groupBy("doc").agg(item_ids), "doc"),
                "doc",
                "left",
            )
            .withColumns(
                {name: coalesce(name, value) for name, value in defaults.items()}
            )
        )


def _word_ngrams(words: Column, width: int) -> Column:
    """Return space-joined n-grams of `width` words. Shorter input yields a single n-gram."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    return bind(words, build_ngrams)


def _item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(_WORD), 0)
    items = with_columns_no_pushdown(
        benchmark.select(col("item_id").cast("string"), "text"), words=words
    )
    window = explode(_word_ngrams(col("words"), overlap.window_words)).alias("window")
    return items.filter(size("words") > 0).select("item_id", window).distinct()


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, overlap: OverlapConfig, stage: Stage
) -> DataFrame:
    """Return each window's k + 1 rarest shingles and their offsets, for k allowed mismatches."""
    shingled_windows = windows.withColumn(
        "shingles", overlap.shingles(split("window", " "))
    )
    max_mismatches = (size("shingles") - overlap.needed(col("shingles"))).alias("spare")
    exploded = posexplode("shingles").alias("offset", "shingle")
    shingles = stage(shingled_windows.select("window", max_mismatches, exploded))
    scanned = docs.select(
        _Lookout.of(shingles).sightings(text_or_empty(), reach=0).alias("seen")
    )
    counts = scanned.select(inline("seen.sightings")).groupBy("shingle").count()
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    return (
        salted_join(shingles, counts, ["shingle"], "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= spare + 1")
        .select("window", "offset", "shingle")
    )


def _find_occurrences(
    scanned: DataFrame, prefixes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return doc, window, start and length of each match, one row per matching prefix shingle."""
    window_words = split("window", " ")
    start = col("position") - col("offset")
    shingle_hits = scanned.select("doc", "n_words", inline("sightings"))
    candidates = salted_join(shingle_hits, prefixes, ["shingle"]).withColumns(
        {"start": start, "length": size(window_words)}
    )
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    context_offset = (start - col("context_start")).cast("int")
    doc_words = F.slice(split("context", " "), context_offset + 1, "length")
    match_flags = zip_with(
        overlap.shingles(doc_words), overlap.shingles(window_words), lambda a, b: a == b
    )
    is_contained = size(array_remove(match_flags, False)) >= overlap.needed(match_flags)
    return candidates.filter(when(in_bounds, is_contained)).select(
        "doc", "window", "start", "length"
    )


@dataclass(frozen=True)
class _Lookout:
    """A two-probe Bloom filter over shingles whose word counts are listed in `widths`."""

    widths: tuple[int, ...]
    cells: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Lookout":
        distinct_widths = collect_set(size(split("shingle", " ")))
        count, widths = shingles.agg(F.count("*"), distinct_widths).first()
        num_bits = min(
            1 << (_BITS_PER_SHINGLE * (count + 1)).bit_length(), MAX_FILTER_BITS
        )

        def compute_bit_positions(texts: pa.Array) -> pa.Array:
            words = Words(texts, ALPHANUMERIC)
            hashes = np.zeros(len(texts), np.uint64)
            word_hashes = words.hashes()
            for width in widths:
                indices = np.flatnonzero(words.counts == width)
                hashes[indices] = window_hashes(word_hashes, width)[
                    words.bounds[indices]
                ]
            bit_positions = np.column_stack([hashes, hashes >> 32]) & (num_bits - 1)
            return as_lists(
                bit_positions.ravel().astype(np.int32), 2 * np.arange(len(texts) + 1)
            )

        probes = shingles.select(
            apply_text_kernel(
                compute_bit_positions, col("shingle"), "array<int>"
            ).alias("bits")
        )
        nonzero_cells = (
            probes.select(explode("bits").alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, bit))"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(tuple(sorted(widths)), cells)

    def sightings(self, text: Column, reach: int) -> Column:
        """Return n_words and the filter hits, each with up to `reach` words of context per side."""

        def scan(texts: pa.Array) -> pa.Array:
            words = Words(texts, ALPHANUMERIC)
            starts, ends = self._passing(words)
            row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            text_starts = words.bounds[row_indices]
            context_starts = np.maximum(starts - reach, text_starts)
            context_ends = np.minimum(ends + reach, words.bounds[row_indices + 1])
            hits = as_struct(
                position=starts - text_starts,
                shingle=_as_text(words.spelled(starts, ends)),
                context_start=context_starts - text_starts,
                context=_as_text(words.spelled(context_starts, context_ends)),
            )
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
            return as_struct(n_words=words.counts, sightings=as_lists(hits, offsets))

        return apply_text_kernel(
            scan, text, f"n_words long, sightings {_SHINGLE_HITS_SCHEMA}"
        )

    def _passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each filter hit, in text order."""
        word_hashes, starts_by_width = words.hashes(), []
        for width in self.widths:
            hashes = window_hashes(word_hashes, width).view(np.int64)
            starts = np.flatnonzero(self._is_set(hashes))
            starts = starts[self._is_set(hashes[starts] >> 32)]
            text_ends = words.bounds[
                np.searchsorted(words.bounds, starts, side="right")
            ]
            starts_by_width.append(starts[starts + width <= text_ends])
        starts = np.concatenate([np.zeros(0, np.int64), *starts_by_width])
        ends = (
            starts
            + np.array(self.widths, np.int64)[
                parent_indices([len(group) for group in starts_by_width])
            ]
        )
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.cells[hashes >> 6 & (len(self.cells) - 1)] >> (hashes & 63) & 1
        ).astype(bool)


def _as_text(word_spans: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(word_spans.cast(pa.string()), " ")
