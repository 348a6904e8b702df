"""Cross-document substring deduplication using prefix-partitioned suffix trees.

1. Prefixes are extended word by word until each matches few enough suffixes, and are then packed
   into groups that fit in a task's memory.
2. Each suffix is shuffled to its group, where the subtrees are built from the actual bytes. The
   leaves under an internal node at depth `min_words` share a passage of that length.
3. Leaves at consecutive positions in a document are merged into maximal repeats.

A passage frequent enough to overflow a group on its own becomes a full-depth node in the top tree.
Its first document is found with an aggregation, and its leaves are never shuffled.

Shuffling a suffix with its words is expensive, and most suffixes would end up as singleton leaves.
The trees are therefore built over `find_candidate_passages`, which prunes only such suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnull,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.anchors import find_candidate_passages
from orderloom.llm.arrays import (
    as_binaries,
    lengths_to_offsets,
    coverage_mask,
    list_sums,
    mix64,
    parent_indices,
    find_runs,
)
from orderloom.llm.batches import iter_chunks
from orderloom.llm.documents import doc_id, doc_key, text_or_empty
from orderloom.llm.exchange import Batches, Exchange, unpack
from orderloom.llm.staging import (
    Stage,
    configured,
    checkpoint_partitioned,
    scratch,
    shuffle_partitions,
    stored,
)
from orderloom.llm.suffix_trees import (
    PrefixPartitioner,
    min_doc_id_per_node,
    extend_prefix_hashes,
)
from orderloom.llm.words import Words

# The top tree is sent to every task, so its prefix count is capped. If a corpus has more hot
# prefixes than this, the minimum prefix length is increased instead.
MAX_TOP_PREFIXES = 1 << 20

# A prefix is hot if it fills 1 / _PREFIXES_PER_GROUP of a group, which corresponds to
# _SAMPLES_PER_PREFIX occurrences in the sample.
_PREFIXES_PER_GROUP = 16
_SAMPLES_PER_PREFIX = 16

# The anchors for this many bytes of text take less space than one suffix with its words.
_TEXT_BYTES_PER_SUFFIX = 32

_MIN_GROUPS_PER_WAVE = 8
_KEY = ["doc_id", "text_hash"]


def remove_repeats(
    docs: DataFrame,
    *,
    min_words: int = 13,
    group_suffixes: int = 500_000,
    waves: int = 4,
) -> DataFrame:
    """Remove the spans reported by `find_maximal_repeats` from each document.

    Returns doc_id, n_words, n_removed, repeats (start, n_words and first_doc_id of each) and text,
    the remaining words joined by single spaces. Null or blank input gives no words and empty text.
    """
    docs = docs.select("doc_id", "text", _text_hash_if_needed(docs).alias("text_hash"))
    text_hash = col("text_hash")
    # Pre-partition for the two joins on this key: extracting passages and removing repeats.
    docs = checkpoint_partitioned(docs, col("doc_id").cast("long"), text_hash)
    spans_df = find_maximal_repeats(
        docs,
        min_words=min_words,
        group_suffixes=group_suffixes,
        waves=waves,
        text_hash=text_hash,
    )
    spans = sort_array(collect_list(struct("start", "n_words", "first_doc_id")))
    repeats_df = spans_df.groupBy(_KEY).agg(spans.alias("repeats"))
    annotated_df = _texts(docs, text_hash).join(repeats_df, _KEY, "left")
    annotated_df = annotated_df.select(
        "doc_id", "text", coalesce("repeats", array()).alias("repeats")
    )
    repeats_type = annotated_df.schema["repeats"].dataType.simpleString()
    schema = f"doc_id long, n_words long, n_removed long, repeats {repeats_type}, text string"
    return annotated_df.mapInArrow(_remove_spans, schema)


def find_maximal_repeats(
    docs: DataFrame,
    *,
    min_words: int = 13,
    group_suffixes: int = 500_000,
    waves: int = 4,
    text_hash: Column | None = None,
) -> DataFrame:
    """Find maximal spans whose `min_words`-grams all first occur in the same earlier document.

    Returns doc_id, text_hash, start (0-based word offset), n_words and the smaller first_doc_id.
    Repeats within one id are ignored, so duplicate rows do not match each other. Rows with a null
    id have no ordering, so they neither contain repeats nor count as a first occurrence.
    `text_hash` overrides the hash with a non-null bigint that distinguishes texts sharing an id.

    A group holds about `group_suffixes` suffixes. The groups are built in up to `waves` passes over
    the passages, and only one wave's suffixes are on disk at a time. If the corpus needs a
    multi-hop shuffle, the wave count is multiplied by the hop count. Neither parameter affects the
    result.
    """
    if min(min_words, group_suffixes, waves) < 1:
        raise ValueError("min_words, group_suffixes and waves must be positive")
    texts_df = _texts(docs, text_hash).where("doc_id is not null")
    with scratch(docs.sparkSession) as stage:
        task_bytes = group_suffixes * _TEXT_BYTES_PER_SUFFIX
        passages_df = find_candidate_passages(texts_df, min_words, task_bytes, stage)
        layout = _plan_layout(passages_df, min_words, group_suffixes, waves, stage)
        match_dfs = [
            stage(_search_wave(passages_df, layout, wave))
            for wave in range(layout.waves)
        ]
        if layout.has_deep_top:
            match_dfs.append(_search_tree_top(passages_df, layout))
        bucketed_df = layout.buckets.deliver(reduce(DataFrame.union, match_dfs))
        schema = "doc_id long, text_hash long, first_doc_id long, start int, last int"
        span_length = (col("last") - col("start") + min_words).alias("n_words")
        merged_df = bucketed_df.mapInArrow(_merge_bucket_spans, schema)
        return stored(merged_df.select(*_KEY, "start", span_length, "first_doc_id"))


def _texts(docs: DataFrame, text_hash: Column | None) -> DataFrame:
    key = (
        doc_key() if text_hash is None else doc_key().withField("text_hash", text_hash)
    )
    return docs.select(key.alias("doc"), text_or_empty()).select("doc.*", "text")


def _text_hash_if_needed(docs: DataFrame) -> Column:
    """Return the text hash, or 0 if ids are unique. Null-id rows are always hashed to avoid skew.

    This value is shuffled with every anchor and suffix, and hashes do not compress.
    """
    ids_df = docs.select(doc_id())
    # Disable AQE: ids are so small that it would coalesce millions of them into one task.
    with configured(docs.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        has_duplicate_ids = ids_df.selectExpr(
            "count(doc_id) > count(distinct doc_id)"
        ).first()[0]
    return when(isnull(doc_id()) | has_duplicate_ids, xxhash64("text")).otherwise(0)


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning of each wave's suffixes into groups, and of matches into buckets by document."""

    top: PrefixPartitioner
    has_deep_top: bool
    waves: int
    groups: Exchange
    buckets: Exchange


class _Suffixes:
    """The suffixes of at least `depth` words in a chunk of passages."""

    def __init__(self, rows: pa.RecordBatch, depth: int) -> None:
        self.rows, self.words = rows, Words(rows["text"])
        self.hashes = self.words.hashes()
        self.starts, suffixes_per_text = self.words.windows(depth)
        self._row_of = parent_indices(suffixes_per_text)

    def places(self, indices: np.ndarray) -> pa.RecordBatch:
        """Return the document key and starting word offset of each suffix in `indices`."""
        row_indices = self._row_of[indices]
        passage_offsets = self.starts[indices] - self.words.bounds[row_indices]
        doc_offsets = pa.array(
            self.rows["start"].to_numpy()[row_indices] + passage_offsets, pa.int32()
        )
        return (
            self.rows.select(_KEY).take(row_indices).append_column("start", doc_offsets)
        )


def _iter_suffixes(batches: Batches, depth: int) -> Iterator[_Suffixes]:
    return (
        _Suffixes(batch[chunk], depth)
        for batch in batches
        for chunk in iter_chunks(batch["text"])
    )


def _plan_layout(
    passages_df: DataFrame, depth: int, group_suffixes: int, waves: int, stage: Stage
) -> _PartitionLayout:
    """Choose partition prefixes from a small suffix sample. The choice never affects the result."""
    stride = ceil(group_suffixes / _PREFIXES_PER_GROUP / _SAMPLES_PER_PREFIX)
    sample_df = passages_df.mapInArrow(
        partial(_sample_prefixes, depth, stride), "length long, prefix long"
    )
    counts_df = stage(sample_df.groupBy("length", "prefix").count())
    is_hot = col("count") >= _SAMPLES_PER_PREFIX
    length_stats = (
        counts_df.groupBy("length").agg(F.sum("count"), count_if(is_hot)).collect()
    )
    hot_count_by_length = {length: hot_count for length, _, hot_count in length_stats}
    min_length = 1
    while min_length < depth and sum(hot_count_by_length.values()) > MAX_TOP_PREFIXES:
        del hot_count_by_length[min_length]
        min_length += 1
    hot_df = counts_df.where(is_hot & (col("length") >= min_length))
    hot_prefixes = (
        hot_df.orderBy(desc("count")).limit(MAX_TOP_PREFIXES).toArrow()["prefix"]
    )
    partitioner = PrefixPartitioner(
        depth, min_length, pd.Index(hot_prefixes.unique().to_numpy())
    )

    num_groups = (
        max((num_samples for _, num_samples, _ in length_stats), default=1)
        * stride
        / group_suffixes
    )
    waves = min(waves, ceil(num_groups / _MIN_GROUPS_PER_WAVE))
    waves *= Exchange(ceil(num_groups / waves)).hops
    num_partitions = shuffle_partitions(passages_df.sparkSession)
    # A match is a quarter of the size of its suffix.
    exchanges = (
        Exchange(max(num_partitions, ceil(num_groups / divisor)))
        for divisor in (waves, 4)
    )
    return _PartitionLayout(
        partitioner, bool(hot_count_by_length.get(depth)), waves, *exchanges
    )


def _sample_prefixes(depth: int, stride: int, batches: Batches) -> Batches:
    """Sample about one in `stride` suffixes and yield prefix hashes of each length up to `depth`."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for suffixes in _iter_suffixes(batches, depth):
        num_samples = rng.binomial(len(suffixes.starts), 1 / stride)
        starts = rng.choice(suffixes.starts, num_samples, replace=False)
        prefixes = np.zeros((depth + 1, num_samples), np.int64)
        for length in range(depth):
            prefixes[length + 1] = extend_prefix_hashes(
                prefixes[length], suffixes.hashes[starts + length]
            )
        lengths = np.repeat(np.arange(1, depth + 1), num_samples)
        yield pa.record_batch({"length": lengths, "prefix": prefixes[1:].ravel()})


def _search_wave(
    passages_df: DataFrame, layout: _PartitionLayout, wave: int
) -> DataFrame:
    """Return packed blocks of matches under the full-depth nodes in one wave's groups."""
    depth = layout.top.depth
    groups_per_wave = layout.groups.targets

    def route_suffixes(batches: Batches) -> Batches:
        for suffixes in _iter_suffixes(batches, depth):
            prefixes, hot_indices = layout.top.prefixes(
                suffixes.hashes, suffixes.starts
            )
            group_ids = (
                (prefixes & 0xFFFFFFFF) * (groups_per_wave * layout.waves) >> 32
            ) - wave * groups_per_wave
            group_ids[hot_indices] = -1
            wave_indices = np.flatnonzero(
                (group_ids >= 0) & (group_ids < groups_per_wave)
            )
            starts = suffixes.starts[wave_indices]
            labels = suffixes.words.spelled(starts, starts + depth)
            rows = suffixes.places(wave_indices).append_column("label", labels)
            yield rows.append_column(
                "target", pa.array(group_ids[wave_indices], pa.int32())
            )

    def find_matches(batches: Batches) -> Batches:
        if parts := list(unpack(batches)):
            positions = pa.concat_batches(
                [part.select([*_KEY, "start"]) for part in parts]
            )
            labels = pa.chunked_array([part["label"] for part in parts])
            first_doc_ids = min_doc_id_per_node(labels, positions["doc_id"].to_numpy())
            yield _build_match_batch(layout, positions, first_doc_ids)

    return layout.buckets.pack(
        layout.groups.deliver(layout.groups.pack(passages_df, route_suffixes)),
        find_matches,
    )


def _search_tree_top(passages_df: DataFrame, layout: _PartitionLayout) -> DataFrame:
    """Return packed blocks of matches under the full-depth nodes in the top tree."""

    def iter_hot_leaves(
        batches: Batches,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for suffixes in _iter_suffixes(batches, layout.top.depth):
            prefixes, hot_indices = layout.top.prefixes(
                suffixes.hashes, suffixes.starts
            )
            yield suffixes.places(hot_indices), prefixes[hot_indices]

    def emit_node_doc_pairs(batches: Batches) -> Batches:
        for positions, nodes in iter_hot_leaves(batches):
            yield pa.record_batch({"node": nodes, "doc_id": positions["doc_id"]})

    docs_by_node = passages_df.mapInArrow(
        emit_node_doc_pairs, "node long, doc_id long"
    ).groupBy("node")
    first_docs = docs_by_node.agg(F.min("doc_id").alias("doc_id")).toArrow()
    first_doc_by_node = pd.Series(
        first_docs["doc_id"].to_numpy(), first_docs["node"].to_numpy()
    )

    def find_matches(batches: Batches) -> Batches:
        for positions, nodes in iter_hot_leaves(batches):
            yield _build_match_batch(
                layout, positions, first_doc_by_node.loc[nodes].to_numpy()
            )

    return layout.buckets.pack(passages_df, find_matches)


def _build_match_batch(
    layout: _PartitionLayout, positions: pa.RecordBatch, first_doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Return the spans that match an earlier document, bucketed by their own document key."""
    leaves = positions.add_column(2, "first_doc_id", pa.array(first_doc_ids))
    leaves = leaves.filter(first_doc_ids < positions["doc_id"].to_numpy())
    spans = _merge_adjacent_spans(leaves.append_column("last", leaves["start"]))
    doc_ids, text_hashes = (spans[name].to_numpy().view(np.uint64) for name in _KEY)
    return spans.append_column(
        "target", pa.array(mix64(doc_ids + text_hashes) % layout.buckets.targets)
    )


def _merge_bucket_spans(batches: Batches) -> Batches:
    if spans := list(unpack(batches)):
        yield _merge_adjacent_spans(pa.concat_batches(spans).drop_columns("target"))


def _merge_adjacent_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent [`start`, `last`] spans that share a document key and first_doc_id."""
    group_keys = [*_KEY, "first_doc_id"]
    spans = spans.sort_by([(name, "ascending") for name in [*group_keys, "start"]])
    start = spans["start"].to_numpy()
    last = spans["last"].to_numpy()
    run_ids = np.cumsum(start > np.roll(last, 1) + 1)
    run_starts, _ = find_runs(run_ids, *(spans[name].to_numpy() for name in group_keys))
    ends = pa.array(np.maximum.reduceat(last, run_starts))
    return spans.drop_columns("last").take(run_starts).append_column("last", ends)


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            rows = batch[chunk]
            words = Words(rows["text"])
            repeats = rows["repeats"].flatten()
            text_starts = np.repeat(words.bounds[:-1], rows["repeats"].value_lengths())
            starts = text_starts + repeats.field("start").to_numpy()
            is_removed = coverage_mask(
                len(words), starts, starts + repeats.field("n_words").to_numpy()
            )
            lengths = np.diff(words.offsets)
            data = words.data[: words.offsets[-1]][np.repeat(~is_removed, lengths)]
            deduped_texts = as_binaries(
                data, lengths_to_offsets(lengths * ~is_removed)[words.bounds]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": words.counts,
                    "n_removed": list_sums(is_removed, words.bounds),
                    "repeats": rows["repeats"],
                    "text": pc.ascii_rtrim(
                        deduped_texts.cast(pa.binary()).view(pa.string()), " "
                    ),
                }
            )
