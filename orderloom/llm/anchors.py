"""Prefilter documents to candidate passages that may contain duplicate word windows.

A window's anchor is its minimum-hash n-gram, where n is two thirds of the window width (winnowing;
Schleimer et al., 2003). Identical windows have identical anchors, so a window with a unique anchor
cannot occur in another document. Adjacent windows usually share an anchor, and each such run is
shuffled as a single row without its text. Hash collisions can only add false positives.
"""

from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length, struct

from orderloom.llm.arrays import mix64, parent_indices, find_runs
from orderloom.llm.batches import iter_chunks
from orderloom.llm.exchange import Batches, Exchange, unpack
from orderloom.llm.staging import Stage, shuffle_partitions
from orderloom.llm.words import Words, window_hashes

# Content-defined chunking: splitting before about one in this many anchors keeps passages short
# and gives duplicate texts the same boundaries.
_RUNS_PER_PASSAGE = 32

_KEY = ["doc_id", "text_hash"]
_POSITION_SCHEMA = "doc_id long, text_hash long, start int, anchor int"


def find_candidate_passages(
    texts: DataFrame, width: int, task_bytes: int, stage: Stage
) -> DataFrame:
    """Find passages covering every `width`-word window shared by texts, with few false positives.

    Returns doc_id, text_hash, start (a zero-based word offset) and text. Each task processes the
    anchors for about `task_bytes` of text. Similar passages are sorted together so that data
    extracted from them compresses well.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    exchange = Exchange(
        max(shuffle_partitions(texts.sparkSession), ceil(total_bytes / task_bytes))
    )
    # A run's target partition depends on its batch, so a retried task must get the same batches.
    sorted_texts = texts.sortWithinPartitions(_KEY)
    by_anchor = exchange.deliver(
        exchange.pack(sorted_texts, partial(_emit_anchor_runs, width, exchange.targets))
    )
    by_document = exchange.deliver(
        exchange.pack(by_anchor, partial(_filter_repeated_anchors, exchange.targets))
    )
    spans = (
        by_document.mapInArrow(_merge_adjacent_runs, f"{_POSITION_SCHEMA}, windows int")
        .groupBy(_KEY)
        .agg(collect_list(struct("start", "anchor", "windows")).alias("spans"))
    )
    with_spans = texts.join(spans, _KEY)
    passages = stage(
        with_spans.mapInArrow(
            partial(_extract_passage_text, width), f"{_POSITION_SCHEMA}, text binary"
        )
    )
    repartitioned = passages.repartitionByRange(exchange.targets, "anchor", *_KEY)
    return stage(repartitioned.sortWithinPartitions("anchor").drop("anchor"))


def _find_anchor_runs(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return `start`, `windows` and the anchor `hash` for each run of windows sharing an anchor."""
    words = Words(batch["text"])
    ngram_size = max(1, 2 * width // 3)
    ngram_hashes = window_hashes(words.hashes(), ngram_size)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, width - ngram_size + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    window_starts, window_counts = words.windows(width)
    window_rows = parent_indices(window_counts)
    run_starts, run_lengths = find_runs(window_rows, min_hashes[window_starts])
    row_indices = window_rows[run_starts]
    word_offsets = window_starts[run_starts]
    return (
        batch.select(_KEY)
        .take(row_indices)
        .append_column(
            "start", pa.array(word_offsets - words.bounds[row_indices], pa.int32())
        )
        .append_column("windows", pa.array(run_lengths, pa.int32()))
        .append_column("hash", pa.array(mix64(min_hashes[word_offsets])))
    )


def _emit_anchor_runs(width: int, targets: int, batches: Batches) -> Batches:
    """Yield runs with a target partition, within which the low 32 hash bits identify the anchor."""
    for batch in batches:
        runs = pa.concat_batches(
            _find_anchor_runs(batch[chunk], width)
            for chunk in iter_chunks(batch["text"])
        )
        hashes = runs["hash"].to_numpy()
        # An anchor repeated within a batch is a known duplicate. Only its first run is co-located
        # with those from other batches; the rest are salted so common n-grams do not cause skew.
        salts = _document_hashes(runs) * pd.Index(hashes).duplicated()
        yield (
            runs.drop_columns("hash")
            .append_column("anchor", pa.array(hashes.astype(np.int32)))
            .append_column("recurs", pa.array(pd.Index(hashes).duplicated(keep=False)))
            .append_column(
                "target", pa.array(mix64(hashes + salts) % targets, pa.int32())
            )
        )


def _filter_repeated_anchors(targets: int, batches: Batches) -> Batches:
    """Keep runs whose anchor occurs more than once and assign target partitions by document."""
    if unpacked := list(unpack(batches)):
        runs = pa.concat_batches(unpacked)
        is_duplicate = pd.Index(runs["anchor"].to_numpy()).duplicated(keep=False)
        runs = runs.filter(is_duplicate | runs["recurs"].to_numpy(zero_copy_only=False))
        runs = _sort_and_deduplicate_runs(runs.drop_columns(["recurs", "target"]))
        yield runs.append_column(
            "target", pa.array(_document_hashes(runs) % targets, pa.int32())
        )


def _merge_adjacent_runs(batches: Batches) -> Batches:
    """Merge adjacent runs into passage spans, keeping the minimum anchor of each span."""
    if unpacked := list(unpack(batches)):
        runs = _sort_and_deduplicate_runs(pa.concat_batches(unpacked))
        start, windows, anchor = (
            runs[name].to_numpy() for name in ("start", "windows", "anchor")
        )
        is_boundary = (start != np.roll(start + windows, 1)) | (
            anchor % _RUNS_PER_PASSAGE == 0
        )
        span_starts, _ = find_runs(
            np.cumsum(is_boundary), *(runs[name].to_numpy() for name in _KEY)
        )
        yield (
            runs.select([*_KEY, "start"])
            .take(span_starts)
            .append_column("anchor", pa.array(np.minimum.reduceat(anchor, span_starts)))
            .append_column(
                "windows", pa.array(np.add.reduceat(windows, span_starts), pa.int32())
            )
        )


def _extract_passage_text(width: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            rows = batch[chunk]
            words = Words(rows["text"])
            spans = rows["spans"].flatten()
            row_indices = parent_indices(rows["spans"].value_lengths().to_numpy())
            starts = words.bounds[row_indices] + spans.field("start").to_numpy()
            text = words.spelled(
                starts, starts + spans.field("windows").to_numpy() + width - 1
            )
            yield (
                rows.select(_KEY)
                .take(row_indices)
                .append_column("start", spans.field("start"))
                .append_column("anchor", spans.field("anchor"))
                .append_column("text", text.cast(pa.binary()))
            )


def _document_hashes(runs: pa.RecordBatch) -> np.ndarray:
    doc_ids, text_hashes = (runs[name].to_numpy().view(np.uint64) for name in _KEY)
    return mix64(doc_ids + text_hashes)


def _sort_and_deduplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort runs by document and start, dropping duplicates caused by repeated input rows."""
    sort_keys = [*_KEY, "start"]
    runs = runs.sort_by([(name, "ascending") for name in sort_keys])
    first_indices, _ = find_runs(*(runs[name].to_numpy() for name in sort_keys))
    return runs.take(first_indices)
