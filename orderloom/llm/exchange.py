"""Shuffle word-level rows in compressed blocks.

Spark's per-row overhead would exceed the payload of such small rows. Blocks stay large only if each
task writes to few partitions, so wide shuffles take several hops, as in a radix sort. Routing
depends only on a row's target and current partition, so task retries route rows identically.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderloom.llm.arrays import find_runs

Batches = Iterable[pa.RecordBatch]

FAN_OUT = 512

_BLOCK_SCHEMA = "hop int, block binary"
_BUFFERED_ROWS = 250_000


@dataclass(frozen=True)
class Exchange:
    """Routes each row to the partition given by its `target` column, from 0 to `targets` - 1."""

    targets: int

    @property
    def _spans(self) -> list[int]:
        """For each hop, the size of the partition range that then contains a row and its target."""
        spans = [1]
        while spans[0] * FAN_OUT < self.targets:
            spans.insert(
                0, spans[0] * min(FAN_OUT, -(-self.targets // (spans[0] * FAN_OUT)))
            )
        return spans

    @property
    def hops(self) -> int:
        return len(self._spans)

    def pack(
        self, source: DataFrame, map_partition: Callable[[Batches], Batches]
    ) -> DataFrame:
        """Apply `map_partition` to each partition of `source` and pack the output into blocks."""
        return source.mapInArrow(
            lambda batches: _pack(self._spans[0], map_partition(batches)), _BLOCK_SCHEMA
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks into one partition per target. Use `unpack` to deserialize the rows."""
        first_span, *remaining_spans = self._spans
        num_partitions = -(-self.targets // first_span) * first_span
        for span in remaining_spans:
            shuffled = blocks.repartitionById(num_partitions, "hop")
            blocks = shuffled.mapInArrow(partial(_forward_blocks, span), _BLOCK_SCHEMA)
        return blocks.repartitionById(self.targets, "hop")


def unpack(batches: Batches) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer(), options=options)


def _forward_blocks(span: int, batches: Batches) -> Batches:
    return _pack(span, unpack(batches))


def _pack(span: int, batches: Batches) -> Batches:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BUFFERED_ROWS:
            yield _serialize_blocks(span, pa.concat_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _serialize_blocks(span, pa.concat_batches(buffer))
    # Workers are reused, so Arrow's memory pool would otherwise retain its peak allocation.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def _serialize_blocks(span: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by("target")
    next_hops = (
        batch["target"].to_numpy() // span * span
        + TaskContext.get().partitionId() % span
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    starts, lengths = find_runs(next_hops)
    for start, length in zip(starts, lengths):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch.slice(start, length))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"hop": pa.array(next_hops[starts], pa.int32()), "block": blocks}
    )
