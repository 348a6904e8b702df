"""Write a corpus as shards of token ids, in training order.

Documents are tokenised, concatenated in a pseudorandom order and split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a slot, and each range of slots becomes
one shard file. Every sequence has the same size in bytes, so a trainer reads the files sequentially
and can resume at any slot with a single seek.

    <folder>/shard-000000.bin ...   little-endian token ids
    <folder>/index/                 Parquet index mapping each slot to its documents
    <folder>/manifest.json          the `Manifest`; written last as a completion marker
"""

import json
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.rows import alias_columns
from orderloom.llm.arrays import as_binaries, mix64
from orderloom.llm.batches import iter_chunks
from orderloom.llm.documents import doc_id, text_or_empty
from orderloom.llm.packing import split_into_blocks, int_div
from orderloom.llm.permutations import feistel
from orderloom.llm.staging import scratch, stored
from orderloom.llm.tokenizer import Tokenizer
from orderloom.sources.files import Files

MANIFEST = "manifest.json"
INDEX = pa.schema(
    {
        "slot": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "crc32": pa.int64(),
    }
)

# Hash bits used to bucket documents into parallel lanes; one offset per lane is broadcast.
_LANE_BITS = 16
# Each distinct word is encoded once per chunk, so larger chunks benefit more from deduplication.
_CHUNK_BYTES = 6 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. The last sequence is padded with `end_of_text`."""

    tokenizer: str
    id_type: str
    end_of_text: int
    tokens: int
    sequence_tokens: int
    shard_sequences: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.id_bytes


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Write `docs` as token shards to a new `folder` on shared storage, and return the index.

    Each row is one document, terminated by `end_of_text`; a null or empty text yields only that
    token. Duplicate rows are kept and scattered across the output. The output is deterministic for
    the same rows and key, except that the positions of duplicates also depend on partitioning.
    Shards are written in `waves` passes, each of which shuffles only its own subset of the ids.
    """
    if min(sequence_tokens, shard_sequences, waves) < 1:
        raise ValueError("sequence_tokens, shard_sequences and waves must be positive")
    files = Files(docs.sparkSession, folder)
    if files.exists("index") or files.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds token shards")
    tokenizer_metadata = tokenizer.name, tokenizer.id_type.str, tokenizer.end_of_text

    with scratch(docs.sparkSession) as stage:
        tokenized = stage(_tokenize_with_offsets(docs, tokenizer, key))
        lanes = stage(tokenized.groupBy("lane").agg(F.sum("size").alias("tokens")))
        num_tokens = lanes.agg(F.sum("tokens")).first()[0] or 0
        manifest = Manifest(
            *tokenizer_metadata, num_tokens, sequence_tokens, shard_sequences, key
        )
        segments = _split_into_segments(tokenized, lanes, manifest)
        num_shards = max(manifest.shards, 1)
        shards_per_wave = -(-num_shards // waves)
        for first_shard in range(0, num_shards, shards_per_wave):
            wave_index = (
                segments.where(
                    col("shard").between(first_shard, first_shard + shards_per_wave - 1)
                )
                .repartitionById(shards_per_wave, "shard")
                .sortWithinPartitions("slot", "position")
                .mapInArrow(
                    partial(_write_shards, folder, manifest), from_arrow_schema(INDEX)
                )
            )
            stored(wave_index, f"{folder}/index/first_shard={first_shard}")
    files.publish(MANIFEST, json.dumps(asdict(manifest), indent=2))
    return docs.sparkSession.read.parquet(f"{folder}/index").select(INDEX.names)


def read_manifest(folder: str) -> Manifest:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. No Spark session is required."""
    manifest, (fs, path) = read_manifest(folder), FileSystem.from_uri(folder)
    first_shard, num_skipped = divmod(
        min(first_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with fs.open_input_file(_shard_file(path, shard)) as file:
            file.seek(num_skipped * manifest.stride if shard == first_shard else 0)
            while sequence := file.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.id_type)


def _shard_file(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:06}.bin"


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer: Tokenizer, key: int
) -> DataFrame:
    """Return each document's packed token `ids`, token count `size`, `lane` and offset within it."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        hash_counts = Counter()
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                rows, salts = batch[chunk], []
                for row_hash in rows["content"].to_pylist():
                    salts.append(hash_counts[row_hash])
                    hash_counts[row_hash] += 1
                sort_keys = mix64(
                    (rows["content"].to_numpy() + salts).view(np.uint64)
                ).view(np.int64)
                ids, offsets = tokenizer.encode(rows["text"])
                packed = as_binaries(ids.view(np.uint8), offsets * ids.itemsize).cast(
                    pa.binary()
                )
                columns = {
                    "doc_id": rows["doc_id"],
                    "place": sort_keys,
                    "size": np.diff(offsets),
                }
                yield pa.record_batch(columns | {"ids": packed})

    content_hash = xxhash64(lit(key), doc_id(), "text")
    texts = docs.select(
        doc_id(),
        *alias_columns(content=content_hash, text=make_valid_utf8(text_or_empty())),
    )
    tokenized = texts.mapInArrow(
        tokenize_batches, "doc_id long, place long, size long, ids binary"
    )
    lane_window = (
        Window.partitionBy("lane")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        tokenized.withColumn("lane", shiftright("place", 64 - _LANE_BITS))
        .withColumn("in_lane", F.sum("size").over(lane_window) - col("size"))
        .drop("place")
    )


def _split_into_segments(
    tokenized: DataFrame, lanes: DataFrame, manifest: Manifest
) -> DataFrame:
    """Split documents at sequence boundaries and assign each segment its slot and shard."""

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            slots = feistel(batch["block"].to_numpy(), manifest.sequences, manifest.key)
            yield batch.drop_columns("block").append_column("slot", pa.array(slots))

    lane_offset = F.sum("tokens").over(Window.orderBy("lane")) - col("tokens")
    lanes = broadcast(lanes.select("lane", lane_offset.alias("before_lane")))
    offset = col("before_lane") + col("in_lane")
    id_bytes = manifest.id_bytes
    segments = split_into_blocks(
        tokenized.join(lanes, "lane"), offset, manifest.sequence_tokens
    )
    first_byte, length = (
        col(name).cast("int") * id_bytes for name in ("start", "length")
    )
    ids = substring("ids", first_byte + 1, length).alias("ids")
    return (
        segments.select("block", "position", "doc_id", ids)
        .mapInArrow(assign_slots, "position long, doc_id long, ids binary, slot long")
        .withColumn(
            "shard", int_div(col("slot"), lit(manifest.shard_sequences)).cast("int")
        )
    )


def _write_shards(
    folder: str, manifest: Manifest, batches: Iterable[pa.RecordBatch]
) -> Iterable[pa.RecordBatch]:
    """Write sorted segments to their shard files and yield an index row for each sequence.

    Each shard is written to a temporary file and renamed once complete. Task retries are idempotent.
    """
    fs, path = FileSystem.from_uri(folder)
    padding = np.full(
        manifest.sequence_tokens, manifest.end_of_text, manifest.id_type
    ).tobytes()
    segments = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_segments in groupby(segments, itemgetter("shard")):
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for slot, slot_segments in groupby(shard_segments, itemgetter("slot")):
                doc_ids, parts = zip(
                    *((row["doc_id"], row["ids"]) for row in slot_segments)
                )
                ids = b"".join(parts)
                sequence = ids + padding[len(ids) :]
                offset, num_tokens = (
                    len(index_rows) * manifest.stride,
                    len(ids) // manifest.id_bytes,
                )
                index_rows.append(
                    (slot, shard, offset, num_tokens, doc_ids, zlib.crc32(sequence))
                )
                file.write(sequence)
        fs.move(temp_path, _shard_file(path, shard))
        yield pa.record_batch(list(zip(*index_rows)), schema=INDEX)
