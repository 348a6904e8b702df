"""Tests that documents round-trip losslessly through token shards."""

import base64
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.documents import read_corpus_table
from orderloom.llm.permutations import feistel
from orderloom.llm.token_shards import read_manifest, read_sequences, write_token_shards
from orderloom.llm.tokenizer import PRETOKENIZE_PATTERN, Tokenizer
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
)

SMALL_SHARD_OPTIONS = {"sequence_tokens": 64, "shard_sequences": 50}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def plain(tokenizer):
    lines = map(bytes.split, tokenizer.rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def docs():
    generator = TextGenerator(7)
    return [
        Doc(doc_id, generator.text(generator.randrange(60))) for doc_id in range(150)
    ]


def decode_shard_texts(shard_dir, encoding):
    """Invert the permutation, split on end-of-text tokens and count the decoded texts."""
    manifest = read_manifest(shard_dir)
    sequences_by_slot = np.array(list(read_sequences(shard_dir)))
    slots = feistel(np.arange(manifest.sequences), manifest.sequences, manifest.key)
    token_ids, padding = np.split(sequences_by_slot[slots].ravel(), [manifest.tokens])
    assert set(padding) <= {manifest.end_of_text}
    eot_positions = [-1, *np.flatnonzero(token_ids == manifest.end_of_text)]
    return Counter(
        encoding.decode(token_ids[prev_end + 1 : end].tolist())
        for prev_end, end in pairwise(eot_positions)
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("as'é1 <>  \n\t  \x1c\x85😀", max_size=30), min_size=1, max_size=5)
)
def test_deduplicated_word_encoding_matches_tiktoken(tokenizer, plain, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [[*plain.encode_ordinary(text), tokenizer.end_of_text] for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_round_trip_preserves_edge_case_rows(spark, output, tokenizer, plain):
    write_token_shards(
        add_conflicting_columns(create_docs_df(spark, make_edge_case_docs())),
        output,
        tokenizer,
        shard_sequences=64,
    )
    assert decode_shard_texts(output, plain) == Counter(
        doc.text or "" for doc in make_edge_case_docs()
    )


def test_shards_have_fixed_stride_and_support_resumed_reads(
    spark, output, tokenizer, plain, docs
):
    index = sorted(
        write_token_shards(
            create_docs_df(spark, docs), output, tokenizer, **SMALL_SHARD_OPTIONS
        ).collect()
    )
    assert decode_shard_texts(output, plain) == Counter(doc.text for doc in docs)
    manifest = read_manifest(output)
    files = sorted(Path(output).glob("*.bin"))
    assert [row.slot for row in index] == list(range(manifest.sequences))
    assert {file.stat().st_size for file in files[:-1]} == {50 * manifest.stride}
    for row in index:
        sequence_bytes = files[row.shard].read_bytes()[row.byte_offset :][
            : manifest.stride
        ]
        assert zlib.crc32(sequence_bytes) == row.crc32
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(range(len(docs)))
    for slot in (49, 50, 123, len(index), len(index) + 99):
        resumed_checksums = map(zlib.crc32, read_sequences(output, slot))
        assert list(resumed_checksums) == [row.crc32 for row in index[slot:]]
    with pytest.raises(FileExistsError):
        write_token_shards(create_docs_df(spark, docs), output, tokenizer)


def test_sequence_order_depends_on_key_not_partitioning(
    spark, tmp_path, tokenizer, docs
):
    def write_and_read_bytes(dir_name, docs_df, key):
        write_token_shards(
            docs_df, str(tmp_path / dir_name), tokenizer, key=key, **SMALL_SHARD_OPTIONS
        )
        return b"".join(read_sequences(str(tmp_path / dir_name)))

    baseline = write_and_read_bytes("first", create_docs_df(spark, docs, 1), key=1)
    assert (
        write_and_read_bytes("same key", create_docs_df(spark, docs[::-1], 4), key=1)
        == baseline
    )
    assert (
        write_and_read_bytes("other", create_docs_df(spark, docs, 1), key=2) != baseline
    )


def test_handles_empty_input(spark, output, tokenizer):
    assert write_token_shards(create_docs_df(spark, []), output, tokenizer).isEmpty()
    assert list(read_sequences(output)) == []


def test_query_writes_every_document(spark, sample, output, plain):
    queries.training_sequences(spark, sample, output=output)
    expected_counts = Counter(
        row.text for row in read_corpus_table(spark, sample).collect()
    )
    assert decode_shard_texts(output, plain) == expected_counts
