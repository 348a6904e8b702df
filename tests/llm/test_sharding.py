"""Tests that shards are balanced and have contiguous slots, regardless of keys and record sizes."""

import zlib

import pytest
from pyspark.sql.functions import col, octet_length

from orderloom.llm import queries
from orderloom.llm.documents import read_corpus_table
from orderloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import group_rows


def assign_shards_by_text(df, n_shards=8):
    size = octet_length("text") + 1
    return assign_shards(df, n_shards, key=col("text"), tie=col("doc_id"), size=size)


def assert_contiguous_slots(rows):
    for group in group_rows(rows, "shard").values():
        assert sorted(row.slot for row in group) == list(range(len(group)))


def assert_balanced_shards(rows, tolerance):
    sizes = {
        shard: sum(row.size for row in group)
        for shard, group in group_rows(rows, "shard").items()
    }
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=tolerance
    )
    assert_contiguous_slots(rows)


@pytest.fixture(scope="module")
def docs():
    """Return skewed documents: a third share one text, a third are identical rows, and the rest are pairs."""
    generator = TextGenerator(12)
    texts = [
        generator.text(5 + int(generator.expovariate(0.05))) for _ in range(1000)
    ] * 2
    texts += [generator.text(25)] * 2000
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)] + [
        Doc(None, generator.text(25))
    ] * 2000


def test_splits_hot_keys_and_colocates_small_groups(spark, docs):
    rows = assign_shards_by_text(create_docs_df(spark, docs)).collect()
    assert_same_rows([row.row for row in rows], docs)
    assert_balanced_shards(rows, 0.04)
    for group in group_rows(rows, lambda row: row.row.text).values():
        assert (len({row.shard for row in group}) > 1) == (len(group) > 2)


def test_shard_assignment_is_independent_of_partitioning(spark, docs, request):
    expected = collect_tuples(assign_shards_by_text(create_docs_df(spark, docs, 1)))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        assign_shards_by_text(create_docs_df(spark, docs[::-1], 7)), expected
    )


def test_writes_edge_case_rows_with_all_columns(spark, output):
    docs_df = add_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    write_shards(assign_shards_by_text(docs_df), output)
    written_df = spark.read.parquet(output)
    assert_same_rows(written_df.select("row.*"), docs_df)
    assert_contiguous_slots(written_df.collect())


@pytest.mark.parametrize("count", [0, 1])
def test_handles_fewer_records_than_shards(spark, count):
    rows = assign_shards_by_text(
        create_docs_df(spark, [Doc(1, None)] * count)
    ).collect()
    assert [(row.size, row.slot) for row in rows] == [(1, 0)] * count


def test_query_assigns_every_document_to_a_shard(spark, sample):
    rows = queries.balanced_shards(spark, sample).collect()
    encoded_docs = [
        (doc.doc_id, doc.text.encode())
        for doc in read_corpus_table(spark, sample).collect()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_shards(rows, 0.06)
