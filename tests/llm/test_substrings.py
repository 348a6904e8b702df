"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from collections import Counter

import pyarrow as pa
import pytest

from orderloom.llm import anchors, exchange, queries, substrings
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    run_reference_sql,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.event_log import measure_spark_work


def deduplicate_substrings_brute_force(docs, width):
    def enumerate_ngrams(doc):
        words = split_words(doc.text) if doc.doc_id is not None else []
        return enumerate(zip(*(words[start:] for start in range(width))))

    first_doc_ids = {}
    for doc in docs:
        for _, ngram in enumerate_ngrams(doc):
            first_doc_ids[ngram] = min(first_doc_ids.get(ngram, doc.doc_id), doc.doc_id)
    for doc in docs:
        starts = [
            start
            for start, ngram in enumerate_ngrams(doc)
            if first_doc_ids[ngram] < doc.doc_id
        ]
        removed_positions, words = {
            start + offset for start in starts for offset in range(width)
        }, split_words(doc.text)
        retained_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc.doc_id, len(words), len(removed_positions), retained_text


def make_shared_passage_docs():
    """Generate documents where half share one passage and others share overlapping or too-short spans."""
    generator = TextGenerator(1)
    shared_passage = generator.text(20)
    source_words = generator.words(60)
    docs = [
        Doc(500, " ".join(source_words)),
        Doc(501, "la " * 400),
        Doc(502, "la " * 14 + "end"),
    ]
    for i in range(120):
        start = generator.randrange(45)
        span = " ".join(
            source_words[start : start + generator.choice([12, 13, 14, 30])]
        )
        text = f"{generator.text(generator.randrange(9))} {shared_passage if i % 2 else span} {i}"
        docs.append(Doc(generator.randrange(1000), text))
    return docs


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs() + make_shared_passage_docs()
    result_df = substrings.remove_repeats(
        add_conflicting_columns(create_docs_df(spark, docs))
    )
    assert_same_rows(
        result_df.drop("repeats"), deduplicate_substrings_brute_force(docs, 13)
    )


@pytest.mark.parametrize(
    ("width", "top_prefixes"), [(13, 1 << 20), (13, 12), (2, 1 << 20)]
)
def test_small_groups_multiple_passes_and_low_prefix_limit_preserve_results(
    spark, monkeypatch, width, top_prefixes
):
    monkeypatch.setattr(substrings, "MAX_TOP_PREFIXES", top_prefixes)
    docs = make_shared_passage_docs()
    result_df = substrings.remove_repeats(
        create_docs_df(spark, docs), min_words=width, group_suffixes=200
    )
    assert_same_rows(
        result_df.drop("repeats"), deduplicate_substrings_brute_force(docs, width)
    )


def test_multi_hop_exchange_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    docs = make_shared_passage_docs()
    result_df = substrings.remove_repeats(
        create_docs_df(spark, docs), group_suffixes=100, waves=1
    )
    assert_same_rows(
        result_df.drop("repeats"), deduplicate_substrings_brute_force(docs, 13)
    )


def test_repeats_are_maximal_and_reference_first_document(spark):
    generator = TextGenerator(2)
    long_text = generator.text(70)
    short_text = generator.text(13)
    docs = [
        Doc(1, long_text),
        Doc(2, f"{short_text} {short_text}"),
        Doc(3, f"a b {long_text} {short_text} c"),
    ]
    repeats_df = substrings.find_maximal_repeats(create_docs_df(spark, docs)).drop(
        "text_hash"
    )
    assert_same_rows(repeats_df, [(3, 2, 70, 1), (3, 72, 13, 2)])


@pytest.mark.parametrize("width", [1, 3, 13])
def test_handles_near_duplicates_with_nulls_and_duplicate_rows(spark, width):
    generator = TextGenerator(3)
    base_texts = [generator.text(600) for _ in range(4)]
    docs = [Doc(i % 30, generator.edited(base_texts[i % 4], i)) for i in range(40)]
    docs += [
        *docs[:9],
        Doc(None, base_texts[0]),
        Doc(None, None),
        Doc(5, None),
        Doc(6, " "),
    ]
    result_df = substrings.remove_repeats(create_docs_df(spark, docs), min_words=width)
    assert_same_rows(
        result_df.drop("repeats"), deduplicate_substrings_brute_force(docs, width)
    )


def test_repeat_spanning_many_passages_is_returned_as_one_span(spark):
    text = TextGenerator(4).text(3000)
    repeats_df = substrings.find_maximal_repeats(
        create_docs_df(spark, [Doc(1, text), Doc(2, f"a {text} b")])
    )
    assert_same_rows(repeats_df.drop("text_hash"), [(2, 1, 3000, 1)])


def test_non_repeating_text_is_shuffled_only_once(spark, configured, tmp_path):
    generator = TextGenerator(5)
    docs = [Doc(doc_id, generator.text(1000)) for doc_id in range(200)]
    docs_path = str(tmp_path / "docs")
    create_docs_df(spark, [*docs, Doc(200, docs[0].text)]).write.parquet(docs_path)

    def run_deduplication():
        result_df = substrings.remove_repeats(spark.read.parquet(docs_path)).filter(
            "n_removed > 0"
        )
        assert collect_tuples(result_df.select("doc_id", "n_removed")) == [(200, 1000)]

    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        metrics = measure_spark_work(spark, tmp_path, run_deduplication)
    assert metrics["shuffled_bytes"] < 1.2 * sum(len(doc.text.encode()) for doc in docs)


def test_handles_unique_ids_with_null_ids_and_null_texts(spark):
    docs = [
        Doc(doc_id, doc.text)
        for doc_id, doc in enumerate(make_shared_passage_docs(), -3)
    ]
    docs += [Doc(None, doc.text) for doc in docs[:4] * 2]
    docs += [Doc(None, None), Doc(900, None), Doc(901, "")]
    result_df = substrings.remove_repeats(create_docs_df(spark, docs))
    assert_same_rows(
        result_df.drop("repeats"), deduplicate_substrings_brute_force(docs, 13)
    )


def test_text_hashes_are_shuffled_only_with_duplicate_ids(spark, configured, tmp_path):
    generator = TextGenerator(7)
    docs = [
        Doc(doc_id, text)
        for doc_id, text in enumerate([generator.text(14) for _ in range(4000)] * 2)
    ]

    def measure_shuffle_bytes(last_id):
        corpus_df = create_docs_df(spark, [*docs, Doc(last_id, "last")])
        metrics = measure_spark_work(
            spark, tmp_path, lambda: substrings.remove_repeats(corpus_df).collect()
        )
        return metrics["shuffled_bytes"]

    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert measure_shuffle_bytes(last_id=len(docs)) < 0.9 * measure_shuffle_bytes(
            last_id=0
        )


def test_frequent_passage_anchors_are_distributed_across_targets():
    texts = [TextGenerator(6).text(13)] * 2000
    batch = pa.record_batch(
        {"doc_id": range(2000), "text_hash": [0] * 2000, "text": texts}
    )
    (anchor_batch,) = anchors._emit_anchor_runs(13, 10, [batch])
    assert all(anchor_batch["recurs"].to_pylist())
    assert max(Counter(anchor_batch["target"].to_pylist()).values()) < 300


def test_handles_empty_input(spark):
    assert collect_tuples(substrings.remove_repeats(create_docs_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.substring_dedup(spark, sample),
        run_reference_sql("substring_dedup", sample),
    )
