"""Tests for line deduplication against a brute-force pairwise comparison."""

from fractions import Fraction

import pytest

from orderloom.llm import line_arrays, line_signatures, queries
from orderloom.llm.documents import doc_key, read_corpus_table
from orderloom.llm.line_signatures import LineSimilarity
from orderloom.llm.lines import remove_similar_lines
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.event_log import measure_spark_work

SMALL_BUCKET_COUNT = 1 << 12


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return overlap and overlap >= threshold * (len(left) + len(right) - overlap)


def deduplicate_lines_brute_force(docs, threshold):
    seen_word_sets = []
    for doc in sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        lines, removed = (doc.text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(split_words(line))
            if any(
                is_similar(words, seen_words, threshold)
                for seen_words in seen_word_sets
            ):
                removed.append(line_no)
            seen_word_sets.append(words)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        yield doc.doc_id, len(lines), removed, "\n".join(retained_lines)


def make_near_duplicate_line_docs(seed):
    """Generate documents from variants of short to very long lines, with similarity near the threshold."""
    generator = TextGenerator(seed)
    base_lines = [
        generator.words(size)
        for size in [1, 2, 4, 5, 5, 9, 10, 10, 20, 45, 100, 130, 260, 600]
    ]
    base_lines += [base_lines[8]] * 8

    def make_line():
        base_words = generator.choice(base_lines)
        n_dropped, n_added = (
            generator.randrange(2 + len(base_words) // 6) for _ in range(2)
        )
        return " ".join(
            generator.sample(base_words, len(base_words) - n_dropped)
            + generator.words(n_added)
        )

    return [
        Doc(doc_id, "\n".join(make_line() for _ in range(generator.randint(1, 7))))
        for doc_id in range(200)
    ]


def select_result_columns(df):
    return df.select("doc_id", "n_lines", "removed.line_no", "text")


@pytest.mark.parametrize(
    ("threshold", "native"),
    [("0.8", False), ("0.8", True), ("0.5", False), ("0.5", True), ("1", False)],
)
def test_removes_exactly_the_lines_similar_to_an_earlier_line(spark, threshold, native):
    docs = make_near_duplicate_line_docs(threshold)
    similarity = LineSimilarity(float(threshold), SMALL_BUCKET_COUNT, native=native)
    result_df = remove_similar_lines(create_docs_df(spark, docs), similarity)
    assert_same_rows(
        select_result_columns(result_df),
        deduplicate_lines_brute_force(docs, Fraction(threshold)),
    )
    word_sets = {
        doc.doc_id: [set(line.split()) for line in doc.text.split("\n")] for doc in docs
    }
    for doc_id, removed in result_df.select("doc_id", "removed").collect():
        for line_no, *match in removed:
            assert match < [doc_id, line_no]
            assert is_similar(
                word_sets[doc_id][line_no],
                word_sets[match[0]][match[1]],
                Fraction(threshold),
            )


@pytest.mark.parametrize("signer", [line_arrays, line_signatures])
def test_prefix_starts_with_rarest_word(spark, signer):
    docs_df = create_docs_df(
        spark, [Doc(doc_id, f"a b c d e f g h i {doc_id}") for doc_id in range(100)]
    )
    signatures_df = signer.signed_lines(
        docs_df.select(doc_key(), "text"), LineSimilarity()
    )
    assert len({row.prefix[0] for row in signatures_df.collect()}) == 100


@pytest.mark.usefixtures("as_if_huge")
def test_split_groups_and_single_rarity_bucket_preserve_results(spark):
    docs = make_near_duplicate_line_docs(8)
    result_df = remove_similar_lines(
        create_docs_df(spark, docs), LineSimilarity(rarity_buckets=1)
    )
    assert_same_rows(
        select_result_columns(result_df),
        deduplicate_lines_brute_force(docs, Fraction(4, 5)),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_match_on_hot_key_at_end_of_prefix(spark):
    lines = [f"{i} hub a b c" for i in range(6000)] + ["hub a b c"] + ["a b c"] * 9000
    result_df = remove_similar_lines(create_docs_df(spark, [Doc(1, "\n".join(lines))]))
    assert select_result_columns(result_df).first().line_no == [
        6000,
        *range(6002, len(lines)),
    ]


@pytest.mark.parametrize("native", [False, True])
def test_handles_edge_case_rows(spark, native):
    docs = make_edge_case_docs()
    similarity = LineSimilarity(0.8, SMALL_BUCKET_COUNT, native=native)
    result_df = remove_similar_lines(
        add_conflicting_columns(create_docs_df(spark, docs)), similarity
    )
    assert result_df.count() == len(docs)
    assert_same_rows(
        select_result_columns(result_df).distinct(),
        deduplicate_lines_brute_force(set(docs), Fraction(4, 5)),
    )


def test_handles_empty_input(spark):
    assert (
        collect_tuples(
            remove_similar_lines(
                create_docs_df(spark, []), LineSimilarity(0.8, SMALL_BUCKET_COUNT)
            )
        )
        == []
    )


def test_query_matches_brute_force_on_smallest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = deduplicate_lines_brute_force(
        read_corpus_table(spark, data_dir).collect(), Fraction(4, 5)
    )
    result_df = queries.line_dedup(spark, data_dir).select(
        "doc_id", "n_lines", "removed_lines"
    )
    assert_same_rows(result_df, [row[:3] for row in expected])


def test_query_runs_no_python_on_executors(spark, tmp_path):
    docs = [Doc(1, "a b c d e\nf g"), Doc(2, "f g\nh\na b\tc d"), Doc(3, None)]
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))

    def run_query():
        result_df = queries.line_dedup(spark, str(tmp_path)).select(
            "doc_id", "removed_lines"
        )
        assert_same_rows(result_df, [(1, []), (2, [0, 2]), (3, [])])

    metrics = measure_spark_work(spark, tmp_path, run_query)
    assert metrics["jobs"] > 0
    assert metrics["python_steps"] == 0
