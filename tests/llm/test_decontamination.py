"""Test decontamination against a brute-force search of every window at every offset."""

import math
import re
import string

import pytest

from orderloom.llm import decontamination, queries
from orderloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    run_reference_sql,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
)
from tests.support.compare import assert_same_rows, collect_tuples


def split_normalized_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def sliding_windows(words, width):
    return [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]


def window_matches(window, candidate, containment):
    if containment == 1 or len(candidate) < len(window):
        return candidate == window
    trigram_matches = [
        a == b
        for a, b in zip(sliding_windows(window, 3), sliding_windows(candidate, 3))
    ]
    return sum(trigram_matches) >= math.ceil(containment * len(trigram_matches))


def decontaminate_brute_force(docs, items, containment=1):
    windows = [
        (item_id, window)
        for item_id, text in items
        for window in sliding_windows(split_normalized_words(text), 10)
    ]
    for doc in docs:
        words = split_normalized_words(doc.text)
        matched_positions = set()
        matched_ids = set()
        for item_id, window in windows:
            for start in range(len(words)):
                if window_matches(
                    window, words[start : start + len(window)], containment
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc.doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_contaminated_corpus():
    generator = TextGenerator(11)
    items = list(
        enumerate(
            generator.text(size) for size in [2, 3, 4, 9, 10, 11, 14, 14, 18, 18, 25]
        )
    )
    items += [
        (11, "Solo!"),
        (12, items[9][1]),
        (None, generator.text(12)),
        (13, None),
        (14, "?!"),
    ]
    docs = []
    for doc_id in range(150):
        words = (generator.choice(items)[1] or "").split()
        excerpt = " ".join(
            words[generator.choice([0, 0, 0, 1, 4]) :][: generator.choice([9, 10, 30])]
        )
        excerpt = generator.choice(
            [excerpt, excerpt.upper(), excerpt.title(), generator.edited(excerpt, 1)]
        )
        padding = [generator.text(generator.choice([0, 0, 2, 12])) for _ in range(2)]
        punctuated = excerpt.replace(" ", generator.choice([" ", ", ", "_"]))
        docs.append(Doc(doc_id, f" {punctuated}.".join(padding)))
    return docs, items + items[:3]


def table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_matches_brute_force_on_edge_cases(spark):
    (docs, items), edge_case_docs = make_contaminated_corpus(), make_edge_case_docs()
    docs, items = docs + edge_case_docs, [*items, (99, edge_case_docs[5].text[:120])]
    docs_df = add_conflicting_columns(create_docs_df(spark, docs))
    benchmark_df = add_conflicting_columns(table(spark, items))
    expected = list(decontaminate_brute_force(docs, items))
    assert_same_rows(find_contamination(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    expected_clean = [
        doc for doc, (_, _, num_matched, _) in zip(docs, expected) if not num_matched
    ]
    assert_same_rows(clean_df.select(*Doc._fields), expected_clean)


@pytest.mark.usefixtures("as_if_huge")
def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    docs, items = make_contaminated_corpus()
    result_df = find_contamination(create_docs_df(spark, docs), table(spark, items))
    assert_same_rows(result_df, decontaminate_brute_force(docs, items))


def test_partial_containment_finds_edited_passages(spark):
    docs, items = make_contaminated_corpus()
    expected = list(decontaminate_brute_force(docs, items, 0.625))
    assert expected != list(decontaminate_brute_force(docs, items))
    result_df = find_contamination(
        create_docs_df(spark, docs),
        table(spark, items),
        OverlapConfig(containment=0.625),
    )
    assert_same_rows(result_df, expected)


def test_handles_empty_tables(spark):
    assert (
        collect_tuples(
            find_contamination(create_docs_df(spark, []), table(spark, [(1, "a b")]))
        )
        == []
    )
    result_df = find_contamination(
        create_docs_df(spark, [Doc(1, "a b")]), table(spark, [])
    )
    assert collect_tuples(result_df) == [(1, 2, 0, [])]


def test_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql("benchmark_decontamination", sample)
    assert_same_rows(queries.benchmark_decontamination(spark, sample), expected)
