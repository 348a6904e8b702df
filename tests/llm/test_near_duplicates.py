"""Tests for near-duplicate clusters against the connected components of all similar pairs."""

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from orderloom.llm import queries
from orderloom.llm.documents import read_corpus_table
from orderloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from orderloom.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples


def weighted(text):
    words = split_words(text.lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def exact_probability_jaccard(x, y):
    weight_pair_counts = Counter((x[j], y[j]) for j in x.keys() | y.keys())
    return sum(
        pair_count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), pair_count in weight_pair_counts.items()
        if xi and yi
    )


def cluster_brute_force(docs):
    weights = {doc.doc_id: weighted(doc.text) for doc in docs}
    clusters = {doc_id: {doc_id} for doc_id in weights}
    for a, b in combinations(weights, 2):
        has_overlap = not weights[a].keys().isdisjoint(weights[b])
        if (
            b not in clusters[a]
            and has_overlap
            and exact_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def make_near_duplicate_docs():
    """Generate many variants near the threshold, chains of small edits, and texts sharing only a passage."""
    generator = TextGenerator(9)
    base_text = generator.text(160)
    passage = generator.text(90)
    boundary_words = generator.words(54)
    texts = [
        generator.edited(base_text, generator.choice([1, 2, 2, 3, 3, 4, 5]))
        for _ in range(70)
    ]
    texts += [
        f"{passage} {generator.text(generator.choice([8, 12, 14, 40]))}"
        for _ in range(50)
    ]
    for _ in range(3):
        texts.append(generator.text(120))
        for _ in range(12):
            texts.append(generator.edited(texts[-1], 2))
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
        "a b",
        "A  B",
        "a b c",
    ]
    texts += texts[:1] * 60
    generator.shuffle(texts)
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def make_short_near_duplicate_docs():
    """Generate texts of 8 to 15 words: slices of a passage, with and without one-word suffixes."""
    generator, texts = TextGenerator(11), []
    for _ in range(25):
        words = generator.words(15)
        for length in (8, 9, 12, 14):
            for start in generator.sample(range(16 - length), 2):
                span = " ".join(words[start : start + length])
                texts += [f"{span} {generator.text(1)}" for _ in range(4)] + [span]
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def test_signatures_approximate_exact_probability_jaccard():
    generator = TextGenerator(10)
    base_text = generator.text(400)
    short_text = generator.text(9)
    texts = [
        base_text,
        generator.edited(base_text, 12),
        base_text + base_text[:300] * 30,
        short_text,
        f"{short_text} x",
        "a",
        "",
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts) - 1), 2):
        exact = probability_jaccard(shingles.texts(a, a + 1), shingles.texts(b, b + 1))
        assert exact == pytest.approx(
            exact_probability_jaccard(weighted(texts[a]), weighted(texts[b]))
        )
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.03)
    assert (
        compute_signatures(Shingles.of(pa.array([short_text]), 5), 4096)
        == signatures[3]
    ).all()


@pytest.mark.parametrize("huge", [False, True])
def test_clusters_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    assert_same_rows(
        find_duplicate_clusters(create_docs_df(spark, make_near_duplicate_docs())),
        cluster_brute_force(make_near_duplicate_docs()),
    )


def test_clusters_match_brute_force_on_short_texts(spark):
    docs = make_short_near_duplicate_docs()
    assert_same_rows(
        find_duplicate_clusters(create_docs_df(spark, docs)), cluster_brute_force(docs)
    )


def test_sketch_filter_has_no_false_negatives_on_short_texts(spark):
    generator = TextGenerator(12)
    similarity = SimilarityConfig()
    base_texts = [generator.text(length) for length in range(8, 15) for _ in range(100)]
    extended_texts = [f"{base_text} {generator.text(1)}" for base_text in base_texts]
    assert all(
        exact_probability_jaccard(*map(weighted, pair)) >= 0.8 - 1e-9
        for pair in zip(base_texts, extended_texts)
    )
    base_sketches, extended_sketches = (
        similarity.sketches(pa.array(texts)) for texts in (base_texts, extended_texts)
    )
    pairs_df = spark.createDataFrame(
        pa.table({"one": base_sketches, "other": extended_sketches})
    )
    assert pairs_df.filter(
        similarity.may_link(pairs_df.one, pairs_df.other)
    ).count() == len(base_texts)


def test_keeps_one_row_per_cluster_on_edge_case_rows(spark):
    docs = make_edge_case_docs()
    docs_df = add_conflicting_columns(create_docs_df(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    passage = docs[5].text
    duplicates = {
        doc for doc in docs if doc.doc_id in (9004, 9007) or doc[:2] == (None, passage)
    }
    assert_same_rows(deduplicated_df.select(*Doc._fields), set(docs[:-1]) - duplicates)


def test_handles_empty_input(spark):
    assert collect_tuples(drop_near_duplicates(create_docs_df(spark, []))) == []


def test_query_matches_brute_force_on_smallest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = cluster_brute_force(read_corpus_table(spark, data_dir).collect())
    assert_same_rows(queries.near_dedup(spark, data_dir), expected)
