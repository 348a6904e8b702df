"""Tests for language identification on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import language, queries
from orderloom.llm.documents import read_corpus_table
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
)
from tests.support.compare import assert_same_rows, collect_tuples

# Synthetic languages; the first two use the same letters, and the last is rare.
SYLLABLES = {
    "aa": "ka lo mi nu",
    "bb": "ak ol im un",
    "cc": "ба до ки лу",
    "dd": "山 川 月 火",
}


def make_language_docs(seed, counts):
    generators = {
        lang: TextGenerator(seed, syllables) for lang, syllables in SYLLABLES.items()
    }
    langs = [lang for lang, count in zip(SYLLABLES, counts) for _ in range(count)]
    return [
        Doc(doc_id, generators[lang].text(25), lang)
        for doc_id, lang in enumerate(langs)
    ]


UNUSABLE_DOCS = [Doc(None, None, "ee"), Doc(0, "12", "ff"), Doc(0, "x", None)]
TRAINING_DOCS = make_language_docs(1, [150, 60, 60, 6]) + UNUSABLE_DOCS


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        add_conflicting_columns(create_docs_df(spark, TRAINING_DOCS)), max_examples=240
    )


def test_identifies_language_of_held_out_texts(spark, model):
    held_out_docs = make_language_docs(2, [20] * 4)
    predictions_df = language.identify_languages(
        create_docs_df(spark, held_out_docs).select("doc_id", "text"), model
    )
    assert_same_rows(
        predictions_df.drop("score"), [(doc.doc_id, doc.lang) for doc in held_out_docs]
    )
    assert model.languages == tuple(SYLLABLES)


def test_model_is_sparse_and_independent_of_partitioning(spark, model):
    assert 0 < np.count_nonzero(model.weights) < model.weights.size
    retrained_model = language.train_language_model(
        create_docs_df(spark, TRAINING_DOCS[::-1], 5), max_examples=240
    )
    assert np.array_equal(retrained_model.weights, model.weights)
    assert retrained_model.temperature == model.temperature


def test_keeps_rare_script_ngrams_alongside_high_cardinality_language(spark):
    # Synthetic texts: random ideographs whose n-grams all have a higher document frequency
    # than any n-gram of the rare script.
    generator = TextGenerator(5)
    ideographs = [chr(0x4E00 + offset) for offset in range(2000)]
    texts = ["".join(generator.choices(ideographs, k=1000)) for _ in range(30)] * 7
    docs = [
        Doc(doc_id, text, "dd") for doc_id, text in enumerate(texts)
    ] + make_language_docs(6, [0, 0, 6])
    model = language.train_language_model(create_docs_df(spark, docs))
    padded = f" {docs[-1].text} "
    ngrams = {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }
    assert len(model.vocabulary.features(pa.array([docs[-1].text])).columns) == len(
        ngrams
    )
    predictions_df = language.identify_languages(
        create_docs_df(spark, make_language_docs(7, [0, 0, 20])), model
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"cc"}


def test_handles_edge_case_rows(spark, model):
    docs = [*make_edge_case_docs(), Doc(1, "123 ?! 😀"), Doc(2, "é")]
    predictions = language.identify_languages(
        add_conflicting_columns(create_docs_df(spark, docs)), model
    ).collect()
    has_letters = [(doc.doc_id, any(map(str.isalpha, doc.text or ""))) for doc in docs]
    assert_same_rows(
        [(row.doc_id, row.lang_pred in SYLLABLES) for row in predictions], has_letters
    )
    assert all(
        (row.lang_pred == "und") == (row.score == 0) and row.score <= 1
        for row in predictions
    )


def test_features_are_independent_of_other_texts_in_batch(model):
    single_features = model.vocabulary.features(pa.array(["Ka lo"]))
    batch_features = model.vocabulary.features(pa.array(["", "mi", "ka LO", "nu"]))
    row_slice = slice(*batch_features.bounds[2:4])
    assert np.array_equal(single_features.columns, batch_features.columns[row_slice])
    assert np.array_equal(single_features.values, batch_features.values[row_slice])


def test_temperature_scaling_calibrates_scores_on_noisy_labels(spark):
    rng = TextGenerator(3)
    flipped_labels = {"aa": "bb", "bb": "aa"}
    docs = make_language_docs(4, [1500, 1500])
    noisy_docs = [
        doc._replace(lang=flipped_labels[doc.lang]) if rng.random() < 0.2 else doc
        for doc in docs
    ]
    model = language.train_language_model(create_docs_df(spark, noisy_docs[::2]))
    held_out_df = create_docs_df(spark, noisy_docs[1::2])
    predictions_df = language.identify_languages(held_out_df, model).join(
        held_out_df, "doc_id"
    )
    mean_score, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert model.temperature > 1
    assert mean_score == pytest.approx(accuracy, abs=0.05)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = create_docs_df(spark, [])
    untrained_model = language.train_language_model(empty_df)
    predictions_df = language.identify_languages(
        create_docs_df(spark, [Doc(1, "ka")]), untrained_model
    )
    assert collect_tuples(predictions_df) == [(1, "und", 0.0)]
    assert collect_tuples(language.identify_languages(empty_df, model)) == []


def test_query_is_accurate_on_held_out_split(spark, sample):
    predictions_df = queries.language_id(spark, sample).join(
        read_corpus_table(spark, sample), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    ]
    assert 150 < len(is_correct) < 250
    assert sum(is_correct) >= 0.98 * len(is_correct)
