"""Tests for the toxicity classifier chain on held-out texts. The toxic words are synthetic."""

import pytest

from orderloom.llm import queries, toxicity
from orderloom.llm.documents import read_corpus_table
from tests.llm.corpus import (
    Doc,
    TextGenerator,
    add_conflicting_columns,
    create_docs_df,
    make_edge_case_docs,
)
from tests.support.compare import assert_same_rows, collect_tuples

TOXIC_WORDS = {"insult": ["grobble", "snarf", "würk"], "threat": ["zapple", "krunk"]}
LABEL_CHAIN = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_docs(seed, count):
    generator = TextGenerator(seed)
    docs = []
    labels = []
    for doc_id in range(count):
        words = generator.words(generator.choice([5, 40, 200]))
        flags = []
        for category_words in TOXIC_WORDS.values():
            flags.append(int(generator.random() < 0.12))
            words += generator.choices(category_words, k=2 * flags[-1])
        generator.shuffle(words)
        docs.append(Doc(doc_id, " ".join(words)))
        labels.append((doc_id, *flags, max(flags)))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs(13, 800)
    labels += [
        (None, 1, 1, 1),
        (9001, 0, None, 0),
        (9006, None, None, None),
        (-5, 1, 1, 1),
    ]
    labels = spark.createDataFrame(labels + labels[:20], LABEL_SCHEMA)
    docs_df = add_conflicting_columns(
        create_docs_df(spark, docs + docs[:30] + make_edge_case_docs())
    )
    return toxicity.train_toxicity_model(
        docs_df, add_conflicting_columns(labels), LABEL_CHAIN
    )


def test_predicts_every_category_on_held_out_texts(spark, model):
    docs, labels = make_labelled_docs(14, 300)
    scored_df = toxicity.score_toxicity(create_docs_df(spark, docs), model)
    predictions_df = scored_df.selectExpr(
        "doc_id", "int(p_insult > 0.5)", "int(p_threat > 0.5)", "int(toxic)"
    )
    assert len(set(collect_tuples(predictions_df)) - set(labels)) <= 2


def test_last_classifier_uses_earlier_labels_as_features(model):
    assert [weights.shape[1] - len(model.words) for weights in model.chain] == [1, 2, 3]
    assert (model.chain[-1][0, -2:] > 0).all()


def test_keeps_edge_case_rows_and_drops_long_or_punctuated_toxic_texts(spark, model):
    docs = make_edge_case_docs()
    toxic_docs = [
        Doc(1, f"{TextGenerator(15).text(3000)} grobble krunk snarf"),
        Doc(2, "«WÜRK»—“Snarf”!"),
    ]
    docs_df = add_conflicting_columns(create_docs_df(spark, docs + toxic_docs))
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert_same_rows(non_toxic_df.select(*Doc._fields), docs)


def test_learns_rare_toxic_word_among_many_more_frequent_neutral_words(spark):
    # Synthetic texts: 135,000 filler words, each in 24 documents, half of which are labelled toxic.
    filler = " ".join(f"w{i}" for i in range(135_000))
    examples = [(filler, i % 2) for i in range(24)] + [("grobble", 1), ("fine", 0)] * 20
    docs = [Doc(i, f"{text} n{i}") for i, (text, _) in enumerate(examples)]
    label_rows = [(i, label) for i, (_, label) in enumerate(examples)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(
        create_docs_df(spark, docs), labels_df, ["toxic"]
    )
    scored_df = toxicity.score_toxicity(
        create_docs_df(spark, [Doc(1, "grobble"), Doc(2, "fine")]), model
    )
    assert_same_rows(scored_df.select("doc_id", "toxic"), [(1, True), (2, False)])


def test_flags_no_documents_when_trained_without_labels(spark, model):
    docs_df = create_docs_df(spark, [Doc(1, "grobble")])
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    untrained_model = toxicity.train_toxicity_model(
        docs_df, empty_labels_df, LABEL_CHAIN
    )
    assert collect_tuples(toxicity.score_toxicity(docs_df, untrained_model)) == [
        (1, False, 0.5, 0.5, 0.5)
    ]
    assert (
        collect_tuples(toxicity.score_toxicity(create_docs_df(spark, []), model)) == []
    )


def test_precision_and_recall_on_held_out_sample(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(
        docs_df, labels_df.filter("doc_id % 5 > 0"), queries.LABEL_CHAIN
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id")
    flagged_ids = {
        row.doc_id
        for row in toxicity.score_toxicity(held_out_df, model).collect()
        if row.toxic
    }
    toxic_ids = {row.doc_id for row in held_out_df.filter("toxic = 1").collect()}
    assert len(flagged_ids & toxic_ids) >= max(
        0.9 * len(toxic_ids), 0.97 * len(flagged_ids)
    )
