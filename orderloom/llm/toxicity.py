"""Toxicity scores from a chain of linear classifiers (Read et al., 2011).

Categories are predicted in sequence, and each model takes a text's words and the probabilities of
all earlier categories as features. In training, those probabilities are out-of-fold: they come from
a model that was not trained on the example, so their uncertainty matches that at inference time.

Features are binary word indicators, which a long benign text cannot dilute. Each is scaled by the
word's shrunk log odds ratio for the category (after Wang and Manning, 2012), which removes words
with no significant association.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from orderloom.functions.rows import alias_columns
from orderloom.llm.arrays import as_lists, as_struct, lengths_to_offsets
from orderloom.llm.batches import apply_text_kernel
from orderloom.llm.documents import doc_id, keyed_rows, text_or_empty
from orderloom.llm.linear import Features, Ftrl, sigmoid
from orderloom.llm.staging import scratch
from orderloom.llm.words import ALPHANUMERIC, Bags, Words

LEARNER = Ftrl(rate=1.0, l1=1.0, l2=0.1, min_steps=600, batch_rows=32, shard_rows=8000)

# Number of standard errors by which a word's log odds ratio is shrunk towards zero.
_STANDARD_ERRORS = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """One row of weights per category, over `words`, an intercept and the earlier categories."""

    categories: tuple[str, ...]
    words: pd.Index
    chain: tuple[np.ndarray, ...]

    def probabilities(self, text: Column) -> Column:
        """Return a struct column with the probability of each category."""

        def score(texts: pa.Array) -> pa.Array:
            features = _build_features(_hash_distinct_words(texts), self.words)
            for weights in self.chain:
                features = features.plus(sigmoid(features.logits(weights)))
            return as_struct(**dict(zip(self.categories, features.dense.T[1:])))

        return apply_text_kernel(
            score, text, ", ".join(f"`{name}` double" for name in self.categories)
        )

    def rejects(self, probabilities: Column, threshold: float) -> Column:
        """Return whether the last category, conditioned on all others, scores above `threshold`."""
        return probabilities[self.categories[-1]] > threshold


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, a `toxic` flag and a `p_<category>` column for each category.

    A null or empty text is scored as having no in-vocabulary words. The threshold is exclusive, so
    a model trained without labels, which always predicts 0.5, rejects nothing by default.
    """
    scores = col("scores")
    score_columns = [scores[name].alias(f"p_{name}") for name in model.categories]
    scored = docs.select(doc_id(), model.probabilities(text_or_empty()).alias("scores"))
    return scored.select(
        "doc_id", model.rejects(scores, threshold).alias("toxic"), *score_columns
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows of `docs` that `score_toxicity` flags as toxic."""
    scored = keyed_rows(docs, model.probabilities(text_or_empty()).alias("scores"))
    return scored.where(~model.rejects(col("scores"), threshold)).select("row.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 4,
    max_examples: int = 48_000,
    learner: Ftrl = LEARNER,
) -> ToxicityModel:
    """Fit a classifier chain over the 0/1 columns `categories` of `labels`, in that order.

    Training uses at most `max_examples` labelled documents, sampled by id hash, and every
    informative word found in at least two of them. Null labels are ignored for their category,
    conflicting labels resolve to positive, and identical texts are deduplicated.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    with scratch(docs.sparkSession) as stage:
        examples = stage(_build_examples(docs, labels, categories, folds, max_examples))
        words, scales = _select_vocabulary(examples, len(categories), folds)
        # Each category has one model per held-out fold, plus a final model trained on all folds.
        chain: list[np.ndarray] = []
        for word_scales in scales:
            dense_scales = np.ones((folds + 1, 1 + len(chain)), np.float32)
            prepare = partial(_prepare_training_data, words, tuple(chain), folds)
            chain.append(
                learner.train(
                    examples, prepare, sigmoid, np.hstack([word_scales, dense_scales])
                )
            )
    return ToxicityModel(
        tuple(categories), words, tuple(weights[-1:] for weights in chain)
    )


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    # Replace non-ASCII punctuation, such as curly quotes, so it isn't hashed with adjacent words.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    words = Words(normalized, ALPHANUMERIC)
    bags = Bags.of(words.hashes(), words.counts)
    return as_lists(bags.elements.view(np.int64), bags.bounds)


def _build_features(word_lists: pa.Array, vocabulary: pd.Index) -> Features:
    columns = vocabulary.get_indexer(word_lists.flatten().to_numpy())
    offsets = lengths_to_offsets(columns >= 0)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return Features.with_intercept(
        offsets, columns[columns >= 0], np.ones(offsets[-1], np.float32)
    )


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_examples: int,
) -> DataFrame:
    """Build examples with `order`, `fold`, `words` and `labels` (a nullable flag per category)."""
    flags = array(*(col(name).cast("double") > 0 for name in categories)).alias(
        "labels"
    )
    merged_labels = array(
        *(F.max(col("labels")[i]) for i in range(len(categories)))
    ).alias("labels")
    sampled_labels = (
        labels.select(doc_id(), flags)
        .where(size(array_compact("labels")) > 0)
        .groupBy("doc_id")
        .agg(merged_labels)
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    fold = pmod("order", lit(folds))
    words = apply_text_kernel(_hash_distinct_words, col("text"), "array<long>")
    return (
        docs.select(doc_id(), text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
        .groupBy(xxhash64("text").alias("order"))
        .agg(F.max("text").alias("text"), merged_labels)
        .select("order", "labels", *alias_columns(fold=fold, words=words))
    )


def _select_vocabulary(
    examples: DataFrame, num_categories: int, folds: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the words informative for any model, and their scales by category, model and word."""
    count_exprs = [
        count_if((col("labels")[category] == label) & (col("fold") == fold))
        for label in (True, False)
        for category in range(num_categories)
        for fold in range(folds)
    ]
    totals = np.array(examples.agg(*count_exprs).first())

    def sum_training_folds(counts: np.ndarray) -> np.ndarray:
        by_fold = np.moveaxis(
            counts.astype(np.float32).reshape(-1, 2, num_categories, folds), 0, -1
        )
        all_folds = by_fold.sum(axis=2, keepdims=True)
        return np.concatenate([all_folds - by_fold, all_folds], axis=2)

    def compute_scales(word_counts: pa.RecordBatch | pa.Table) -> np.ndarray:
        present = sum_training_folds(pc.list_flatten(word_counts["cells"]).to_numpy())
        absent = sum_training_folds(totals) - present
        present, absent = present + 0.5, absent + 0.5
        log_odds = np.log(present / absent)
        std_error = np.sqrt((1 / present + 1 / absent).sum(axis=0))
        return np.maximum(
            np.abs(log_odds[0] - log_odds[1]) - _STANDARD_ERRORS * std_error, 0
        )

    def filter_informative_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        return (
            batch.filter(compute_scales(batch).any(axis=(0, 1))) for batch in batches
        )

    word_counts = (
        examples.select("labels", "fold", explode("words").alias("word"))
        .groupBy("word")
        .agg(*alias_columns(holders=count("*"), cells=array(*count_exprs)))
        .where("holders > 1")
    )
    vocabulary = word_counts.mapInArrow(
        filter_informative_words, word_counts.schema
    ).toArrow()
    vocabulary = vocabulary.sort_by([("holders", "descending"), ("word", "ascending")])
    return pd.Index(vocabulary["word"].to_numpy()), compute_scales(vocabulary)


def _prepare_training_data(
    words: pd.Index, earlier: tuple[np.ndarray, ...], folds: int, examples: pa.Table
) -> tuple[Features, np.ndarray]:
    """Return features (words and out-of-fold probabilities) and labels for the next category."""
    features = _build_features(examples["words"].combine_chunks(), words)
    fold = examples["fold"].to_numpy()
    for weights in earlier:
        features = features.plus(
            sigmoid(features.logits(weights)[np.arange(len(fold)), fold])
        )
    label = (
        pc.list_element(examples["labels"], len(earlier)).cast(pa.float64()).to_numpy()
    )
    return features, np.where(
        fold[:, None] == np.arange(folds + 1), np.nan, label[:, None]
    )
