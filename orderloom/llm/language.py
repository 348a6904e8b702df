"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample of each language, with 20% held out to calibrate the probabilities by temperature scaling.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from orderloom.functions.rows import alias_columns
from orderloom.llm.arrays import (
    as_lists,
    as_struct,
    lengths_to_offsets,
    to_byte_buffer,
    find_runs,
)
from orderloom.llm.batches import apply_text_kernel, iter_chunks
from orderloom.llm.documents import doc_id, text_or_empty
from orderloom.llm.linear import Features, Ftrl, softmax
from orderloom.llm.staging import scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 512
LEARNER = Ftrl(rate=1.0, l1=0.05, l2=1.0)

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 20
_CALIBRATION_TURN = 5
# Unscaled, the intercept would carry as much weight as all of a text's n-grams combined.
_INTERCEPT_SCALE = 0.1
# Knuth's multiplier for hashing 32-bit numbers.
_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class Vocabulary:
    """The n-gram hash bucket and inverse document frequency of each feature."""

    buckets: np.ndarray
    idf: np.ndarray

    @cached_property
    def _column_of(self) -> np.ndarray:
        columns = np.full(1 << _BUCKET_BITS, -1, np.int32)
        columns[self.buckets] = np.arange(len(self.buckets))
        return columns

    def features(self, texts: pa.Array) -> Features:
        """Return L2-normalized TF-IDF vectors with sublinear term frequency, 1 + log(count)."""
        sizes, columns, values = [], [], []
        for chunk in iter_chunks(texts):
            row_indices, buckets, counts = _count_ngrams(texts[chunk])
            col_indices = self._column_of[buckets]
            in_vocab = col_indices >= 0
            row_indices = row_indices[in_vocab]
            col_indices = col_indices[in_vocab]
            tfidf = (1 + np.log(counts[in_vocab], dtype=np.float32)) * self.idf[
                col_indices
            ]
            sizes.append(np.bincount(row_indices, minlength=chunk.stop - chunk.start))
            columns.append(col_indices)
            values.append(
                tfidf
                / np.sqrt(np.bincount(row_indices, tfidf**2), dtype=np.float32)[
                    row_indices
                ]
            )
        lengths, columns, values = map(np.concatenate, (sizes, columns, values))
        return Features.with_intercept(lengths_to_offsets(lengths), columns, values)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language (lang_pred) and its probability (score)."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            logits = self.vocabulary.features(texts).logits(self.weights)
            probabilities = softmax(logits / self.temperature)
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            labels = np.where(
                has_letter, probabilities.argmax(axis=1), len(self.languages)
            )
            predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
            return as_struct(
                lang_pred=predictions, score=probabilities.max(axis=1) * has_letter
            )

        if not self.languages:
            return struct(*alias_columns(lang_pred=lit(UNDETERMINED), score=lit(0.0)))
        return apply_text_kernel(predict_batch, text, "lang_pred string, score double")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score for each document, predicted from its text alone.

    Texts that are null or contain no letters are `UNDETERMINED` with a score of 0, as are all texts
    if the model had no training data. Ties resolve to the language that sorts first.
    """
    prediction = model.predict(text_or_empty()).alias("found")
    return docs.select(doc_id(), prediction).select("doc_id", "found.*")


def train_language_model(
    labelled: DataFrame,
    *,
    max_examples: int = 16_000,
    learner: Ftrl = LEARNER,
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in `text`.

    The weights are fitted on at most `max_examples` distinct texts, with an equal quota per
    language. All observed n-grams are features; L1 regularization keeps uninformative ones at zero.
    """
    examples = labelled.select(text_or_empty(), col("lang").cast("string"))
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    language_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(language_counts))
    vocabulary = _build_vocabulary(examples, sum(language_counts.values()))
    scales = np.ones((len(languages), len(vocabulary.buckets) + 1), np.float32)
    scales[:, -1] = _INTERCEPT_SCALE
    if not languages:
        return LanguageModel(languages, vocabulary, scales, temperature=1.0)

    def prepare(shard: pa.Table) -> tuple[Features, np.ndarray]:
        targets = np.eye(len(languages))[shard["label"].to_numpy()]
        return vocabulary.features(shard["text"].combine_chunks()), targets

    with scratch(labelled.sparkSession) as stage:
        sample = stage(
            _sample_per_language(
                examples, language_counts, max(1, max_examples // len(languages))
            )
        )
        is_holdout = col("turn") % _CALIBRATION_TURN == 0
        weights = learner.train(sample.filter(~is_holdout), prepare, softmax, scales)
        temperature = _fit_temperature(sample.filter(is_holdout), vocabulary, weights)
    return LanguageModel(languages, vocabulary, weights, temperature)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram row indices, buckets and counts for one chunk, lowercased and space-padded."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    code_points = np.frombuffer(
        str(to_byte_buffer(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    ends = np.cumsum(lengths)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, lengths
    )
    sentinel = np.iinfo(np.uint32).max

    keys = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    rolling_hashes = np.ones_like(code_points)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        rolling_hashes[: len(code_points) - offset] += code_points[offset:]
        rolling_hashes *= _MULTIPLIER
        keys[offset] = row_indices | rolling_hashes >> (32 - _BUCKET_BITS)
        row_indices[ends - 1 - offset] = sentinel
    keys = np.sort(keys[: len(code_points)], axis=None)
    keys = keys[: np.searchsorted(keys, sentinel)]
    run_starts, counts = find_runs(keys)
    row_indices, buckets = np.divmod(keys[run_starts], 1 << _BUCKET_BITS)
    return row_indices, buckets, counts


def _build_vocabulary(examples: DataFrame, num_docs: int) -> Vocabulary:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        partial_counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                np.add.at(partial_counts, _count_ngrams(batch[0][chunk])[1], 1)
        bucket_ids = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"bucket": bucket_ids, "holders": partial_counts[bucket_ids]}
        )

    doc_freqs = (
        examples.select(make_valid_utf8("text"))
        .mapInArrow(count_doc_freqs, "bucket long, holders long")
        .groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
        .sort_by([("holders", "descending"), ("bucket", "ascending")])
    )
    idf = 1 + np.log((1 + num_docs) / (1 + doc_freqs["holders"].to_numpy()))
    return Vocabulary(doc_freqs["bucket"].to_numpy(), idf.astype(np.float32))


def _sample_per_language(
    examples: DataFrame, language_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to `quota` distinct texts per language.

    Returns text, label, order and `turn`, the 1-based row number within the language.
    """
    languages = sorted(language_counts)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    fraction = lit([quota / language_counts[language] for language in languages])[
        col("label")
    ]
    is_sampled = pmod("order", lit(1 << 53)) / (1 << 53) < fraction
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    encoded = examples.select(
        "text", *alias_columns(label=label, order=xxhash64("text", "lang"))
    )
    return (
        encoded.filter(is_sampled)
        .distinct()
        .withColumn("turn", row_number)
        .filter(col("turn") <= quota)
    )


def _fit_temperature(
    holdout: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> float:
    """Grid-search for the softmax temperature that minimizes cross-entropy on the holdout set."""

    def compute_logits(texts: pa.Array) -> pa.Array:
        logits = vocabulary.features(texts).logits(weights)
        return as_lists(logits.ravel(), np.arange(len(texts) + 1) * len(weights))

    scored = holdout.select(
        "label", apply_text_kernel(compute_logits, col("text"), "array<double>")
    ).toArrow()
    if not len(scored):
        return 1.0
    logits = pc.list_flatten(scored[1]).to_numpy().reshape(len(scored), -1)
    # Label smoothing, equivalent to one extra example with a uniform target. Without it, the
    # temperature would collapse to 0 when every holdout prediction is correct.
    smoothing = 1 / (len(scored) + 1)
    targets = np.eye(len(weights))[scored["label"].to_numpy()] * (
        1 - smoothing
    ) + smoothing / len(weights)

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(np.geomspace(0.02, 50, 161), key=loss))
