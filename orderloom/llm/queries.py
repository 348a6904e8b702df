"""Queries that run each corpus operator on its full input table with production parameters."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    xxhash64,
)

from orderloom.functions.rows import is_true, alias_columns
from orderloom.llm import (
    decontamination,
    language,
    lines,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substrings,
    token_shards,
    toxicity,
)
from orderloom.llm.documents import doc_id, read_corpus_table, text_or_empty
from orderloom.llm.tokenizer import Tokenizer
from orderloom.session import generate_output_path

logger = logging.getLogger(__name__)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_POLICY = mixing.MixPolicy(budget=1.5, max_passes=2)
SHARDS = 8
HELD_OUT_MODULUS = 5
# Label columns in classifier chain order. The last classifier makes the final prediction.
LABEL_CHAIN = ("quality", "toxic")


def _kept_sha256() -> Column:
    return sha2("text", 256).alias("kept_sha256")


def training_mix(docs: DataFrame) -> mixing.Mix:
    """Build the production mix: 1.5x the corpus size, with at most two passes over any source."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_POLICY
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the production classifier chain on the `docs` that appear in the labels table."""
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels_df, LABEL_CHAIN)


def write_for_training(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token shards to `output` (default: under the shared directory) and list the slots."""
    output_dir = output or generate_output_path(docs.sparkSession)
    logger.info("writing token shards to %s", output_dir)
    return token_shards.write_token_shards(docs, output_dir, Tokenizer.load())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages found in an earlier document."""
    deduped_df = substrings.remove_repeats(
        read_corpus_table(spark, data_dir), min_words=13
    )
    repeat_count = size("repeats").alias("n_repeats")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _kept_sha256(), repeat_count
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the production mix samples from each document."""
    return mixing.count_sampled_words(training_mix(read_corpus_table(spark, data_dir)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality statistics and flag outliers by language and source."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of the corpus held out."""
    docs = read_corpus_table(spark, data_dir)
    split_bucket = crc32(col("doc_id").cast("string").cast("binary")) % HELD_OUT_MODULUS
    model = language.train_language_model(docs.filter(split_bucket != 0))
    is_held_out = is_true(split_bucket == 0).alias("held_out")
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def training_sequences(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token id sequences and list each slot's contents."""
    return write_for_training(read_corpus_table(spark, data_dir), output)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing near duplicates of earlier lines."""
    deduped_df = lines.remove_similar_lines(read_corpus_table(spark, data_dir))
    removal_cols = alias_columns(
        n_removed=size("removed").cast("long"),
        removed_lines=col("removed.line_no"),
        match_doc_ids=col("removed.match_doc_id"),
    )
    return deduped_df.select("doc_id", "n_lines", *removal_cols, _kept_sha256())


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    return near_duplicates.find_duplicate_clusters(read_corpus_table(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    summary_cols = alias_columns(
        n_items=size("item_ids").cast("long"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
        contaminated=col("n_hit") > 0,
    )
    contamination_df = decontamination.find_contamination(docs, benchmark_df)
    return contamination_df.select("doc_id", "n_words", "n_hit", *summary_cols)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts adjacent."""
    content = text_or_empty().cast("binary")
    summary_cols = alias_columns(
        bytes=length(content), crc=crc32(content), text_hash=xxhash64("text")
    )
    records_df = read_corpus_table(spark, data_dir).select(doc_id(), *summary_cols)
    assigned_df = sharding.assign_shards(
        records_df,
        SHARDS,
        key=col("text_hash"),
        tie=col("doc_id"),
        size=col("bytes") + 1,
    )
    return assigned_df.select(
        "row.doc_id",
        "size",
        *alias_columns(text_crc32=col("row.crc"), law=lit("bytes")),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, with a probability per classifier in the chain."""
    docs = read_corpus_table(spark, data_dir)
    return toxicity.score_toxicity(docs, toxicity_model(docs, data_dir))


QUERIES = {
    query.__name__: query
    for query in (
        substring_dedup,
        source_mix,
        quality_rules,
        language_id,
        training_sequences,
        line_dedup,
        near_dedup,
        benchmark_decontamination,
        balanced_shards,
        toxicity_scores,
    )
}
