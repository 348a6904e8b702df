"""Read corpus tables and build keys that identify a document after its text column is dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels` (doc_id and 0/1 columns) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Return the null-safe join key `doc`, a struct of the document id and text hash."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("doc")


def corpus_sort_key(*extra_cols: str) -> Column:
    """Return a struct that sorts by `doc` (null ids last), then by `extra_cols`."""
    return struct(col("doc.doc_id").isNull().alias("unnumbered"), "doc", *extra_cols)


def keyed_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select `keys` and nest the input columns in `row` to avoid clashes with operator columns."""
    return docs.select(*keys, struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, *keys: Column) -> DataFrame:
    """Return the output of `keyed_rows`, deterministically deduplicated on `keys`."""
    keyed_docs = keyed_rows(docs, *keys)
    tiebreaker = to_json(col("row").dropFields("text"))
    return keyed_docs.groupBy(keyed_docs.columns[:-1]).agg(
        min_by("row", tiebreaker).alias("row")
    )
