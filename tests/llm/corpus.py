"""Small test corpora. All words and texts are synthetic."""

import random
import re
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql.functions import create_map, lit

from orderloom.llm import sql

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc size key tie id place range shard slot content node origin row_id cut excerpt scores"
    " group counts found seen line line_no tokens repeats text_hash kept label order labels words"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


class TextGenerator(random.Random):
    """Generate random words from syllables, so that a few words are common and most are rare."""

    def __init__(self, seed, syllables="ka lo mi nu pe ra si tu vé zö"):
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, count):
        return [
            "".join(self.choices(self.syllables, k=self.randint(1, 5)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), min(num_edits, len(words))):
            words[index] = self.text(1) + "x"
        return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_docs():
    """Build documents with nulls in every column, blank/long/unusual text, and duplicate rows and IDs."""
    generator = TextGenerator("odd")
    passage = generator.text(40)
    long_text = generator.text(90_000)
    return [
        Doc(9001, None),
        Doc(9002, None, None, None),
        Doc(9003, ""),
        Doc(9004, ""),
        Doc(9005, " \t\n\x0b\x0c\r\n "),
        Doc(9006, passage, None),
        Doc(9006, passage, None),
        Doc(9006, generator.text(25), "en", None),
        Doc(None, passage),
        Doc(None, generator.text(30)),
        Doc(None, None, None, None),
        Doc(9007, f"\n {passage.replace(' ', chr(9), 7)}\r\n\r\n", source=""),
        Doc(9008, f"{long_text}\n{passage}", source="Ü"),
        Doc(9009, "w" * 70_000 + "   a b \x00 \x1f 😀 İẞ <|endoftext|> < > 'll  x"),
        Doc(-(2**63), "one"),
        Doc(2**63 - 1, f"{passage} " * 3),
    ]


def create_docs_df(spark, docs, num_partitions=3):
    table = pa.table(list(zip(*docs)) or [[]] * 4, schema=_ARROW_SCHEMA)
    return spark.createDataFrame(table, SCHEMA).repartition(num_partitions)


_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(Doc._fields[1:], pa.string())
)


def add_conflicting_columns(docs_df):
    """Add columns to `docs_df` whose names or types could break an operator."""
    extra_columns = {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b", "c d"]}
    return docs_df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def run_reference_sql(query_name, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql.get_query_sql(query_name)))
