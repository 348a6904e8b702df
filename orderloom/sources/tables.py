"""Schemas and readers for the Parquet input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.files import Files
from orderloom.sources.store import Store, Table

_PAYMENT = (
    "id string, customer_id string, order_id string, transaction_id string, status string,"
    " attempts int, created_at timestamp, total_price decimal(19,4)"
)

SCHEMAS = {
    "topic_records": (
        "topic string, partition_id bigint, record_offset bigint, record_key string,"
        " record_value string, record_ts timestamp,"
        " headers array<struct<header_key:string,header_value:string>>"
    ),
    "topic_settings": "topic string, retention_ms bigint",
    "consumer_commits": (
        "group_id string, topic string, partition_id bigint, committed_offset bigint,"
        " committed_at timestamp"
    ),
    "order_requests": "request_id string, received_at timestamp, body string",
    "stored_orders": (
        "id string, customer_id string, status string, items_json string,"
        " total_price decimal(19,4), created_at timestamp"
    ),
    "outbox_events": (
        "id string, aggregatetype string, aggregateid string, type_name string, payload string,"
        " createdat timestamp"
    ),
    "payments": _PAYMENT,
    "payment_saves": f"save_seq bigint, {_PAYMENT}",
    "payment_draws": "order_id string, attempt int, draw double",
    "idempotency_keys": "cache_key string, cache_value string, expires_at timestamp",
    "http_samples": (
        "run_id bigint, scenario string, vu_id bigint, iteration int, sent_at timestamp,"
        " active_vus int, endpoint string, http_status int, duration_ms double,"
        " response_body string"
    ),
}

_KEYS = {"payments": ("order_id",), "idempotency_keys": ("cache_key",)}

PARTITION = ["topic", "partition_id"]
POSITION = [*PARTITION, "record_offset"]


def stored_table(name: str) -> Table:
    """Return the store's `Table` definition for an input table."""
    return Table(name, SCHEMAS[name], key=_KEYS.get(name, ()))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a single file or an optionally partitioned directory.

    If `data_dir` is the output of a job that has stored this table, that version is read instead.
    """
    store = Store(spark, data_dir)
    if name in store.table_names():
        return store.read(stored_table(name))
    df = spark.read.schema(SCHEMAS[name]).parquet(
        f"{_escape_glob(data_dir)}/{name}.parquet"
    )
    return _select_schema_columns(df, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first, including files added later."""
    # By default, Spark skips late files that are more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_path = f"{name}.parquet"
    if Files(spark, str(data_dir)).is_file(table_path):
        # The file stream source only accepts a single file as a glob, so wrap the name in braces.
        table_path = f"{{{table_path}}}"
    return _select_schema_columns(
        reader.parquet(f"{_escape_glob(data_dir)}/{table_path}"), name
    )


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in schema order.

    Spark puts partition columns last and includes them even if they are not in the schema.
    """
    return df.select(StructType.fromDDL(SCHEMAS[name]).names)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\[\]{}*?])", r"\\\1", str(path).rstrip("/"))
