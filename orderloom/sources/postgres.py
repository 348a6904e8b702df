"""Parallel JDBC reads of the services' PostgreSQL tables, conformed to the input table schemas.

Requires the PostgreSQL JDBC driver on the classpath.
"""

import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.rows import conform_to_schema
from orderloom.sources.tables import SCHEMAS, read_table

# Maps each input table to its source database table and column renames.
DATABASE_TABLES = {
    "stored_orders": ("orders", {"items": "items_json"}),
    "outbox_events": ("outbox_events", {"type": "type_name"}),
    "payments": ("payments", {}),
}


def id_ranges(num_partitions: int) -> list[str]:
    """Return predicates that split random UUID keys evenly and can use the primary key index."""
    bounds = [2**128 * i // num_partitions for i in range(num_partitions + 1)]
    return [
        f"id BETWEEN '{uuid.UUID(int=low)}' AND '{uuid.UUID(int=high - 1)}'"
        for low, high in pairwise(bounds)
    ]


def from_database(df: DataFrame, name: str) -> DataFrame:
    """Conform database rows to the schema of input table `name`."""
    _, column_mapping = DATABASE_TABLES[name]
    return conform_to_schema(df.withColumnsRenamed(column_mapping), SCHEMAS[name])


def read_database(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    connections: int = 16,
) -> DataFrame:
    """Read input table `name` from the database at `url`, using the credentials in `properties`."""
    table, _ = DATABASE_TABLES[name]
    df = spark.read.jdbc(
        url, table, predicates=id_ranges(connections), properties=properties
    )
    return from_database(df, name)


@dataclass(frozen=True)
class Databases:
    """JDBC URLs of the order and payment databases, with credentials as URL parameters.

    Tables with no configured database are read from files. Both databases have an outbox table.
    """

    orders_url: str | None = None
    payments_url: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        urls_by_table = {
            "stored_orders": [self.orders_url],
            "payments": [self.payments_url],
            "outbox_events": [self.orders_url, self.payments_url],
        }
        urls = dict.fromkeys(filter(None, urls_by_table[name]))
        dfs = [read_database(spark, url, name, {}, self.connections) for url in urls]
        return (
            reduce(DataFrame.union, dfs) if dfs else read_table(spark, data_dir, name)
        )
