"""Read and write a directory of Parquet input tables as plain Python rows."""

import uuid
from collections import defaultdict
from functools import cached_property
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.tables import SCHEMAS
from tests.support import wire
from tests.support.rows import KEY_PREFIX, NOW

log_order_key = attrgetter("record_ts", "topic", "partition_id", "record_offset")


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table and create any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), arrow_schema)
            temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(arrow_table, temp_path)
            temp_path.rename(table_dir / temp_path.name[1:])
    return str(data_dir)


def group_rows(rows, *keys):
    """Group rows by attribute names or a single key function, preserving input order."""
    key_func = keys[0] if callable(keys[0]) else attrgetter(*keys)
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


class Tables:
    """Reader for a directory of tables, with common lookups for computing expected results."""

    def __init__(self, folder):
        self.folder = str(folder)

    def arrow(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def rows(self, name):
        return [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]

    def distinct(self, name, *keys):
        return [group[0] for group in group_rows(self.rows(name), *keys).values()]

    def query(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(name, self.arrow(name))
            return pa.table(connection.sql(statement))

    @cached_property
    def _log(self):
        records = sorted(self.rows("topic_records"), key=log_order_key)
        for record in records:
            fields = wire.read_envelope(record.topic, record.record_value)
            vars(record).update(fields or {}, readable=fields is not None)
            record.position = (record.topic, record.partition_id, record.record_offset)
        return records

    def records(self, *topics):
        """Return the records for the given topics in log order."""
        return [record for record in self._log if record.topic in topics]

    def events(self, *topics):
        """Return the parseable records for the given topics in log order, with envelope fields."""
        return [record for record in self.records(*topics) if record.readable]

    @cached_property
    def orders(self):
        """Stored orders sorted by creation time and ID, with parsed `lines` (None if malformed)."""
        orders = sorted(self.rows("stored_orders"), key=attrgetter("created_at", "id"))
        for order in orders:
            order.lines = wire.read_items(order.items_json)
        return orders

    @cached_property
    def payments(self):
        return {payment.order_id: payment for payment in self.rows("payments")}

    def status(self, order_id):
        return self.payments[order_id].status if order_id in self.payments else None

    def is_settled(self, order_id):
        return self.status(order_id) in ("SUCCESS", "FAILED")

    @cached_property
    def keys(self):
        """Idempotency key expiry times by order ID."""
        entries = [
            k
            for k in self.rows("idempotency_keys")
            if k.cache_key.startswith(KEY_PREFIX)
        ]
        return {
            entry.cache_key.removeprefix(KEY_PREFIX): entry.expires_at
            for entry in entries
        }

    def has_live_key(self, order_id):
        return order_id in self.keys and (
            self.keys[order_id] is None or self.keys[order_id] > NOW
        )

    def is_processed(self, order_id):
        return self.has_live_key(order_id) or self.is_settled(order_id)

    def is_new(self, order_id):
        return order_id not in self.payments and not self.has_live_key(order_id)

    @cached_property
    def _draws(self):
        return {
            (row.order_id, row.attempt): row.draw for row in self.rows("payment_draws")
        }

    def wins(self, order_id, attempt):
        return (self._draws.get((order_id, attempt)) or 0) > 0.3
