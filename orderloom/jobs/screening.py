"""Persist a Bloom filter of settled orders so only likely duplicates need an exact check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderloom.algorithms import bloom
from orderloom.functions.messages import decode_valid_events
from orderloom.model import ORDER_PLACED
from orderloom.operators.guards import get_settled_orders
from orderloom.sources.store import Store, Table, replace

SETTLED_FILTER = Table("settled_filter", "word_no bigint, bits bigint")
_WORD_COUNT = "settled_filter.word_count"


def store_settled_filter(store: Store, payments: DataFrame) -> None:
    """Rebuild the stored Bloom filter, sized for the current number of settled orders."""
    settled = get_settled_orders(payments)
    word_count = bloom.required_word_count(settled.count())
    words = bloom.build_filter(settled, "order_id", word_count).sortWithinPartitions(
        "word_no"
    )
    store.commit(replace(SETTLED_FILTER, words), progress={_WORD_COUNT: word_count})


def screen_orders(store: Store, records: DataFrame) -> DataFrame:
    """Return each placed order with its `deliveries` count and `maybe_settled` filter result."""
    if _WORD_COUNT not in store.progress:
        raise LookupError(f"{store.root} holds no filter of settled orders")
    events_by_order = decode_valid_events(records, ORDER_PLACED).groupBy("order_id")
    delivery_counts = events_by_order.agg(count("*").alias("deliveries"))
    words = store.read(SETTLED_FILTER)
    word_count = store.progress[_WORD_COUNT]
    return bloom.probe_filter(
        delivery_counts, "order_id", words, word_count, "maybe_settled"
    )
