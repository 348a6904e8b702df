"""JSON encoding and decoding for event envelopes, order requests and item lists."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    struct,
    to_json,
)

from orderloom.functions.rows import alias_columns
from orderloom.functions.strict_json import (
    TIMESTAMP,
    INT,
    MONEY,
    OPTIONAL_INT,
    TEXT,
    UUID,
    Decoder,
    ListOf,
    Object,
)
from orderloom.model import (
    DEAD_LETTER_SUFFIX,
    INVENTORY_RESERVED,
    ORDER_FAILED,
    ORDER_PLACED,
    PAYMENT_PROCESSED,
    PAYMENT_RETRY,
)

DEFAULT_SCHEMA_VERSION = 1

# Wire format schemas, with fields in serialization order.
ITEM_LIST = ListOf(Object(productId=UUID, quantity=INT, pricePerItem=MONEY))
ORDER_REQUEST = Object(customerId=UUID, items=ITEM_LIST)
PAYLOADS = {
    ORDER_PLACED: Object(
        orderId=UUID, customerId=UUID, items=ITEM_LIST, totalPrice=MONEY
    ),
    PAYMENT_RETRY: Object(
        orderId=UUID, customerId=UUID, items=ITEM_LIST, totalPrice=MONEY, attempts=INT
    ),
    PAYMENT_PROCESSED: Object(
        orderId=UUID, transactionId=UUID, customerId=UUID, totalPrice=MONEY
    ),
    ORDER_FAILED: Object(orderId=UUID, customerId=UUID, reason=TEXT),
    INVENTORY_RESERVED: Object(orderId=UUID, customerId=UUID, items=ITEM_LIST),
}
ENVELOPES = {
    topic: Object(
        eventId=UUID,
        eventType=TEXT,
        occurredAt=TIMESTAMP,
        payload=payload,
        schemaVersion=OPTIONAL_INT,
    )
    for topic, payload in PAYLOADS.items()
}

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


@cache
def _envelope_decoder(topics: tuple[str, ...]) -> Decoder:
    schemas = {
        f"topic = '{topic}'": ENVELOPES[topic.removesuffix(DEAD_LETTER_SUFFIX)]
        for topic in topics
    }
    return Decoder("record_value", schemas)


@cache
def _column_decoder(text: str, shape: Object | ListOf) -> Decoder:
    return Decoder(text, {"true": shape})


@cache
def _item_columns() -> dict[str, Column]:
    field_arrays = [
        col(leaf.column).alias(leaf.path[-1]) for leaf in ITEM_LIST.leaves()
    ]
    return {
        "items": arrays_zip(*field_arrays),
        "line_count": array_size("quantity_list"),
    }


def decode_records(records: DataFrame, *topics: str) -> DataFrame:
    """Decode the records of `topics` into typed envelope columns and a `readable` flag.

    The topic determines the payload schema; a dead letter topic uses that of its source topic.
    Line items are exposed as `items` and `line_count`, and as per-field arrays such as
    `product_id_list`. `schema_version` is null if the envelope does not declare one.
    """
    decoded_df = _envelope_decoder(topics)(records.filter(col("topic").isin(*topics)))
    return (
        decoded_df.withColumns(_item_columns())
        if "quantity_list" in decoded_df.columns
        else decoded_df
    )


def decode_valid_events(records: DataFrame, *topics: str) -> DataFrame:
    """Apply `decode_records` and drop malformed records."""
    return decode_records(records, *topics).filter("readable")


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode each order request's `body` into `customer_id`, line items and a `readable` flag."""
    return _column_decoder("body", ORDER_REQUEST)(requests).withColumns(_item_columns())


def decode_items(orders: DataFrame) -> DataFrame:
    """Decode each stored order's `items_json` into line items and a `readable` flag."""
    return _column_decoder("items_json", ITEM_LIST)(orders).withColumns(_item_columns())


def schema_version() -> Column:
    """Return a decoded envelope's schema version, or the default if it declares none."""
    return coalesce("schema_version", lit(DEFAULT_SCHEMA_VERSION))


def encode_envelope(topic: str, event_id: Column, occurred_at: Column) -> Column:
    """Serialize an envelope for `topic` as JSON, building the payload from the decoded columns."""
    payload = {
        name: col(
            "items"
            if field_type is ITEM_LIST
            else next(field_type.leaves((name,))).column
        )
        for name, field_type in PAYLOADS[topic].members.items()
    }
    envelope = alias_columns(
        eventId=event_id,
        eventType=lit(topic),
        occurredAt=occurred_at,
        payload=struct(*alias_columns(**payload)),
        schemaVersion=lit(DEFAULT_SCHEMA_VERSION),
    )
    return to_json(struct(*envelope), _TIMESTAMP_OPTIONS)
