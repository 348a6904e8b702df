"""Batch decoding, encoding and validation of event envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    equal_null,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom.functions.messages import (
    ENVELOPES,
    PAYLOADS,
    decode_records,
    encode_envelope,
    decode_valid_events,
    schema_version,
)
from orderloom.functions.money import items_total
from orderloom.functions.rows import lookup_by_topic, is_true, explode_matching_labels
from orderloom.functions.time import utc_date
from orderloom.model import (
    EVENT_TOPICS,
    ORDER_PLACED,
    PAYMENT_PROCESSED,
    SUCCESS,
    TYPE_NAMES,
)
from orderloom.sources.tables import POSITION


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Decode event records into typed columns, with a `decode_state` of ok, null or unreadable."""
    is_readable = col("readable")
    state = (
        when(is_readable, "ok")
        .when(isnull("record_value"), "null")
        .otherwise("unreadable")
    )
    return decode_records(records, *EVENT_TOPICS).select(
        *POSITION,
        state.alias("decode_state"),
        "event_id",
        "event_type",
        "occurred_at",
        when(is_readable, schema_version()).alias("schema_version"),
        "order_id",
        "customer_id",
        "transaction_id",
        "total_price",
        "attempts",
        "reason",
        "line_count",
    )


def encode_payment_envelopes(payments: DataFrame) -> DataFrame:
    """Encode successful payments as keyed envelopes; the value is null if `transaction_id` is null."""
    envelope = encode_envelope(PAYMENT_PROCESSED, col("id"), col("created_at"))
    return payments.filter(col("status") == SUCCESS).select(
        col("order_id").alias("record_key"),
        when(isnotnull("transaction_id"), envelope).alias("record_value"),
    )


def explode_order_lines(records: DataFrame) -> DataFrame:
    """Explode valid order events into one row per line item."""
    lines = decode_valid_events(records, ORDER_PLACED).select(
        "*", posexplode("items").alias("line_no", "line")
    )
    return lines.selectExpr(
        "partition_id",
        "record_offset",
        "line_no",
        "record_ts",
        "order_id",
        "customer_id",
        "line.productId as product_id",
        "line.quantity as quantity",
        "line.pricePerItem as price_per_item",
        "line.quantity * line.pricePerItem as line_amount",
    )


def _unknown_fields() -> Column:
    """Return a valid record's envelope and payload fields that are not in its topic's schema."""
    envelope_fields = lit([*ENVELOPES[ORDER_PLACED].members])
    payload_fields = lookup_by_topic(
        {topic: lit([*schema.members]) for topic, schema in PAYLOADS.items()}
    )
    payload = from_json("record_value", "payload string")["payload"]
    unknown_fields = concat(
        array_except(json_object_keys("record_value"), envelope_fields),
        transform(
            array_except(json_object_keys(payload), payload_fields),
            lambda name: concat(lit("payload."), name),
        ),
    )
    return when(~col("usual_layout"), unknown_fields)


def summarize_schema_versions(records: DataFrame) -> DataFrame:
    """Count records and collect unknown fields per topic, day and schema version."""
    exploded_fields = decode_valid_events(records, *EVENT_TOPICS).select(
        "topic",
        utc_date("record_ts").alias("record_day"),
        schema_version().alias("schema_version"),
        isnull("schema_version").alias("is_default"),
        posexplode_outer(_unknown_fields()).alias("field_no", "field"),
    )
    is_first_row = coalesce("field_no", lit(0)) == 0
    return exploded_fields.groupBy("topic", "record_day", "schema_version").agg(
        count_if(is_first_row).alias("records"),
        count_if(is_first_row & col("is_default")).alias("defaulted"),
        count_if(col("field_no") == 0).alias("extended"),
        sort_array(collect_set("field")).alias("unknown_fields"),
    )


def find_inconsistencies(records: DataFrame) -> DataFrame:
    """Return one `finding` row per consistency check that a decoded record fails."""
    type_header = struct(
        lit("eventType").alias("header_key"),
        lookup_by_topic(TYPE_NAMES).alias("header_value"),
    )
    findings = {
        "key": ~equal_null("record_key", "order_id"),
        "event_type": col("event_type") != col("topic"),
        "header": ~is_true(array_contains("headers", type_header)),
        "total": col("total_price") != items_total("items"),
    }
    return decode_valid_events(records, *EVENT_TOPICS).select(
        *POSITION, explode_matching_labels(findings).alias("finding"), "order_id"
    )
