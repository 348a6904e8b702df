"""Builders for input rows. All IDs, amounts and text values are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support.wire import PAYLOAD_FIELDS

NOW = datetime(2025, 3, 17, 12, tzinfo=UTC)
KEY_PREFIX = "idempotency:payment:"
PLACED, RETRY, PROCESSED, FAILED, RESERVED = EVENT_TOPICS = tuple(PAYLOAD_FIELDS)


def ago(**duration):
    return NOW - timedelta(**duration)


def uid(name):
    """Return a deterministic UUID for a short name."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def type_name(topic):
    return topic.removesuffix(".DLT").title().replace("-", "")


class RawJson(str):
    """A string that `to_json` emits verbatim."""


def to_json(value, comma=",", colon=":", order=list):
    """Serialize to JSON with decimals as unquoted numbers; `order` sets each object's key order."""
    if isinstance(value, dict):
        members = (
            json.dumps(key) + colon + to_json(value[key], comma, colon, order)
            for key in order(value)
        )
        return "{" + comma.join(members) + "}"
    if isinstance(value, list):
        return (
            "["
            + comma.join(to_json(element, comma, colon, order) for element in value)
            + "]"
        )
    return (
        str(value)
        if isinstance(value, Decimal | RawJson)
        else json.dumps(value, ensure_ascii=False)
    )


def to_jsonb(value):
    """Serialize in JSONB output format, with spaces after separators and shorter keys first."""
    return to_json(
        value, ", ", ": ", lambda keys: sorted(keys, key=lambda k: (len(k), k))
    )


def make_line_item(product="tea", quantity=1, price="10.00"):
    return {
        "productId": uid(product),
        "quantity": quantity,
        "pricePerItem": Decimal(price),
    }


def total(line_items):
    return sum(
        (item["quantity"] * item["pricePerItem"] for item in line_items), Decimal(0)
    )


def make_envelope(topic, order="a", at=NOW, event=None, **payload):
    """Build an event envelope as a dictionary; `payload` overrides or adds payload fields."""
    source_topic = topic.removesuffix(".DLT")
    defaults = {
        "orderId": uid(order),
        "transactionId": uid(f"transaction {order}"),
        "customerId": uid("customer"),
        "items": [make_line_item()],
        "totalPrice": Decimal("10.00"),
        "attempts": 1,
        "reason": "Card declined",
    }
    return {
        "eventId": uid(event or f"{source_topic} {order} {payload.get('attempts')}"),
        "eventType": source_topic,
        "occurredAt": at.isoformat().replace("+00:00", "Z"),
        "payload": {name: defaults[name] for name in PAYLOAD_FIELDS[source_topic]}
        | payload,
        "schemaVersion": 1,
    }


def record(topic, offset, value, key=None, at=NOW, partition=0):
    return {
        "topic": topic,
        "partition_id": partition,
        "record_offset": offset,
        "record_key": key,
        "record_value": value,
        "record_ts": at,
        "headers": [{"header_key": "eventType", "header_value": type_name(topic)}],
    }


def make_event(topic, offset, order="a", at=NOW, partition=0, **payload):
    """Build a topic record containing a well-formed event envelope."""
    value = to_json(make_envelope(topic, order, at, **payload))
    return record(topic, offset, value, uid(order), at, partition)


def request(name, line_items, at=NOW, customer="customer"):
    body = to_json({"customerId": uid(customer), "items": line_items})
    return {"request_id": uid(name), "received_at": at, "body": body}


def make_order_row(name, line_items, at=NOW, customer="customer"):
    return {
        "id": uid(name),
        "customer_id": uid(customer),
        "status": "PENDING",
        "items_json": to_jsonb(line_items),
        "total_price": round(total(line_items), 4),
        "created_at": at,
    }


def make_outbox_row(name, topic=PLACED, order="a", at=NOW, payload="{}"):
    return {
        "id": uid(name),
        "aggregatetype": topic,
        "aggregateid": uid(order),
        "type_name": type_name(topic),
        "payload": payload,
        "createdat": at,
    }


def payment(order, status, attempts=1, amount="10.00", at=NOW, customer="customer"):
    return {
        "id": uid(f"payment {order}"),
        "customer_id": uid(customer),
        "order_id": uid(order),
        "transaction_id": uid(f"transaction {order}") if status == "SUCCESS" else None,
        "status": status,
        "attempts": attempts,
        "created_at": at,
        "total_price": Decimal(amount),
    }


def make_draw_rows(order, *values):
    return [
        {"order_id": uid(order), "attempt": attempt, "draw": draw}
        for attempt, draw in enumerate(values, 1)
    ]


def cache_key(order, expires_at=None):
    key = KEY_PREFIX + uid(order)
    return {"cache_key": key, "cache_value": "processed", "expires_at": expires_at}


def sample(user, latency_ms, status=201, run=1, at=NOW, **overrides):
    defaults = {
        "run_id": run,
        "scenario": "order_load",
        "vu_id": user,
        "iteration": 0,
        "sent_at": at,
        "active_vus": 10,
        "endpoint": "orders",
        "http_status": status,
        "duration_ms": latency_ms,
        "response_body": to_json({"orderId": uid(user)}),
    }
    return defaults | overrides
