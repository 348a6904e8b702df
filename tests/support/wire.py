"""Reference parsers that decode single messages with Python's `json` to verify Spark's decoding."""

import json
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import wraps
from typing import NamedTuple

DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


class LineItem(NamedTuple):
    product_id: str
    quantity: int
    price: Decimal

    @property
    def amount(self):
        return self.quantity * self.price


def round_half_up(amount, scale):
    return Decimal(amount).quantize(Decimal(1).scaleb(-scale), context=DECIMAL_CONTEXT)


def fits_amount_column(amount):
    return abs(round_half_up(amount, 4)) < 10**15


def _require_type(value, *types):
    if type(value) not in types:
        raise ValueError(value)
    return value


def _require_match(value, pattern):
    if not re.fullmatch(pattern, _require_type(value, str), re.ASCII):
        raise ValueError(value)
    return value


def _parse_uuid(value):
    return _require_match(
        value, r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    ).lower()


def _parse_int(value):
    if not -(2**31) <= _require_type(value, int) < 2**31:
        raise ValueError(value)
    return value


def _parse_money(value):
    if isinstance(value, str):
        value = Decimal(_require_match(value, r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"))
    if not -(10**15) < _require_type(value, int, Decimal) < 10**15:
        raise ValueError(value)
    return round_half_up(value, 6)


def _parse_timestamp(value):
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
    )
    return datetime.fromisoformat(_require_match(value, pattern)).astimezone(UTC)


def _parse_line_items(value):
    items = [_require_type(item, dict) for item in _require_type(value, list)]
    return [
        LineItem(
            _parse_uuid(item["productId"]),
            _parse_int(item["quantity"]),
            _parse_money(item["pricePerItem"]),
        )
        for item in items
    ]


def _none_on_error(read):
    @wraps(read)
    def wrapper(*args):
        try:
            return read(*args)
        except (KeyError, ValueError):
            return None

    return wrapper


def _parse_json(text):
    return json.loads(
        _require_type(text, str), parse_float=Decimal, parse_constant=_require_type
    )


@_none_on_error
def read_object(text):
    return _require_type(_parse_json(text), dict)


@_none_on_error
def read_items(text):
    return _parse_line_items(_parse_json(text))


@_none_on_error
def read_request(text):
    """Parse an order request into its customer ID and line items."""
    body = _require_type(_parse_json(text), dict)
    return _parse_uuid(body["customerId"]), _parse_line_items(body["items"])


PAYLOAD_FIELDS = {
    "order-placed": ["orderId", "customerId", "items", "totalPrice"],
    "payment-retry": ["orderId", "customerId", "items", "totalPrice", "attempts"],
    "payment-processed": ["orderId", "transactionId", "customerId", "totalPrice"],
    "order-failed": ["orderId", "customerId", "reason"],
    "inventory-reserved": ["orderId", "customerId", "items"],
}
_FIELD_PARSERS = {
    "orderId": ("order_id", _parse_uuid),
    "customerId": ("customer_id", _parse_uuid),
    "transactionId": ("transaction_id", _parse_uuid),
    "items": ("lines", _parse_line_items),
    "totalPrice": ("total_price", _parse_money),
    "attempts": ("attempts", _parse_int),
    "reason": ("reason", lambda value: _require_type(value, str)),
}


@_none_on_error
def read_envelope(topic, text):
    """Parse an envelope into a dict keyed by column name; fields the topic lacks are None."""
    envelope = _require_type(_parse_json(text), dict)
    topic_fields = PAYLOAD_FIELDS[topic.removesuffix(".DLT")]
    payload = _require_type(envelope["payload"], dict)
    version = envelope.get("schemaVersion")
    return {
        "event_id": _parse_uuid(envelope["eventId"]),
        "event_type": _require_type(envelope["eventType"], str),
        "occurred_at": _parse_timestamp(envelope["occurredAt"]),
        "schema_version": None if version is None else _parse_int(version),
        **{
            column: parse(payload[name]) if name in topic_fields else None
            for name, (column, parse) in _FIELD_PARSERS.items()
        },
    }
