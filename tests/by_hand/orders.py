import statistics
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

from tests.support.arithmetic import micros_between
from tests.support.rows import FAILED, PLACED, PROCESSED, RETRY, to_json
from tests.support.tables import group_rows
from tests.support.wire import read_request, round_half_up

_MIN_VALUE_MESSAGE = "must be greater than or equal to"


def _find_violations(lines):
    if not lines:
        yield "items: must not be empty"
    for index, line in enumerate(lines):
        if line.quantity < 1:
            yield f"items[{index}].quantity: {_MIN_VALUE_MESSAGE} 1"
    for index, line in enumerate(lines):
        if line.price < Decimal("0.01"):
            yield f"items[{index}].pricePerItem: {_MIN_VALUE_MESSAGE} 0.01"


def _validate_requests(tables):
    for request in tables.distinct("order_requests", "request_id"):
        request.customer_id, request.lines = read_request(request.body) or (None, None)
        request.errors, request.status = "", 500
        if request.lines is not None:
            request.errors = ", ".join(_find_violations(request.lines))
            request.total = sum(line.amount for line in request.lines)
            if request.errors:
                request.status = 400
            elif round_half_up(request.total, 4) < 10**15:
                request.status = 201
        yield request


def _get_accepted_requests(tables):
    return [request for request in _validate_requests(tables) if request.status == 201]


def order_intake(tables):
    for r in _validate_requests(tables):
        if r.status == 201:
            order = r.request_id, r.customer_id, "PENDING", len(r.lines)
            yield r.request_id, 201, *order, round_half_up(r.total, 4), r.received_at
        else:
            yield r.request_id, r.status, *[None] * 6


def order_intake_stream(tables):
    for r in _get_accepted_requests(tables):
        payload = (
            PLACED,
            r.received_at,
            1,
            r.request_id,
            r.customer_id,
            tuple(r.lines),
            r.total,
        )
        yield r.request_id, PLACED, "OrderPlaced", r.received_at, r.total, payload


def order_flow_end_to_end(tables):
    for r in _get_accepted_requests(tables):
        order = r.request_id, r.customer_id, round_half_up(r.total, 4)
        successful_attempt = next(
            (n for n in (1, 2, 3) if tables.wins(r.request_id, n)), None
        )
        if successful_attempt:
            message = f"Your payment was successful. orderId={r.request_id}"
            yield *order, "SUCCESS", max(
                1, successful_attempt - 1
            ), successful_attempt - 1, message
        else:
            message = f"Your order could not be processed. orderId={r.request_id}"
            yield *order, "FAILED", 3, 3, message


def service_chain_stream(tables):
    totals = {
        request.request_id: request.total for request in _get_accepted_requests(tables)
    }
    for (
        order_id,
        customer_id,
        stored_total,
        status,
        _,
        retries,
        message,
    ) in order_flow_end_to_end(tables):
        for step, topic in enumerate([PLACED] + [RETRY] * retries):
            yield order_id, step, topic, customer_id, totals[order_id], None
        if status == "SUCCESS":
            total = stored_total if retries else totals[order_id]
            yield order_id, retries + 1, PROCESSED, customer_id, total, message
        else:
            yield order_id, retries + 1, FAILED, customer_id, None, message


def rejected_requests(tables):
    for request in _validate_requests(tables):
        if request.status == 400:
            yield request.request_id, 400, "Bad request", request.errors
        elif request.status == 500:
            yield request.request_id, 500, "Internal server error", None


def request_error_rates(tables):
    for day, requests in group_rows(
        _validate_requests(tables), lambda r: r.received_at.date()
    ).items():
        violation_counts = {
            "malformed": sum(r.lines is None for r in requests),
            "items_empty": sum(r.lines == [] for r in requests),
            "quantity": sum(".quantity" in r.errors for r in requests),
            "price": sum(".pricePerItem" in r.errors for r in requests),
        }
        for rule, count in violation_counts.items():
            yield day, rule, len(requests), count, count / len(requests)


def order_items_roundtrip(tables):
    field_names = ("productId", "quantity", "pricePerItem")
    for order in tables.orders:
        if order.lines is None:
            yield order.id, None, None, None
        else:
            items_json = to_json([dict(zip(field_names, line)) for line in order.lines])
            yield order.id, len(order.lines), sum(
                line.quantity for line in order.lines
            ), items_json


def order_total_audit(tables):
    for order in tables.orders:
        if order.lines is None:
            yield order.id, "bad_items", order.total_price, None, None
            continue
        total = round_half_up(sum(line.amount for line in order.lines), 4)
        if total != order.total_price:
            yield order.id, "total_differs", order.total_price, total, order.total_price - total


def order_resubmissions(tables):
    non_empty_orders = [order for order in tables.orders if order.lines]
    for duplicates in group_rows(
        non_empty_orders, lambda o: (o.customer_id, *sorted(o.lines))
    ).values():
        for previous, order in pairwise(duplicates):
            if order.created_at - previous.created_at <= timedelta(seconds=60):
                gap_micros = micros_between(previous.created_at, order.created_at)
                both_paid = (
                    tables.status(order.id) == tables.status(previous.id) == "SUCCESS"
                )
                yield order.id, previous.id, order.customer_id, gap_micros, both_paid


def order_price_outliers(tables):
    lines = [
        (o.id, n, line) for o in tables.orders for n, line in enumerate(o.lines or [])
    ]
    for product, entries in group_rows(
        lines, lambda entry: entry[2].product_id
    ).items():
        median_price = statistics.median_low(line.price for _, _, line in entries)
        for order_id, index, line in entries if len(entries) >= 5 else []:
            if line.price < median_price / 2:
                yield order_id, index, product, line.price, median_price, "low"
            elif line.price > median_price * 2:
                yield order_id, index, product, line.price, median_price, "high"
