from datetime import timedelta

from tests.support.rows import FAILED, NOW, PLACED, PROCESSED, RETRY
from tests.support.wire import fits_amount_column, round_half_up

NEW_TRANSACTION_PLACEHOLDER = "a new transaction"
_RETRY_DELAY = timedelta(seconds=2)


def _get_first_placed_events(tables):
    return {event.order_id: event for event in reversed(tables.events(PLACED))}


def _get_first_storable_events(tables):
    placed = reversed(tables.events(PLACED))
    return {
        event.order_id: event
        for event in placed
        if fits_amount_column(event.total_price)
    }


def payment_processing(tables):
    placed = _get_first_storable_events(tables)
    retried_ids = {
        event.order_id for event in tables.events(RETRY)
    } & tables.payments.keys()
    pending_ids = {
        order_id
        for order_id in placed.keys() | retried_ids
        if not tables.is_processed(order_id)
    }
    for order_id, p in tables.payments.items():
        if order_id not in pending_ids:
            yield order_id, p.customer_id, p.status, p.attempts, p.total_price, p.transaction_id, False
    for order_id in pending_ids:
        source = tables.payments.get(order_id) or placed[order_id]
        prior_attempts, amount = source.attempts or 0, round_half_up(
            source.total_price, 4
        )
        successful_attempt = next(
            (n for n in range(prior_attempts + 1, 4) if tables.wins(order_id, n)), None
        )
        if successful_attempt:
            outcome = (
                "SUCCESS",
                max(1, successful_attempt - 1),
                amount,
                NEW_TRANSACTION_PLACEHOLDER,
            )
        else:
            outcome = "FAILED", max(prior_attempts, 3), amount, source.transaction_id
        yield order_id, source.customer_id, *outcome, True


def payment_service_stream(tables):
    return payment_processing(tables)


def _decide_retry_action(tables, retry):
    if tables.is_processed(retry.order_id):
        return "skip", None, None, None
    if retry.order_id not in tables.payments:
        return "dead_letter", None, None, None
    stored_attempts = tables.payments[retry.order_id].attempts
    if retry.attempts >= 3:
        return "fail", "FAILED", stored_attempts, FAILED
    if tables.wins(retry.order_id, retry.attempts + 1):
        return "succeed", "SUCCESS", stored_attempts, PROCESSED
    return "retry", "RETRYING", retry.attempts + 1, RETRY


def payment_retry_handler(tables):
    for r in tables.records(RETRY):
        if r.readable:
            yield r.partition_id, r.record_offset, r.order_id, *_decide_retry_action(
                tables, r
            )
        else:
            yield r.partition_id, r.record_offset, None, "dead_letter", None, None, None


def payment_retry_loop(tables):
    for order_id, event in _get_first_placed_events(tables).items():
        if not tables.is_new(order_id):
            continue
        for attempt in (1, 2, 3):
            if tables.wins(order_id, attempt):
                amount = (
                    event.total_price
                    if attempt == 1
                    else round_half_up(event.total_price, 4)
                )
                yield order_id, attempt, PROCESSED, event.customer_id, None, amount, None
                break
            yield order_id, attempt, RETRY, event.customer_id, attempt, event.total_price, None
        else:
            yield order_id, 4, FAILED, event.customer_id, None, None, "Order processing failed"


def _get_current_payment_state(tables, order, time):
    for attempt in (1, 2, 3):
        if tables.wins(order, attempt):
            return "SUCCESS", max(1, attempt - 1), time, None
        if attempt == 3:
            return "FAILED", 3, time, None
        if time + _RETRY_DELAY > NOW:
            return "RETRYING", attempt, time, time + _RETRY_DELAY
        time += _RETRY_DELAY


def payment_state_stream(tables):
    for order_id, event in _get_first_placed_events(tables).items():
        if tables.is_new(order_id) and event.record_ts <= NOW:
            yield order_id, *_get_current_payment_state(
                tables, order_id, event.record_ts
            )


def retry_delay_stream(tables):
    for e in tables.events(RETRY):
        exhausted = e.attempts >= 3
        due_at = e.record_ts if exhausted else e.record_ts + _RETRY_DELAY
        state = "released" if due_at <= NOW else "waiting"
        yield e.partition_id, e.record_offset, e.order_id, e.attempts, exhausted, due_at, state


def first_delivery_stream(tables):
    expiry = {}
    for e in tables.events(PLACED):
        if e.record_ts >= expiry.get(e.order_id, e.record_ts):
            expiry[e.order_id] = e.record_ts + timedelta(hours=24)
            yield e.partition_id, e.record_offset, e.order_id, e.record_ts, expiry[
                e.order_id
            ]


def payment_amount_backfill(tables):
    orders = {order.id: order for order in tables.orders}
    placed = _get_first_storable_events(tables)
    for order_id, p in tables.payments.items():
        if p.total_price != 0:
            continue
        if order_id in orders:
            yield p.id, order_id, p.status, orders[order_id].total_price, "order"
        elif order_id in placed:
            yield p.id, order_id, p.status, round_half_up(
                placed[order_id].total_price, 4
            ), "event"
        else:
            yield p.id, order_id, p.status, 0, "none"
