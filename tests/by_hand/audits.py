from datetime import timedelta

from tests.support.rows import FAILED, NOW, PLACED, PROCESSED, RETRY
from tests.support.tables import group_rows
from tests.support.wire import round_half_up

_DAY = timedelta(hours=24)


def unprocessed_orders(tables):
    for order, events in group_rows(tables.events(PLACED), "order_id").items():
        if not tables.is_processed(order):
            first_event_fields = (
                events[0].customer_id,
                events[0].total_price,
                events[0].record_ts,
            )
            yield order, *first_event_fields, len(events), tables.status(order)


def _get_guard(tables, order):
    if tables.has_live_key(order):
        return "key"
    if tables.is_settled(order):
        return "terminal"
    return "in_flight" if order in tables.payments else "none"


def duplicate_deliveries(tables):
    for order, events in group_rows(tables.events(PLACED), "order_id").items():
        if len(events) > 1:
            counts = len(events), len({event.event_id for event in events})
            yield order, *counts, events[0].record_ts, events[-1].record_ts, _get_guard(
                tables, order
            )


def stuck_payments(tables):
    latest_retry_ts = {
        (e.order_id, e.attempts): e.record_ts for e in tables.events(RETRY)
    }
    for order, payment in tables.payments.items():
        if tables.is_settled(order) or NOW - payment.created_at <= timedelta(minutes=5):
            continue
        retried_at = latest_retry_ts.get((order, payment.attempts))
        if payment.attempts >= 3:
            cause = "exhausted"
        elif retried_at is None:
            cause = "no_retry_event"
        else:
            cause = "retry_expired" if NOW - retried_at > _DAY else "waiting"
        yield order, payment.status, payment.attempts, payment.total_price, retried_at, cause


def payment_reconciliation(tables):
    order_totals = {order.id: order.total_price for order in tables.orders}
    outcomes = group_rows(tables.events(PROCESSED, FAILED), "order_id")
    for order in tables.payments.keys() | outcomes.keys():
        payment, status = tables.payments.get(order), tables.status(order)
        total = payment and payment.total_price
        event_statuses = {
            "SUCCESS" if e.topic == PROCESSED else "FAILED" for e in outcomes[order]
        }
        amounts = {
            round_half_up(e.total_price, 4)
            for e in outcomes[order]
            if e.topic == PROCESSED
        }
        findings = {
            "no_order": payment and order not in order_totals,
            "order_amount": payment and order_totals.get(order, total) != total,
            "event_missing": tables.is_settled(order) and status not in event_statuses,
            "event_unbacked": event_statuses - {status},
            "event_amount": payment and amounts - {total},
        }
        yield from (
            (order, name, status, total) for name, found in findings.items() if found
        )


def double_charges(tables):
    for order, events in group_rows(tables.events(PROCESSED), "order_id").items():
        first, *duplicates = (
            group[0] for group in group_rows(events, "transaction_id").values()
        )
        if duplicates:
            refund = sum(charge.total_price for charge in duplicates)
            totals = 1 + len(duplicates), first.total_price + refund, refund
            yield order, first.customer_id, first.transaction_id, *totals, duplicates[
                -1
            ].record_ts


def event_sequence_violations(tables):
    events_by_order = group_rows(
        tables.events(PLACED, RETRY, PROCESSED, FAILED), "order_id"
    )
    for order, events in events_by_order.items():
        by_topic = group_rows(events, "topic")
        attempts = sorted({retry.attempts for retry in by_topic[RETRY]})
        settled_at = min(
            (e.occurred_at for e in by_topic[PROCESSED] + by_topic[FAILED]),
            default=None,
        )
        violations = {
            "not_placed": not by_topic[PLACED],
            "both_outcomes": by_topic[PROCESSED] and by_topic[FAILED],
            "attempt_gap": attempts != list(range(1, len(attempts) + 1)),
            "over_limit": any(attempt > 3 for attempt in attempts),
            "failed_early": by_topic[FAILED]
            and all(attempt < 3 for attempt in attempts),
            "retry_after_outcome": settled_at
            and any(e.occurred_at > settled_at for e in by_topic[RETRY]),
        }
        distinct_count = len({event.event_id for event in events})
        yield from (
            (order, name, distinct_count) for name, found in violations.items() if found
        )


class _PaymentConsumers:
    """Simulates the order and retry consumers, processing one record at a time."""

    def __init__(self, tables):
        self.tables = tables
        self.statuses = {}
        self.key_expiry = {}

    def _stale_key_holds(self, order, time):
        if order not in self.tables.keys or self.tables.status(order) == "SUCCESS":
            return False
        expiry = self.tables.keys[order]
        return expiry is None or expiry - _DAY <= time < expiry

    def handle(self, event):
        order = event.order_id
        time = event.record_ts
        status = self.statuses.get(event.order_id)
        if self._stale_key_holds(order, time):
            return "skip", "stale_key", None
        if time < self.key_expiry.get(order, time):
            return "skip", "live_key", None
        if status in ("SUCCESS", "FAILED"):
            return "skip", "terminal_payment", None
        if event.topic == PLACED and status:
            return "dead_letter", "second_payment", None
        if event.topic == RETRY and not status:
            return "dead_letter", "no_payment", None
        prior_attempts = event.attempts or 0
        if prior_attempts >= 3:
            self.statuses[order] = "FAILED"
            return "fail", None, FAILED
        if self.tables.wins(order, prior_attempts + 1):
            self.statuses[order], self.key_expiry[order] = "SUCCESS", time + _DAY
            return "succeed", None, PROCESSED
        self.statuses[order] = "RETRYING"
        return "retry", None, RETRY


def payment_consumer_replay(tables):
    consumers, steps = _PaymentConsumers(tables), []
    for r in tables.records(PLACED, RETRY):
        order = r.order_id if r.readable else None
        result = (
            consumers.handle(r) if r.readable else ("dead_letter", "unreadable", None)
        )
        steps.append((r, order, *result, consumers.statuses.get(order)))
    for r, order, *result in steps:
        final_statuses = consumers.statuses.get(order), tables.status(order)
        yield *r.position, r.record_ts, order, *result, *final_statuses
