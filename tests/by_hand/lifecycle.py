from collections import defaultdict
from datetime import timedelta
from statistics import fmean

from tests.support.arithmetic import truncate_to_hour, micros_between, percentile
from tests.support.rows import FAILED, NOW, PLACED, PROCESSED, RESERVED, RETRY
from tests.support.tables import group_rows

_MESSAGES = {
    PROCESSED: "Your payment was successful. orderId=",
    FAILED: "Your order could not be processed. orderId=",
    RESERVED: "Your order is confirmed. orderId=",
}


def _group_order_events(tables):
    """Return (order ID, events grouped by topic) for each order."""
    events_by_order = group_rows(
        tables.events(PLACED, RETRY, PROCESSED, FAILED), "order_id"
    )
    return [
        (order_id, group_rows(events, "topic"))
        for order_id, events in events_by_order.items()
    ]


def _earliest_event_time(events):
    return min((event.occurred_at for event in events), default=None)


def order_lifecycle(tables):
    for order_id, by_topic in _group_order_events(tables):
        placed_at = _earliest_event_time(by_topic[PLACED])
        settled_at = _earliest_event_time(by_topic[PROCESSED] + by_topic[FAILED])
        retries = len({retry.attempts for retry in by_topic[RETRY]})
        if settled_at:
            state = (
                "SUCCESS"
                if _earliest_event_time(by_topic[PROCESSED]) == settled_at
                else "FAILED"
            )
        else:
            state = "RETRYING" if retries else "PLACED"
        yield order_id, placed_at, retries, settled_at, state, micros_between(
            placed_at, settled_at
        )


def settlement_latency(tables):
    latencies_by_hour = defaultdict(list)
    for _, placed_at, *_, micros in order_lifecycle(tables):
        if placed_at:
            latencies_by_hour[truncate_to_hour(placed_at)].append(micros)
    for hour, latencies in latencies_by_hour.items():
        ms = [micros / 1000 for micros in latencies if micros is not None]
        summary = (
            [fmean(ms), percentile(ms, 0.5), percentile(ms, 0.95), max(ms)]
            if ms
            else None
        )
        yield hour, len(latencies), len(ms), *(summary or [None] * 4)


def retry_funnel(tables):
    amounts_by_stage = defaultdict(list)
    for _, by_topic in _group_order_events(tables):
        if by_topic[PLACED]:
            failed_attempts = max(
                (retry.attempts for retry in by_topic[RETRY]), default=0
            )
            outcome = (
                "SUCCESS"
                if by_topic[PROCESSED]
                else "FAILED" if by_topic[FAILED] else "OPEN"
            )
            amounts_by_stage[failed_attempts, outcome].append(
                by_topic[PLACED][0].total_price
            )
    total_orders = sum(map(len, amounts_by_stage.values()))
    for stage, amounts in amounts_by_stage.items():
        yield *stage, len(amounts), sum(amounts), len(amounts) / total_orders


def order_timeout_stream(tables):
    for order_id, by_topic in _group_order_events(tables):
        if not by_topic[PLACED] or by_topic[PLACED][0].record_ts > NOW:
            continue
        placed_at = by_topic[PLACED][0].record_ts
        deadline = placed_at + timedelta(minutes=15)
        outcomes = by_topic[PROCESSED] + by_topic[FAILED]
        on_time = [
            e for e in outcomes if placed_at <= e.record_ts <= min(deadline, NOW)
        ]
        if on_time:
            first_outcome = min(on_time, key=lambda outcome: outcome.record_ts)
            status = "SUCCESS" if first_outcome.topic == PROCESSED else "FAILED"
            yield order_id, placed_at, status, first_outcome.record_ts
        else:
            yield order_id, placed_at, "TIMEOUT" if deadline <= NOW else "WAITING", None


def notification_dispatch(tables):
    for e in tables.events(PROCESSED, FAILED):
        yield *e.position, e.order_id, e.customer_id, _MESSAGES[e.topic] + e.order_id


def notification_backfill(tables):
    for (topic, order_id), events in group_rows(
        tables.events(*_MESSAGES), "topic", "order_id"
    ).items():
        first_event_fields = events[0].customer_id, events[0].occurred_at
        yield topic, order_id, *first_event_fields, len(events), _MESSAGES[
            topic
        ] + order_id


def _notified_at(commits, outcome):
    partition_commits = commits.get(
        ("notification-service", outcome.topic, outcome.partition_id), []
    )
    commit_times = [
        c.committed_at
        for c in partition_commits
        if c.committed_offset > outcome.record_offset
    ]
    return min(commit_times, default=None)


def order_stage_bottlenecks(tables):
    published_at = {
        event.order_id: event.record_ts for event in reversed(tables.events(PLACED))
    }
    outcomes = {
        event.order_id: event for event in reversed(tables.events(PROCESSED, FAILED))
    }
    commits = group_rows(
        tables.rows("consumer_commits"), "group_id", "topic", "partition_id"
    )

    def get_stage_timestamps(order):
        payment = tables.payments.get(order.id)
        outcome = outcomes.get(order.id)
        end_times = (
            (outcome.record_ts, _notified_at(commits, outcome))
            if outcome
            else (None, None)
        )
        return (
            order.created_at,
            published_at.get(order.id),
            payment and payment.created_at,
            *end_times,
        )

    for hour, orders in group_rows(
        tables.orders, lambda order: truncate_to_hour(order.created_at)
    ).items():
        traces = list(map(get_stage_timestamps, orders))
        for index, stage in enumerate(["relay", "queue", "payment", "notification"]):
            spans = [trace[index : index + 2] for trace in traces if trace[index]]
            durations = sorted(
                micros_between(start, end) / 1000 for start, end in spans if end
            )
            percentiles = [
                percentile(durations, q) if durations else None for q in (0.5, 0.95, 1)
            ]
            yield hour, stage, len(durations), len(spans) - len(durations), *percentiles
