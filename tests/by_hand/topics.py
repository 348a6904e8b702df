import re
from collections import Counter

from tests.support.arithmetic import murmur2
from tests.support.rows import FAILED, PLACED, PROCESSED, RETRY, ago
from tests.support.tables import group_rows, log_order_key
from tests.support.wire import fits_amount_column


def topic_repartition(tables):
    max_ts = {}
    assignments = []
    next_offsets = Counter()
    for r in sorted(
        tables.rows("topic_records"), key=lambda record: record.record_offset
    ):
        source_partition = r.topic, r.partition_id
        max_ts[source_partition] = max(
            max_ts.get(source_partition, r.record_ts), r.record_ts
        )
        partition_hash = (
            r.partition_id if r.record_key is None else murmur2(r.record_key) % 2**31
        )
        assignments.append(
            (
                max_ts[source_partition],
                r.partition_id,
                r.record_offset,
                r.topic,
                partition_hash % 12,
            )
        )
    for _, partition, offset, topic, target_partition in sorted(assignments):
        yield topic, partition, offset, target_partition, next_offsets[
            topic, target_partition
        ]
        next_offsets[topic, target_partition] += 1


def _decide_consumer_action(tables, statuses, record):
    status = statuses.get(record.order_id)
    is_retry = record.topic.startswith(RETRY)
    if tables.has_live_key(record.order_id) or status in ("SUCCESS", "FAILED"):
        return "skip", status
    if is_retry and status is None:
        return "no_payment", None
    if not is_retry and (
        status is not None or not fits_amount_column(record.total_price)
    ):
        return "refused", status
    if (record.attempts or 0) >= 3:
        return "fail", "FAILED"
    if tables.wins(record.order_id, (record.attempts or 0) + 1):
        return "succeed", "SUCCESS"
    return "retry", status or "RETRYING"


def dead_letter_recovery(tables):
    def get_recent_dead_letters(topic):
        return [
            r for r in tables.records(f"{topic}.DLT") if r.record_ts >= ago(days=30)
        ]

    orphaned_retries = [
        retry for retry in tables.events(RETRY) if tables.is_new(retry.order_id)
    ]
    retries = sorted(
        get_recent_dead_letters(RETRY) + orphaned_retries, key=log_order_key
    )
    statuses = {
        order_id: payment.status for order_id, payment in tables.payments.items()
    }
    for record in get_recent_dead_letters(PLACED) + tables.records(PLACED) + retries:
        outcome = None, "unreadable", None
        if record.readable:
            action, statuses[record.order_id] = _decide_consumer_action(
                tables, statuses, record
            )
            outcome = record.order_id, action, statuses[record.order_id]
        if record.topic != PLACED:
            yield *record.position, *outcome


def dead_letters(tables):
    for r in tables.records(PLACED, RETRY, PROCESSED, FAILED):
        if r.record_value is None:
            cause = "null_value"
            error = "The record has no value"
        elif not r.readable:
            cause = "unreadable"
            error = f"The value is not a valid {r.topic} envelope"
        elif r.topic == RETRY and tables.is_new(r.order_id):
            cause = "no_payment"
            error = f"No payment found for orderId: {r.order_id}"
        else:
            continue
        yield *r.position, f"{r.topic}.DLT", cause, r.record_key, r.record_value, error


def _mask_error_ids(record):
    error = {h["header_key"]: h["header_value"] for h in record.headers or [] if h}.get(
        "error"
    )
    return error and re.sub(
        r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "<id>", error
    )


def dead_letter_causes(tables):
    dlt_records = tables.records(
        *(f"{topic}.DLT" for topic in (PLACED, RETRY, PROCESSED, FAILED))
    )
    records_by_cause = group_rows(
        dlt_records, lambda r: (r.topic, r.record_ts.date(), _mask_error_ids(r))
    )
    for cause, records in records_by_cause.items():
        yield *cause, len(records), sum(record.readable for record in records)


def dead_letter_replay(tables):
    for topic in (PLACED, RETRY, PROCESSED, FAILED):
        candidates = [
            event
            for event in tables.events(f"{topic}.DLT")
            if event.record_ts >= ago(days=30)
            and not (topic in (PLACED, RETRY) and tables.is_settled(event.order_id))
        ]
        for event_id, deliveries in group_rows(candidates, "event_id").items():
            first = deliveries[0]
            record_fields = (
                first.order_id,
                first.record_key,
                first.record_value,
                first.record_ts,
            )
            yield topic, event_id, *record_fields, len(deliveries)
