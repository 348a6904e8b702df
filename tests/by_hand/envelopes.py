from tests.support.rows import EVENT_TOPICS, PLACED, RETRY, type_name
from tests.support.tables import group_rows
from tests.support.wire import PAYLOAD_FIELDS, read_object

_ENVELOPE_FIELDS = {"eventId", "eventType", "occurredAt", "payload", "schemaVersion"}


def _get_schema_version(event):
    return 1 if event.schema_version is None else event.schema_version


def envelope_decode(tables):
    for r in tables.records(*EVENT_TOPICS):
        if r.readable:
            envelope = r.event_id, r.event_type, r.occurred_at, _get_schema_version(r)
            ids = r.order_id, r.customer_id, r.transaction_id
            details = (
                r.total_price,
                r.attempts,
                r.reason,
                None if r.lines is None else len(r.lines),
            )
            yield *r.position, "ok", *envelope, *ids, *details
        else:
            yield *r.position, "null" if r.record_value is None else "unreadable", *[
                None
            ] * 11


def order_lines(tables):
    for e in tables.events(PLACED):
        for line_index, line in enumerate(e.lines):
            position = e.partition_id, e.record_offset, line_index
            yield *position, e.record_ts, e.order_id, e.customer_id, *line, line.amount


def _unknown_fields(event):
    envelope = read_object(event.record_value)
    unknown_in_payload = envelope["payload"].keys() - PAYLOAD_FIELDS[event.topic]
    return envelope.keys() - _ENVELOPE_FIELDS | {
        f"payload.{name}" for name in unknown_in_payload
    }


def schema_version_census(tables):
    events = tables.events(*EVENT_TOPICS)
    for key, group in group_rows(
        events, lambda e: (e.topic, e.record_ts.date(), _get_schema_version(e))
    ).items():
        unknown = [_unknown_fields(event) for event in group]
        defaulted = sum(event.schema_version is None for event in group)
        yield *key, len(group), defaulted, sum(map(bool, unknown)), sorted(
            set().union(*unknown)
        )


def record_consistency_audit(tables):
    for e in tables.events(*EVENT_TOPICS):
        expected_header = {
            "header_key": "eventType",
            "header_value": type_name(e.topic),
        }
        has_line_items = e.topic in (PLACED, RETRY)
        findings = {
            "key": e.record_key != e.order_id,
            "event_type": e.event_type != e.topic,
            "header": expected_header not in (e.headers or []),
            "total": has_line_items
            and e.total_price != sum(line.amount for line in e.lines),
        }
        yield from (
            (*e.position, name, e.order_id) for name, found in findings.items() if found
        )
