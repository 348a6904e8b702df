from tests.support.rows import NOW, PLACED


def outbox_backfill(tables):
    outbox_ids = {
        r.aggregateid for r in tables.rows("outbox_events") if r.aggregatetype == PLACED
    }
    ids_with_event = outbox_ids | {event.order_id for event in tables.events(PLACED)}
    for o in tables.orders:
        if o.lines is not None and o.id not in ids_with_event:
            payload = (
                PLACED,
                o.created_at,
                1,
                o.id,
                o.customer_id,
                tuple(o.lines),
                o.total_price,
            )
            yield o.id, PLACED, "OrderPlaced", NOW, len(o.lines), o.total_price, payload
