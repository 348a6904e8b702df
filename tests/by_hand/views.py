from collections import Counter

from tests.support.arithmetic import truncate_to_minute
from tests.support.rows import FAILED, PLACED, PROCESSED
from tests.support.tables import group_rows


def _sum_revenue(events):
    return sum(event.total_price for event in events)


def _count_lines(events):
    return sum(len(event.lines) for event in events)


def _count_lines_per_product(tables):
    return Counter(
        line.product_id for event in tables.events(PLACED) for line in event.lines
    )


def _count_per_minute(tables):
    counts, open_windows = Counter(), {}
    for r in sorted(tables.records(PLACED), key=lambda record: record.position):
        minute = truncate_to_minute(r.record_ts)
        has_key_and_value = r.record_key is not None and r.record_value is not None
        if has_key_and_value and minute >= open_windows.get(r.partition_id, minute):
            open_windows[r.partition_id] = minute
            counts[r.record_key, minute] += 1
    return counts


def analytics_views(tables):
    for (key, minute), count in _count_per_minute(tables).items():
        yield "orders-per-minute", key, minute, count
    for product, count in _count_lines_per_product(tables).items():
        yield "top-products", product, None, count
    for outcome, topic in {"SUCCESS": PROCESSED, "FAILED": FAILED}.items():
        if tables.records(topic):
            yield "payment-outcomes", outcome, None, len(tables.records(topic))
    yield "confirmed-revenue", "total", None, _sum_revenue(tables.events(PROCESSED))


def top_products(tables):
    product_orders = {
        (line.product_id, e.order_id) for e in tables.events(PLACED) for line in e.lines
    }
    line_counts = _count_lines_per_product(tables)
    order_counts = Counter(product for product, _ in product_orders)
    for rank, product in enumerate(
        sorted(line_counts, key=lambda p: (-line_counts[p], p)), 1
    ):
        yield product, line_counts[product], order_counts[product], rank


def confirmed_revenue(tables):
    events = tables.events(PROCESSED)
    yield "total", _sum_revenue(events), len(events), len(
        tables.records(PROCESSED)
    ) - len(events)


def order_backlog_timeline(tables):
    orders = lines = outcomes = revenue = 0
    records_by_minute = group_rows(
        tables.records(PLACED, PROCESSED, FAILED),
        lambda r: truncate_to_minute(r.record_ts),
    )
    for minute, records in records_by_minute.items():
        by_topic = group_rows(
            [record for record in records if record.readable], "topic"
        )
        orders += len(by_topic[PLACED])
        lines += _count_lines(by_topic[PLACED])
        outcomes += sum(record.topic != PLACED for record in records)
        revenue += _sum_revenue(by_topic[PROCESSED])
        yield minute, orders, lines, outcomes, revenue, lines - outcomes, orders - outcomes


def view_redelivery_inflation(tables):
    metrics = {
        "orders": (PLACED, len),
        "lines": (PLACED, _count_lines),
        "successes": (PROCESSED, len),
        "revenue": (PROCESSED, _sum_revenue),
        "failures": (FAILED, len),
    }
    for name, (topic, aggregate) in metrics.items():
        events = tables.events(topic)
        deduped_by_event = [
            group[0] for group in group_rows(events, "event_id").values()
        ]
        deduped_by_order = [
            group[0] for group in group_rows(events, "order_id").values()
        ]
        yield name, aggregate(events), aggregate(deduped_by_event), aggregate(
            deduped_by_order
        )
