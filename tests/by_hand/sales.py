from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from tests.support.arithmetic import truncate_to_hour
from tests.support.rows import PLACED, PROCESSED
from tests.support.tables import group_rows


def revenue_once_stream(tables):
    deduplicated = [
        events[0]
        for events in group_rows(tables.events(PROCESSED), "order_id").values()
    ]
    for hour, events in group_rows(
        deduplicated, lambda event: truncate_to_hour(event.record_ts)
    ).items():
        yield hour, len(events), sum(event.total_price for event in events)


def product_revenue(tables):
    lines = [(order.id, line) for order in tables.orders for line in order.lines or []]
    for product, entries in group_rows(
        lines, lambda entry: entry[1].product_id
    ).items():
        amounts = Counter()
        for order_id, line in entries:
            amounts[
                tables.status(order_id) if tables.is_settled(order_id) else "open"
            ] += line.amount
        counts = len({order_id for order_id, _ in entries}), sum(
            line.quantity for _, line in entries
        )
        yield product, *counts, amounts["SUCCESS"], amounts["FAILED"], amounts["open"]


def trending_products_stream(tables):
    for hour, events in group_rows(
        tables.events(PLACED), lambda e: truncate_to_hour(e.record_ts)
    ).items():
        product_orders = {
            (line.product_id, event.order_id)
            for event in events
            for line in event.lines
        }
        order_counts = Counter(product for product, _ in product_orders)
        for rank, product in enumerate(
            sorted(order_counts, key=lambda p: (-order_counts[p], p))[:5], 1
        ):
            yield hour, rank, product, order_counts[product]


def _build_baskets(tables):
    return [
        sorted({line.product_id for line in o.lines}) for o in tables.orders if o.lines
    ]


def product_pairs(tables):
    baskets = _build_baskets(tables)
    item_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    for (a, b), count in pair_counts.items():
        if count >= 3:
            yield a, b, count, item_counts[a], item_counts[b], count * len(
                baskets
            ) / item_counts[a] / item_counts[b]


def frequent_bundles(tables):
    baskets = _build_baskets(tables)

    def mine_itemsets(itemset, suffixes):
        if len(itemset) > 1:
            yield ",".join(itemset), len(itemset), len(suffixes), len(suffixes) / len(
                baskets
            )
        suffixes_by_product = defaultdict(list)
        for suffix in suffixes if len(itemset) < 4 else []:
            for index, product in enumerate(suffix):
                suffixes_by_product[product].append(suffix[index + 1 :])
        for product, product_suffixes in suffixes_by_product.items():
            if len(product_suffixes) >= 3 and len(product_suffixes) * 1000 >= len(
                baskets
            ):
                yield from mine_itemsets([*itemset, product], product_suffixes)

    return mine_itemsets([], baskets)


def product_families(tables):
    neighbors = {
        product: set() for basket in _build_baskets(tables) for product in basket
    }
    for a, b, pair_count, count_a, count_b, _ in product_pairs(tables):
        if pair_count * 10 >= count_a + count_b - pair_count:
            neighbors[a].add(b)
            neighbors[b].add(a)
    for product in neighbors:
        component = frontier = {product}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - component
        ):
            component = component | frontier
        yield product, min(component), len(component), len(neighbors[product])


def customer_bursts_stream(tables):
    for customer_id, events in group_rows(tables.events(PLACED), "customer_id").items():
        sessions = [[events[0]]]
        for event in events[1:]:
            if event.record_ts - sessions[-1][-1].record_ts >= timedelta(minutes=10):
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            order_count = len({event.order_id for event in session})
            if order_count >= 3:
                yield customer_id, session[0].record_ts, session[
                    -1
                ].record_ts, order_count, len(session)
