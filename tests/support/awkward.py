"""Generate a small shop dataset with randomly injected edge cases.

Timestamps come from a coarse grid, so that ties and exact boundaries are common. Keys are skewed:
one order has a third of the records, one customer a third of the orders and one product a third
of the line items. All data, including the malformed payloads, is synthetic.
"""

import random
from collections import defaultdict
from datetime import timedelta, timezone
from decimal import Decimal

from tests.support import rows
from tests.support.rows import (
    FAILED,
    NOW,
    PLACED,
    PROCESSED,
    RESERVED,
    RETRY,
    RawJson,
    uid,
)

ORDER_COUNT = 240
AGES_IN_MINUTES = [0, 1, 5, 15, 60, 1440, 2 * 1440, 5 * 1440, 7 * 1440, 30 * 1440]
STEPS_IN_SECONDS = [0, 0, 0, 1e-6, -1e-6, 1, -2, -3, -4, 20, 59, 60, -60, 600, 900]
STATUSES = (
    ["SUCCESS"] * 5
    + ["FAILED"] * 3
    + ["RETRYING"] * 3
    + ["PENDING", "success", "FAILED "]
)
RETRY_SERIES = [
    [],
    [],
    [1],
    [1, 2],
    [1, 2, 3],
    [2],
    [0],
    [1, 2, 3, 4],
    [-1],
    [2**31 - 1, -(2**31)],
]
PRICES = ["10.00"] * 8 + [
    "5",
    "20.0",
    "4.99999",
    "20.000001",
    "0.01",
    "0.00005",
    "1E+2",
]
INVALID_VALUES = [
    None,
    True,
    "",
    "text",
    1.5,
    2**31,
    [],
    {},
    "1,000",
    " 1",
    RawJson("1e15"),
    RawJson("01"),
]
EDGE_CASE_TOPICS = [
    "Order-Placed",
    "order-placed ",
    "a/b=c%41",
    "",
    "übrig",
    "007",
    "_hidden",
    "..",
]


class _ShopDataGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.tables = defaultdict(list)

    def chance(self, probability):
        return self.random() < probability

    def near(self, timestamp):
        return timestamp + timedelta(seconds=self.choice(STEPS_IN_SECONDS))

    def time(self):
        return self.near(NOW - timedelta(minutes=self.choice(AGES_IN_MINUTES)))

    def skewed(self, prefix, cardinality):
        return f"{prefix} {0 if self.chance(1 / 3) else self.randrange(cardinality)}"

    def lines(self):
        product_group = self.randrange(8)
        return [
            rows.make_line_item(
                (
                    "product"
                    if self.chance(1 / 3)
                    else f"product {3 * product_group + self.randrange(5)}"
                ),
                self.choice([1] * 24 + [2, 2, 3, 3, 0, 0, -1, 2**31 - 1, -(2**31)]),
                (
                    self.choice(PRICES)
                    if self.chance(0.95)
                    else self.choice(["0", "-3.5"])
                ),
            )
            for _ in range(self.choice([0, 1, 1, 1, 1, 2, 2, 3, 4, 6, 12]))
        ]

    def disguised(self, value):
        """Return an equivalent payload with upper-case IDs, quoted amounts and unknown fields."""
        if isinstance(value, list):
            return [self.disguised(element) for element in value]
        if isinstance(value, dict):
            unknown_names = self.sample(
                ["note", "Items", "größe", "a.b", "attempts"], self.randrange(2)
            )
            extra_fields = {
                name: self.choice([None, "ü", {"totalPrice": 1}])
                for name in unknown_names
            }
            return extra_fields | {
                name: self.disguised(field_value) for name, field_value in value.items()
            }
        if isinstance(value, Decimal) and self.chance(0.5):
            return str(value)
        return value.upper() if isinstance(value, str) and self.chance(0.3) else value

    def damaged(self, value):
        """Return a copy with one field, at any depth, removed or replaced by an invalid value."""
        if not value or not isinstance(value, list | dict) or self.chance(0.1):
            return self.choice(INVALID_VALUES)
        value = value.copy()
        key = self.choice(list(value) if isinstance(value, dict) else range(len(value)))
        if self.chance(0.25):
            del value[key]
        else:
            value[key] = self.damaged(value[key])
        return value

    def text(self, value):
        value = self.disguised(value) if self.chance(0.2) else value
        value = self.damaged(value) if self.chance(0.08) else value
        padded_json = rows.to_json(
            value, " ,\n\t", " : ", lambda names: sorted(names, reverse=True)
        )
        text = self.choice(
            [rows.to_json(value), rows.to_jsonb(value), f" {padded_json}\n"]
        )
        malformed_texts = [
            "",
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
        ]
        return self.choice(malformed_texts) if self.chance(0.05) else text

    def add(self, table, row, repeats=0.0):
        self.tables[table] += [row] * (2 if self.chance(repeats) else 1)

    def publish(self, topic, order, at, **payload):
        local_time = at.astimezone(
            timezone(timedelta(minutes=self.choice([0] * 9 + [330, -480])))
        )
        envelope = rows.make_envelope(
            topic, order, local_time, self.chance(0.2) * self.random(), **payload
        )
        envelope["schemaVersion"] = self.choice([1] * 6 + [2, 0, None])
        if self.chance(0.1):
            del envelope["schemaVersion"]
        value = self.text(envelope)
        if self.chance(0.3):
            outbox_topic = self.choice(EDGE_CASE_TOPICS) if self.chance(0.15) else topic
            self.add(
                "outbox_events",
                rows.make_outbox_row(self.random(), outbox_topic, order, at, value),
            )
        key = uid(order)
        for copy_index in range(self.choice([0] + [1] * 10 + [2, 2, 3])):
            row = rows.record(
                self.choice(
                    [topic] * 24
                    + [f"{topic}.DLT"] * 3
                    + [self.choice(EDGE_CASE_TOPICS)]
                ),
                None,
                None if self.chance(0.03) else value,
                self.choice(
                    [key] * 16 + [None, "", key.upper(), f" {key}", uid("order 0")]
                ),
                self.time() if copy_index else at,
                self.choice([0, 0, 1, 2]),
            )
            if row["topic"].endswith(".DLT"):
                error = self.choice(
                    ["Timed out", f"No payment for {key.upper()}", "", None]
                )
                row["headers"].append({"header_key": "error", "header_value": error})
            invalid_headers = [
                {"header_key": "eventType", "header_value": self.choice([None, topic])}
            ]
            row["headers"] = self.choice(
                [row["headers"]] * 9 + [None, [], invalid_headers, [None]]
            )
            self.add("topic_records", row)

    def order(self, order_name):
        placed_at = self.time()
        customer = self.skewed("customer", 25)
        line_items = self.lines()
        order_row = rows.make_order_row(order_name, line_items, placed_at, customer)
        amount = self.choice(
            [order_row["total_price"]] * 6 + [Decimal(0), Decimal("7.5")]
        )
        if self.chance(0.9):
            self.add("stored_orders", order_row | {"items_json": self.text(line_items)})
        if self.chance(0.15):
            duplicate_order = rows.make_order_row(
                f"{order_name} again", line_items[::-1], self.near(placed_at), customer
            )
            self.add("stored_orders", duplicate_order)
            self.add(
                "payments",
                rows.payment(f"{order_name} again", self.choice(STATUSES), amount=0),
            )
        if self.chance(0.65):
            attempts = self.choice([0, 1, 1, 1, 2, 2, 3, 5, -1, 2**31 - 1])
            payment_row = rows.payment(
                order_name,
                self.choice(STATUSES),
                attempts,
                amount,
                self.near(placed_at),
            )
            self.add(
                "payments",
                payment_row | ({"transaction_id": None} if self.chance(0.1) else {}),
            )
        if self.chance(0.25):
            self.add(
                "idempotency_keys",
                rows.cache_key(order_name, self.choice([None, self.near(NOW)])),
            )
        for _ in range(self.choice([0, 0, 0, 1, 2, 3])):
            self.save(order_name)
        self.draw(order_name)
        self.history(order_name, placed_at, customer, line_items)

    def history(self, order_name, at, customer, line_items):
        customer_fields = {"customerId": uid(customer)}
        order_fields = {
            "items": line_items,
            "totalPrice": self.choice([rows.total(line_items)] * 9 + [Decimal(1)]),
        }
        self.publish(PLACED, order_name, at, **customer_fields, **order_fields)
        for attempts in self.choice(RETRY_SERIES):
            self.publish(
                RETRY,
                order_name,
                self.near(at),
                **customer_fields,
                **order_fields,
                attempts=attempts,
            )
        for charge_index in range(self.choice([0, 0, 1, 1, 1, 2])):
            payment_fields = {
                "transactionId": uid(f"{order_name} {charge_index}"),
                "totalPrice": order_fields["totalPrice"],
            }
            self.publish(
                PROCESSED,
                order_name,
                self.near(at),
                **customer_fields,
                **payment_fields,
            )
        if self.chance(0.25):
            reason = self.choice(["Card declined", 'Said "no"\n', " größer 😀 ", ""])
            self.publish(
                FAILED, order_name, self.near(at), **customer_fields, reason=reason
            )
        if self.chance(0.1):
            self.publish(
                RESERVED, order_name, self.near(at), **customer_fields, items=line_items
            )

    def save(self, order_name):
        row = rows.payment(
            order_name, self.choice(STATUSES), self.randrange(4), self.randrange(50)
        )
        row["id"] = uid(f"second {order_name}") if self.chance(0.25) else row["id"]
        self.add("payment_saves", {"save_seq": self.getrandbits(40)} | row, repeats=0.2)

    def draw(self, order_name):
        values = self.choices([0.0, 0.1, 0.3, 0.31, 0.9, None, float("nan")], k=4)
        for row in self.sample(
            rows.make_draw_rows(order_name, *values), self.choice([0, 3, 4, 4])
        ):
            self.add("payment_draws", row, repeats=0.2)

    def request(self, request_name):
        boundary_items = [
            rows.make_line_item(
                price=self.choice(["999999999999999.99994", "999999999999999.99995"])
            )
        ]
        line_items = self.choice(
            [self.lines()] * 12
            + [boundary_items, [rows.make_line_item("tea", 2**31 - 1, "1e14")]]
        )
        body = self.text(
            {"customerId": uid(self.skewed("customer", 25)), "items": line_items}
        )
        row = rows.request(request_name, line_items, self.time()) | {
            "body": None if self.chance(0.03) else body
        }
        self.add("order_requests", row, repeats=0.2)
        self.draw(request_name)

    def number_records(self):
        def sample_arrival_time(row):
            return row["record_ts"] + timedelta(
                seconds=self.choice([0] * 9 + [30, 4000, 90_000])
            )

        offsets = defaultdict(lambda: self.choice([0, -20, 65_500, 5_000_000_000]))
        for row in sorted(self.tables["topic_records"], key=sample_arrival_time):
            topic_partition = row["topic"], row["partition_id"]
            row["record_offset"] = offsets[topic_partition]
            offsets[topic_partition] += self.choice([1] * 12 + [2, 9, 70_000])

    def commit(self):
        consumed_record = self.choice(self.tables["topic_records"])
        consumer_groups = [
            "payment-service",
            "notification-service",
            "analytics-service",
            "Other",
        ]
        row = {
            "group_id": self.choice(consumer_groups),
            "topic": consumed_record["topic"],
            "partition_id": (
                consumed_record["partition_id"]
                if consumed_record["partition_id"] < 2
                else 7
            ),
            "committed_offset": consumed_record["record_offset"]
            + self.choice([0, 1, 1, 10**7]),
            "committed_at": self.near(consumed_record["record_ts"]),
        }
        self.add("consumer_commits", row, repeats=0.2)

    def load_test(self, run_id, started_at, durations):
        bodies = [
            '{"orderId":null}',
            '{"a":{"orderId":1}}',
            '[{"orderId":1}]',
            '{"orderId":1} x',
        ]
        for virtual_user in range(self.choice([30, 90])):
            status = self.choice([201] * 30 + [200, 399, 400, 503, 199, 0])
            sampled_at = started_at + timedelta(
                seconds=virtual_user and self.randrange(90)
            )
            row = rows.sample(
                virtual_user, self.choice(durations), status, run_id, sampled_at
            )
            row["active_vus"] = self.choice([None, -1, 0, 49, 50, 120, 500])
            row["response_body"] = self.choice(
                [row["response_body"]] * 6 + [None, "", *bodies]
            )
            self.add("http_samples", row, repeats=0.2)
        count_bodies = [
            "{}",
            '{"SUCCESS": 5, "FAILED": 2, "x": 40}',
            '{"SUCCESS": "x", "SUCCESS": -4}',
        ]
        invalid_bodies = [
            None,
            "",
            "<html>",
            '{"x": 1.0}',
            '{"x": "1"}',
            '{"x": null}',
            "[1]",
            "1e3",
            "1.",
        ]
        bodies_by_endpoint = {
            "top-products": [*count_bodies, '{"a": 5000000000}'],
            "payment-outcomes": count_bodies,
            "confirmed-revenue": ["0", "-12.50", "007", "99.999"],
        }
        for iteration in range(14):
            for endpoint, bodies in bodies_by_endpoint.items():
                row = rows.sample(
                    900, self.choice(durations), self.choice([200] * 9 + [500]), run_id
                )
                row |= {
                    "scenario": "analytics_poller",
                    "iteration": iteration,
                    "endpoint": endpoint,
                }
                row["response_body"] = self.choice(
                    bodies if self.chance(0.75) else invalid_bodies
                )
                self.add("http_samples", row, repeats=0.2)


def make_edge_case_tables(seed=0):
    """Return a mapping from each input table name to its rows, in random order."""
    generator = _ShopDataGenerator(seed)
    for i in range(ORDER_COUNT):
        generator.order(f"order {i}")
        generator.request(f"request {i}")
    for _ in range(ORDER_COUNT // 2):
        generator.history("order 0", generator.time(), "customer 0", generator.lines())
        generator.save("order 0")
    generator.number_records()
    for _ in range(ORDER_COUNT):
        generator.commit()

    invalid_durations = [None, float("nan"), float("inf")]
    valid_durations = [round(generator.expovariate(0.01), 1) for _ in range(40)] + [
        0.0,
        1999.0,
        2000.0,
        6e4,
    ]
    for run_id, days_ago in [(4, 9), (2, 8), (3, 8), (1, 6)]:
        generator.load_test(
            run_id, rows.ago(days=days_ago), valid_durations + invalid_durations
        )
    generator.load_test(5, rows.ago(days=7), invalid_durations)
    generator.load_test(6, rows.ago(days=7), [0.0, -0.0, -1.0])

    day_ms = 86_400_000
    retention_by_topic = {
        PLACED: 7 * day_ms,
        RETRY: day_ms,
        PROCESSED: 2**63 - 1,
        FAILED: -1,
        f"{RETRY}.DLT": 0,
    }
    for topic, retention_ms in retention_by_topic.items():
        generator.add("topic_settings", {"topic": topic, "retention_ms": retention_ms})
    order_id = uid("order 1")
    for key in [
        rows.KEY_PREFIX,
        rows.KEY_PREFIX + order_id.upper(),
        f"lock:{order_id}",
    ]:
        generator.add(
            "idempotency_keys",
            {"cache_key": key, "cache_value": "held", "expires_at": None},
        )
    for table in generator.tables.values():
        generator.shuffle(table)
    return dict(generator.tables)
