"""Run all services as one pipeline, each with its own store and consuming its upstream's output.

    requests -> orders -> topics -> notifications, views
                            ^  |
                            |  v
                          payments

Intake consumes a stream of requests. The other services read upstream commits incrementally and
save their read position in their own commits, so each can stop and resume independently.
"""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, zeroifnull

from orderloom.algorithms.running import preceding_agg, add_running_aggregates
from orderloom.functions.messages import decode_records, decode_valid_events
from orderloom.functions.time import EPOCH, MICROSECOND, timestamp_literal
from orderloom.jobs.charging import attempt_each, sweep_keys
from orderloom.jobs.dead_letters import set_aside_once
from orderloom.jobs.notifications import (
    MESSAGES,
    notification_changes,
    notification_input,
)
from orderloom.jobs.relay import follow, relay
from orderloom.jobs.views import view_changes, view_input
from orderloom.model import LIFECYCLE_TOPICS, ORDER_PLACED, PAYMENT_RETRY, RetryPolicy
from orderloom.operators.payment_consumers import build_dead_letter
from orderloom.operators.payments import retry_due_at
from orderloom.session import checkpoint, generate_output_path, create_empty_df
from orderloom.sources.catalog import RECORDS
from orderloom.sources.store import COMMIT, Change, Store, Table, replace
from orderloom.sources.tables import POSITION
from orderloom.streaming.runner import StreamOptions
from orderloom.streaming.services import accept_orders

SERVICES = ("orders", "topics", "payments", "notifications", "views")

HELD_RETRIES = Table("held_retries", f"{RECORDS.schema}, due_at timestamp")


class ServiceChain:
    """Runs the `SERVICES` with their stores under one directory. Delays use wall-clock time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        read_draws: Callable[[], DataFrame],
        policy: RetryPolicy,
    ) -> None:
        root = root or generate_output_path(spark)
        stores = (Store(spark, f"{root}/{service}") for service in SERVICES)
        self.orders, self.topics, self.payments, self.notifications, self.views = stores
        self._spark = spark
        self._read_draws = read_draws
        self._policy = policy

    def run(self, requests: DataFrame, options: StreamOptions) -> None:
        """Process requests until the stream ends, then continue until every order is settled."""
        accept_orders(requests, self.orders, options, on_poll=self._advance)
        while self._advance() or self._wait_for_retries():
            pass

    def published(self) -> DataFrame:
        """Return each published event with its per-order `step_no` and notification message."""
        detail_cols = ["customer_id", "total_price"]
        events = decode_valid_events(
            self.topics.read(RECORDS, with_commit=True), *LIFECYCLE_TOPICS
        )
        events = checkpoint(events.select(*POSITION, "order_id", *detail_cols, COMMIT))
        step_no = zeroifnull("step_no").cast("int").alias("step_no")
        return (
            add_running_aggregates(
                events, ["order_id"], [COMMIT], step_no=preceding_agg(F.sum, lit(1))
            )
            .join(
                self.notifications.read(MESSAGES).select(*POSITION, "message"),
                POSITION,
                "left",
            )
            .select("order_id", step_no, "topic", *detail_cols, "message")
        )

    def _advance(self) -> bool:
        """Relay both outboxes and run the consumers; return whether any of them made progress."""
        # Intake may be committing in another thread, so reopen its store.
        outboxes = {
            "orders": Store(self._spark, self.orders.root),
            "payments": self.payments,
        }
        relayed = relay(self.topics, outboxes)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(consumer))
                for consumer in (self._charge, self._notify, self._count)
            ]
        return any([future.result() for future in futures]) or relayed

    def _consume(
        self, store: Store, process_batch: Callable[[DataFrame], list[Change]]
    ) -> bool:
        return follow(store, {"topics": self.topics}, RECORDS, process_batch)

    def _notify(self) -> bool:
        def process_batch(records: DataFrame) -> list[Change]:
            return notification_changes(self.notifications, notification_input(records))

        return self._consume(self.notifications, process_batch)

    def _count(self) -> bool:
        return self._consume(
            self.views, lambda batch: view_changes(self.views, view_input(batch))
        )

    def _charge(self) -> bool:
        if self._consume(self.payments, self._attempts):
            return True
        due_at = self._next_due()
        if due_at is None or due_at > datetime.now(UTC):
            return False
        self.payments.commit(
            *self._attempts(create_empty_df(self._spark, RECORDS.schema))
        )
        return True

    def _attempts(self, records: DataFrame) -> list[Change]:
        """Attempt payment for new orders and due retries, and queue the retries not yet due."""
        store, now = self.payments, datetime.now(UTC)
        retries = decode_records(records, PAYMENT_RETRY)
        scheduled = retries.select(
            *records.columns, retry_due_at(self._policy).alias("due_at")
        )
        queue = checkpoint(scheduled.union(store.read(HELD_RETRIES)))
        is_due = col("due_at") <= timestamp_literal(now)
        is_order = col("topic") == ORDER_PLACED
        queue_change = replace(HELD_RETRIES, queue.filter(~is_due))
        ready = records.filter(is_order).union(queue.filter(is_due).drop("due_at"))
        if ready.isEmpty():
            return [queue_change]
        sweep_keys(store, now)
        sequenced = ready.withColumn("turn", struct("record_ts", *POSITION))
        results, changes = attempt_each(
            store, sequenced, self._read_draws(), self._policy, now
        )
        dead_letters = results.select(build_dead_letter()).dropna().select("letter.*")
        return [*changes, queue_change, set_aside_once(store, dead_letters)]

    def _next_due(self) -> datetime | None:
        due_us = (
            self.payments.read(HELD_RETRIES)
            .agg(unix_micros(F.min("due_at")))
            .first()[0]
        )
        return None if due_us is None else EPOCH + due_us * MICROSECOND

    def _wait_for_retries(self) -> bool:
        """Sleep until the next queued retry is due; return False if the queue is empty."""
        due_at = self._next_due()
        if due_at is not None:
            time.sleep(max((due_at - datetime.now(UTC)).total_seconds(), 0))
        return due_at is not None
