"""Replay dead letters through the payment consumers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from orderloom.functions.time import timestamp_literal
from orderloom.jobs.charging import attempt_each
from orderloom.jobs.dead_letters import DEAD_LETTERS
from orderloom.model import (
    DEAD_LETTER_SUFFIX,
    ORDER_PLACED,
    PAYMENT_INPUT_TOPICS,
    PAYMENT_RETRY,
    RetryPolicy,
)
from orderloom.operators.dead_letters import (
    REPLAY_WINDOW,
    as_records,
    consumed,
    source_topic,
    undeliverable,
)
from orderloom.operators.payment_consumers import build_dead_letter
from orderloom.session import checkpoint
from orderloom.sources.catalog import IDEMPOTENCY_KEYS, PAYMENTS
from orderloom.sources.store import Store, Table, add
from orderloom.sources.tables import POSITION, SCHEMAS

NEW_DEAD_LETTERS = Table("fresh_letters", SCHEMAS["topic_records"])
REDELIVERED = Table("redelivered_records", SCHEMAS["topic_records"])
# The latest outcome for each record, keyed by its input position. `letter` holds the payload and
# failure reason of a record that could not be processed.
OUTCOMES = Table(
    "delivery_outcomes",
    "topic string, partition_id bigint, record_offset bigint, order_id string, action string,"
    f" status string, letter struct<{DEAD_LETTERS.schema}>",
    key=tuple(POSITION),
)


def recover_dead_letters(
    store: Store,
    records: DataFrame,
    draws: DataFrame,
    policy: RetryPolicy,
    now: datetime,
) -> None:
    """Process order dead letters, then all order records, then retry dead letters.

    Each phase runs in log order, and each record is processed once. Only a retry that found no
    payment is reprocessed by a later run.
    """
    _dead_letter_orphans(store, records, now)
    topic = col("topic")
    is_recent = col("record_ts") >= timestamp_literal(now - REPLAY_WINDOW)
    is_replayable = (
        topic.isin([name + DEAD_LETTER_SUFFIX for name in PAYMENT_INPUT_TOPICS])
        & is_recent
    )
    new_dead_letters = store.read(NEW_DEAD_LETTERS).withColumn("topic", source_topic())
    candidates = records.filter(is_replayable | (topic == ORDER_PLACED)).unionByName(
        new_dead_letters
    )
    previous_outcomes = store.read(OUTCOMES).select(
        *POSITION, col("action").alias("last_action")
    )
    phase = (
        when(source_topic() == PAYMENT_RETRY, 2)
        .when(topic == ORDER_PLACED, 1)
        .otherwise(0)
    )
    pending = (
        candidates.join(previous_outcomes, POSITION, "left")
        .filter("last_action is null or last_action = 'no_payment'")
        .withColumn("turn", struct(phase.alias("phase"), "record_ts", *POSITION))
        .withColumn("topic", source_topic())
    )

    processed, changes = attempt_each(store, pending, draws, policy, now)
    updated = processed.filter("action is distinct from last_action")
    outcomes = updated.select(
        "turn.*", "order_id", "action", "status", build_dead_letter()
    )
    replayed = updated.filter(col("turn.topic") != ORDER_PLACED)
    store.commit(
        *changes, add(OUTCOMES, outcomes), add(REDELIVERED, replayed, destination=topic)
    )


def _dead_letter_orphans(store: Store, records: DataFrame, now: datetime) -> None:
    retries = checkpoint(
        consumed(records, [PAYMENT_RETRY], "order_id").filter("readable")
    )
    orphans = undeliverable(
        retries, store.read(PAYMENTS), store.read(IDEMPOTENCY_KEYS), now
    )
    dead_letters = store.absent_from(NEW_DEAD_LETTERS, as_records(orphans), POSITION)
    store.commit(add(NEW_DEAD_LETTERS, dead_letters, destination=col("topic")))


def get_dead_letter_outcomes(store: Store) -> DataFrame:
    """Return the action taken for each dead letter and the resulting payment status."""
    return store.read(OUTCOMES).filter(col("topic") != ORDER_PLACED).drop("letter")
