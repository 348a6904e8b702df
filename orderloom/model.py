"""Constants and policies shared across the order system."""

from dataclasses import dataclass
from datetime import timedelta

# Topic names.
ORDER_PLACED = "order-placed"
PAYMENT_RETRY = "payment-retry"
PAYMENT_PROCESSED = "payment-processed"
ORDER_FAILED = "order-failed"
INVENTORY_RESERVED = "inventory-reserved"
DEAD_LETTER_SUFFIX = ".DLT"

# Event type name for each topic, as used in outbox rows and record headers.
TYPE_NAMES = {
    ORDER_PLACED: "OrderPlaced",
    PAYMENT_RETRY: "PaymentRetry",
    PAYMENT_PROCESSED: "PaymentProcessed",
    ORDER_FAILED: "OrderFailed",
    INVENTORY_RESERVED: "InventoryReserved",
}
EVENT_TOPICS = tuple(TYPE_NAMES)
OUTCOME_TOPICS = (PAYMENT_PROCESSED, ORDER_FAILED)
PAYMENT_INPUT_TOPICS = (ORDER_PLACED, PAYMENT_RETRY)
LIFECYCLE_TOPICS = (*PAYMENT_INPUT_TOPICS, *OUTCOME_TOPICS)
VIEW_TOPICS = (ORDER_PLACED, *OUTCOME_TOPICS)
DEAD_LETTER_TOPICS = tuple(topic + DEAD_LETTER_SUFFIX for topic in LIFECYCLE_TOPICS)

# Payment statuses; the order itself stays PENDING.
PENDING = "PENDING"
RETRYING = "RETRYING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
TERMINAL_STATUSES = (SUCCESS, FAILED)

# Idempotency key cached after a successful payment, so that a redelivery is not charged again.
IDEMPOTENCY_PREFIX = "idempotency:payment:"
IDEMPOTENCY_VALUE = "processed"
IDEMPOTENCY_TTL = timedelta(hours=24)

# The reason reported in order-failed events, and the retention period for outbox rows.
FAILURE_REASON = "Order processing failed"
OUTBOX_RETENTION_HOURS = 24


@dataclass(frozen=True)
class RetryPolicy:
    """Payment retry settings. An attempt succeeds if its random draw exceeds `failure_rate`."""

    failure_rate: float = 0.3
    max_attempts: int = 3
    delay_ms: int = 2000

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")
        if self.delay_ms < 0:
            raise ValueError("delay_ms must not be negative")

    @property
    def delay(self) -> timedelta:
        return timedelta(milliseconds=self.delay_ms)


@dataclass(frozen=True)
class Thresholds:
    """Latency and failure rate SLO thresholds that a load test must stay below."""

    max_p95_ms: float = 2000.0
    max_failure_rate: float = 0.1
