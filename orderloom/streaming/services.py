"""Streaming jobs for order intake, payments, notifications and views."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from orderloom.jobs.charging import payment_changes, payment_input, sweep_keys
from orderloom.jobs.intake import intake_changes
from orderloom.jobs.notifications import notification_changes, notification_input
from orderloom.jobs.views import view_changes, view_input
from orderloom.model import RetryPolicy
from orderloom.sources.store import Change, Store
from orderloom.streaming.runner import StreamOptions, resolve_now, run_micro_batches


def accept_orders(
    requests: DataFrame,
    store: Store,
    options: StreamOptions,
    on_poll: Callable[[], object] | None = None,
) -> None:
    """Process each request exactly once, even if it arrives late or is redelivered."""
    run_micro_batches(
        store,
        "intake",
        requests,
        partial(intake_changes, store),
        options,
        on_poll=on_poll,
    )


def settle_payments(
    records: DataFrame,
    read_draws: Callable[[], DataFrame],
    store: Store,
    options: StreamOptions,
    policy: RetryPolicy,
    now: datetime | None = None,
) -> None:
    """Charge each order in the first batch that contains it; skip redeliveries as settled."""

    def process_batch(batch: DataFrame) -> list[Change]:
        sweep_keys(store, resolve_now(now))
        return payment_changes(
            store, batch, read_draws(), policy, resolve_now(now), mostly_new=True
        )

    run_micro_batches(store, "payments", payment_input(records), process_batch, options)


def send_notifications(
    records: DataFrame, store: Store, options: StreamOptions
) -> None:
    """Store one notification per valid outcome record and dead-letter the malformed ones."""
    process_batch = partial(notification_changes, store)
    run_micro_batches(
        store, "notifications", notification_input(records), process_batch, options
    )


def maintain_views(records: DataFrame, store: Store, options: StreamOptions) -> None:
    """Keep the four views up to date. Batches must arrive in offset order within each partition."""
    run_micro_batches(
        store, "views", view_input(records), partial(view_changes, store), options
    )
