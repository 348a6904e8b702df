"""Fault injection for interrupting a job at commit boundaries."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.sources.files import Files


@contextmanager
def stopped_at_commit(number=1, published=False):
    """Inject a failure at the `number`th commit and assert that the enclosed job raises it.

    The failure occurs just after publishing if `published` is true, otherwise just before.
    """
    original_publish = Files.publish
    commit_counter = count(1)

    def publish_with_fault(files, name, text):
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_publish(files, name, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with (
        patch.object(Files, "publish", publish_with_fault),
        pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield
