"""Named queries and jobs, each taking a Spark session and the directory of input tables.

A plan only wires tables to operators, jobs and streams. Plans that write data accept `output`,
which defaults to a new directory under `spark.checkpoint.dir`. Rerunning a plan with the same
`output` resumes from the previous run.
"""

from datetime import UTC, datetime
from typing import Literal

from orderloom.streaming.runner import StreamOptions

# Export timestamp of the input tables, used as the default `now` for plans that run once.
EXPORTED_AT = datetime(2025, 3, 17, 12, tzinfo=UTC)

PRESENT = "present"
StreamTime = datetime | Literal["present"] | None


def resolve_stream_time(now: StreamTime, stream: StreamOptions) -> datetime | None:
    """Return the stream's reference time, or None to use wall-clock time for each micro-batch.

    A continuously polling stream uses wall-clock time unless `now` overrides it.
    """
    if now is None:
        return None if stream.poll_seconds else EXPORTED_AT
    return None if now == PRESENT else now
