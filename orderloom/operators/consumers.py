"""Current and historical consumer group offsets and lag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from orderloom.algorithms.running import preceding_agg, add_running_aggregates
from orderloom.algorithms.skew import broadcast_or_salted_join
from orderloom.functions.rows import explode_matching_labels
from orderloom.functions.time import HOUR, MINUTE, period_start
from orderloom.model import (
    LIFECYCLE_TOPICS,
    OUTCOME_TOPICS,
    PAYMENT_INPUT_TOPICS,
    VIEW_TOPICS,
)
from orderloom.operators.topics import has_expired, with_expiry
from orderloom.session import checkpoint
from orderloom.sources.tables import PARTITION, POSITION

NOTIFICATION_GROUP = "notification-service"

# Topic subscriptions per consumer group, and the groups that reset to the earliest offset when a
# partition has no committed offset. All other groups reset to the latest offset.
SUBSCRIPTIONS = {
    "payment-service": PAYMENT_INPUT_TOPICS,
    NOTIFICATION_GROUP: OUTCOME_TOPICS,
    "analytics-service": VIEW_TOPICS,
}
READ_FROM_START = ("analytics-service",)

_ASSIGNMENT = ["group_id", *PARTITION]

# A block spans 64 consecutive offsets, which bounds the join fan-out per commit.
_BLOCK_BITS = 6


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest `committed_offset` per partition, even if not its highest."""
    latest = F.max(struct("committed_at", "committed_offset"))
    return commits.groupBy(_ASSIGNMENT).agg(
        latest["committed_offset"].alias("committed_offset")
    )


def get_unread_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the records that each group would consume on restart."""
    topic = col("topic")
    subscribers = explode_matching_labels(
        {group: topic.isin(*t) for group, t in SUBSCRIPTIONS.items()}
    )
    subscribed_records = records.filter(topic.isin(*LIFECYCLE_TOPICS)).select(
        subscribers.alias("group_id"), *POSITION, "record_key", "record_ts"
    )
    is_unread = coalesce(
        expr("record_offset >= committed_offset"),
        col("group_id").isin(*READ_FROM_START),
    )
    joined = broadcast_or_salted_join(
        subscribed_records, get_committed_offsets(commits), _ASSIGNMENT, "left"
    )
    return joined.filter(is_unread).select(subscribed_records.columns)


def compute_current_lag(
    commits: DataFrame, records: DataFrame, settings: DataFrame, now: datetime
) -> DataFrame:
    """Compute consumer lag per group and partition, and count unread records past retention."""
    committed_offsets = get_committed_offsets(commits)
    log = with_expiry(records.select(*POSITION, "record_ts"), settings)
    is_unread = expr("record_offset >= committed_offset")
    backlog = (
        broadcast_or_salted_join(log, committed_offsets, PARTITION)
        .groupBy(_ASSIGNMENT)
        .agg(
            (F.max("record_offset") + 1).alias("end_offset"),
            count_if(is_unread).alias("unread_records"),
            F.min(when(is_unread, col("record_ts"))).alias("oldest_unread_at"),
            count_if(is_unread & has_expired(now)).alias("expired_unread"),
        )
    )
    return committed_offsets.join(backlog, _ASSIGNMENT, "left").selectExpr(
        *_ASSIGNMENT,
        "committed_offset",
        "end_offset",
        "end_offset - committed_offset as offset_lag",
        "coalesce(unread_records, 0) as unread_records",
        "oldest_unread_at",
        "coalesce(expired_unread, 0) as expired_unread",
    )


def compute_hourly_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the maximum and mean lag at commit time, per group, topic and hour."""
    worst_partition = expr("min(struct(-lag, partition_id)).partition_id")
    return (
        _with_latest_offset(commits.distinct(), records)
        .withColumn("lag", expr("greatest(newest + 1 - place, 0)"))
        .groupBy("group_id", "topic", period_start("at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("commits"),
            F.max("lag").alias("max_lag"),
            avg("lag").alias("avg_lag"),
            worst_partition.alias("worst_partition"),
        )
    )


def _with_latest_offset(commits: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each commit (time `at`, offset `place`) to its partition's max offset, `newest`.

    That offset is in the highest block started by commit time, even if timestamps are out of order.
    Block starts and commits are unioned into a timeline, where a running maximum finds that block,
    and a join then searches within it. Records are shuffled only once, by block, so neither a hot
    partition nor a stuck clock causes skew. Records with a null timestamp count as always present.
    """
    block_starts = _get_block_starts(records).withColumn("is_commit", lit(False))
    commit_events = commits.selectExpr(
        *_ASSIGNMENT,
        "committed_at as at",
        "true as is_commit",
        "committed_offset as place",
    )
    timeline = add_running_aggregates(
        checkpoint(block_starts.unionByName(commit_events, allowMissingColumns=True)),
        PARTITION,
        ["at", "is_commit", "place"],
        slices=period_start("at", MINUTE),
        begun=preceding_agg(F.max, expr("if(is_commit, null, place)")),
    )
    join_conditions = [
        expr("timeline.topic = log.topic and timeline.partition_id = log.partition_id"),
        _offset_block("begun") == _offset_block("record_offset"),
        expr("record_ts is null or record_ts <= at"),
    ]
    return (
        timeline.filter("is_commit")
        .alias("timeline")
        .join(
            records.select(*POSITION, "record_ts").alias("log"), join_conditions, "left"
        )
        .groupBy("group_id", "timeline.topic", "timeline.partition_id", "at", "place")
        .agg(F.max(coalesce("record_offset", "begun")).alias("newest"))
    )


def _offset_block(offset_col: str) -> Column:
    return shiftright(offset_col, _BLOCK_BITS)


def _get_block_starts(records: DataFrame) -> DataFrame:
    """Return block start times (`at`) and first offsets (`place`), keeping the highest on ties."""
    # Null join keys never match, so each record with a null topic or partition is its own block.
    has_null_key = isnull("topic") | isnull("partition_id")
    fallback_keys = [
        when(has_null_key, col(name)) for name in ("record_offset", "record_ts")
    ]
    start_ts = expr("if(every(record_ts is not null), min(record_ts), null)")
    return (
        records.groupBy(*PARTITION, _offset_block("record_offset"), *fallback_keys)
        .agg(start_ts.alias("at"), F.min("record_offset").alias("place"))
        .groupBy(*PARTITION, "at")
        .agg(F.max("place").alias("place"))
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewind a group's offset in a partition, causing it to reprocess records."""
    max_offset = F.max("committed_offset").alias("to_offset")
    offset_history = add_running_aggregates(
        checkpoint(commits.groupBy(*_ASSIGNMENT, "committed_at").agg(max_offset)),
        _ASSIGNMENT,
        ["committed_at"],
        previous=preceding_agg(F.max, struct("committed_at", "to_offset")),
    )
    return offset_history.filter("to_offset < previous.to_offset").selectExpr(
        *_ASSIGNMENT,
        "committed_at",
        "previous.to_offset as from_offset",
        "to_offset",
        "previous.to_offset - to_offset as rewound_offsets",
    )


def with_commit_time(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Add `passed_at`: when the group first committed past each record, ignoring later rewinds.

    Records and commits are ordered by descending offset, where a running minimum finds that time.
    """
    commits_by_offset = commits.filter(col("group_id") == group).groupBy(
        *PARTITION, "committed_offset"
    )
    first_commits = commits_by_offset.agg(F.min("committed_at").alias("committed_at"))
    events = checkpoint(records.unionByName(first_commits, allowMissingColumns=True))
    is_commit = isnotnull("committed_offset")
    offset_desc = bitwise_not(coalesce("committed_offset", "record_offset"))
    enriched = add_running_aggregates(
        events,
        PARTITION,
        [offset_desc, is_commit],
        passed_at=preceding_agg(F.min, "committed_at"),
    )
    return enriched.filter(~is_commit).select(*records.columns, "passed_at")
