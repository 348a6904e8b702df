"""Time, percentile and hash helpers for computing expected results."""

import math
from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def truncate_to_minute(timestamp):
    return timestamp - (timestamp - _EPOCH) % timedelta(minutes=1)


def truncate_to_hour(timestamp):
    return timestamp - (timestamp - _EPOCH) % timedelta(hours=1)


def micros_between(start, end):
    return (end - start) // timedelta(microseconds=1) if start and end else None


def percentile(values, fraction):
    values, rank = sorted(values), fraction * (len(values) - 1)
    lower = values[math.floor(rank)]
    upper = values[math.ceil(rank)]
    return float(lower + (upper - lower) * (rank % 1))


def murmur2(text):
    """Compute MurmurHash2 with the seed used by Kafka producers."""
    data, multiplier = text.encode(), 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        if start + 4 <= len(data):
            word = word * multiplier % 2**32
            state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
        else:
            state = (state ^ word) * multiplier % 2**32
    state = (state ^ state >> 13) * multiplier % 2**32
    return state ^ state >> 15
