"""Fixed-width UTC time slots, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, timestamp_seconds, unix_seconds

SECONDS_PER_MINUTE = 60


def to_time_slot(timestamp: Column | str, minutes: int = 1) -> Column:
    """Return the index of the slot containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / (minutes * SECONDS_PER_MINUTE))


def slot_start(slot: Column, minutes: int = 1) -> Column:
    """Return the start timestamp for a slot index."""
    return timestamp_seconds(slot * (minutes * SECONDS_PER_MINUTE))
