"""Helpers for UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_EPOCH_MS = 2**63 // 1_000


def utc(text: str) -> Column:
    """Create a timestamp literal, e.g. ``utc("2024-03-08 00:00:00")``."""
    return F.lit(text).cast("timestamp_ntz")


def millis(duration_ms: int) -> Column:
    """Create a millisecond interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {duration_ms} MILLISECONDS")


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert Unix epoch milliseconds to a timestamp, or null if out of range."""
    return F.when(
        epoch_ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS),
        F.expr(_EPOCH_SQL) + epoch_ms * millis(1),
    )


def to_epoch_ms(timestamp: Column) -> Column:
    """Convert a timestamp to Unix epoch milliseconds, rounding down."""
    seconds = (timestamp - F.expr(_EPOCH_SQL)).cast("decimal(18, 6)")
    return F.floor(seconds * SECOND_MS).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.hour(timestamp) * millis(
        HOUR_MS
    )
