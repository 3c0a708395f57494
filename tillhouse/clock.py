"""Run timestamp helpers. Each run reads the clock once and uses that timestamp for all writes."""

from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def to_utc(timestamp: datetime | None) -> datetime:
    """Convert `timestamp` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch, matching Spark's `unix_micros`."""
    return (to_utc(timestamp) - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + micros * _MICROSECOND
