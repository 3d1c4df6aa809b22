"""The default reference time for jobs called without `as_of` or `now`."""

from datetime import UTC, datetime

_pinned: datetime | None = None


def now() -> datetime:
    """Return the current UTC time, or the frozen time if one is set."""
    return _pinned or datetime.now(UTC)


def freeze_time(timestamp: datetime | None) -> None:
    """Freeze the clock at `timestamp` to run multiple jobs against a historical snapshot. Pass None to unfreeze."""
    global _pinned
    _pinned = timestamp and timestamp.astimezone(UTC)
