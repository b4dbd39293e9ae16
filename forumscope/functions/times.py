"""Helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

_SECONDS_TYPE = "decimal(18, 6)"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed(start_col: str, end_col: str, unit: timedelta) -> Column:
    """Return the elapsed time between two columns as a fractional multiple of ``unit``."""
    # timestamp_diff would convert to the session time zone and be an hour off across DST changes.
    seconds = (F.col(end_col) - F.col(start_col)).cast(_SECONDS_TYPE)
    return seconds.cast("double") / unit.total_seconds()


def ntz_to_timestamp(ntz_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to the ``timestamp`` type that watermarks require."""
    return F.timestamp_seconds(
        (F.col(ntz_col) - timestamp_ntz_literal(EPOCH)).cast(_SECONDS_TYPE)
    )


def timestamp_to_ntz(timestamp_col: str) -> Column:
    """Convert ``timestamp`` to UTC ``timestamp_ntz``. The inverse of :func:`ntz_to_timestamp`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp_col), timestamp_ntz_literal(EPOCH)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"
