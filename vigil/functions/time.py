"""Event time, UTC days and epoch-aligned tumbling windows.

All helpers work on epoch milliseconds or microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: Largest epoch milliseconds that a timestamp (64-bit microseconds) can hold.
MAX_TIMESTAMP_MS = (2 ** 63 - 1) // 1000


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp (an instant); null beyond what it can hold."""
    return F.when(F.abs(ms) <= MAX_TIMESTAMP_MS, F.timestamp_millis(ms))


def epoch_ms(ts: Column) -> Column:
    """A timestamp to epoch milliseconds (truncating sub-millisecond parts)."""
    return F.unix_millis(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_of_ms(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def window_start_ms(ts_ms: Column, window_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + W)``."""
    w = int(window_seconds) * 1000
    return ts_ms - F.pmod(ts_ms, F.lit(w))


def window_end_ms(ts_ms: Column, window_seconds: int) -> Column:
    """Exclusive end of the tumbling window holding ``ts_ms``; null beyond 64 bits."""
    return F.try_add(window_start_ms(ts_ms, window_seconds), F.lit(int(window_seconds) * 1000))


def instant(value, default: dt.datetime | None = None) -> dt.datetime | None:
    """A cut or as-of time: a datetime, an ISO-8601 string, or ``default``.

    Naive datetimes and strings without an offset are taken as UTC.
    """
    if value is None:
        return default
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value
