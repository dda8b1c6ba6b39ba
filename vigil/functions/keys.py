"""Windowed record keys: a group key followed by the window start.

A windowed alert record is keyed by the UTF-8 bytes of the group key and
then the window start in epoch milliseconds as 8 bytes, big-endian.  The
window end is not stored; it follows from the window size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def windowed_key(key: Column, window_start_ms: Column) -> Column:
    """``binary``: UTF-8 key bytes, then the start as a signed 64-bit big-endian."""
    start_hex = F.lpad(F.hex(window_start_ms.cast("long")), 16, "0")
    return F.concat(F.encode(key, "UTF-8"), F.unhex(start_hex))


def windowed_key_parts(record_key: Column) -> tuple[Column, Column]:
    """Split a windowed key back into ``(key string, window start ms)``."""
    n = F.length(record_key)
    key = F.decode(F.substring(record_key, 1, n - 8), "UTF-8")
    start = F.conv(F.hex(F.substring(record_key, n - 7, 8)), 16, 10).cast("decimal(20,0)")
    # conv is unsigned; fold values above 2^63 back to negative starts.
    start = F.when(start >= F.lit(Decimal(2 ** 63)), start - F.lit(Decimal(2 ** 64))).otherwise(
        start).cast("long")
    return key, start
