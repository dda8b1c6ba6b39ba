"""``Column`` helpers: location ids, great-circle distance, event time,
tumbling windows, money and windowed record keys.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from vigil.functions.geo import distance_miles, location_id, unit_vector
from vigil.functions.money import order_reward
from vigil.functions.time import (
    epoch_ms,
    ms_to_timestamp,
    utc_day,
    window_end_ms,
    window_start_ms,
)
from vigil.functions.keys import windowed_key, windowed_key_parts

__all__ = [
    "distance_miles",
    "epoch_ms",
    "location_id",
    "ms_to_timestamp",
    "order_reward",
    "unit_vector",
    "utc_day",
    "window_end_ms",
    "window_start_ms",
    "windowed_key",
    "windowed_key_parts",
]
