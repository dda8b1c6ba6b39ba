"""Reading, decoding and encoding landed topic records."""

from vigil.sources.decode import (
    parse_orders,
    parse_visits,
    parse_watchlist,
    rejects,
    valid_orders,
    valid_visits,
    valid_watchlist_changes,
)
from vigil.sources.topics import (
    ARRIVAL,
    ORDER_TOPIC,
    RECORD_ID,
    TOPICS,
    VISIT_TOPIC,
    WATCHLIST_TOPIC,
    distinct_records,
    drop_copies,
    read_topic,
)
from vigil.sources.generate import generate_locations, generate_orders, generate_visits

__all__ = [
    "ARRIVAL", "ORDER_TOPIC", "RECORD_ID", "TOPICS", "VISIT_TOPIC", "WATCHLIST_TOPIC",
    "distinct_records", "drop_copies", "generate_locations", "generate_orders",
    "generate_visits", "parse_orders", "parse_visits", "parse_watchlist", "read_topic",
    "rejects", "valid_orders", "valid_visits", "valid_watchlist_changes",
]
