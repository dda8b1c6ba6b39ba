"""Standard inputs of the batch jobs, read from a folder of landed topics.

Decoding comes first so that only narrow typed rows are shuffled; re-landed
copies are then dropped on the record id (copies are equal in every
column, so decoding a copy gives an equal row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import joins, watchlist
from vigil.sources.decode import valid_orders, valid_visits, valid_watchlist_changes
from vigil.sources.topics import (
    ORDER_TOPIC,
    VISIT_TOPIC,
    WATCHLIST_TOPIC,
    drop_copies,
    read_topic,
)


def visits(spark: SparkSession, base: str, dedupe: bool = True) -> DataFrame:
    """Valid typed visits; one row per record unless ``dedupe`` is off."""
    out = valid_visits(read_topic(spark, base, VISIT_TOPIC))
    return drop_copies(out) if dedupe else out


def orders(spark: SparkSession, base: str, dedupe: bool = True) -> DataFrame:
    """Valid typed orders; one row per record unless ``dedupe`` is off."""
    out = valid_orders(read_topic(spark, base, ORDER_TOPIC))
    return drop_copies(out) if dedupe else out


def watchlist_changes(spark: SparkSession, base: str) -> DataFrame:
    """Valid watchlist changes, one row per record."""
    return drop_copies(valid_watchlist_changes(read_topic(spark, base, WATCHLIST_TOPIC)))


def watchlist_row_bound(spark: SparkSession, base: str) -> int:
    """Landed watchlist records: an upper bound on the rows of any snapshot.

    Counting rows without reading a column is answered from file metadata.
    """
    return read_topic(spark, base, WATCHLIST_TOPIC, spread=False).count()


def current_watchlist(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The watchlist snapshot (latest entry per key, deletes applied)."""
    return watchlist.snapshot(watchlist_changes(spark, base), as_of)


def matched_visits(spark: SparkSession, base: str, dedupe: bool = True,
                   on: str = "location_id") -> DataFrame:
    """Valid visits joined to the current watchlist on ``visits[on] == key``.

    Without ``dedupe`` re-landed copies stay; jobs whose grouping removes
    copies anyway (see :func:`vigil.operators.windows.window_lists`) skip the
    extra shuffle.  Copies are removed after the lookup, which runs map-side,
    so only matched visits are shuffled for it.
    """
    matched = joins.lookup_join(visits(spark, base, dedupe=False), current_watchlist(spark, base),
                                on=on, row_bound=watchlist_row_bound(spark, base))
    return drop_copies(matched) if dedupe else matched


def asof_matched_visits(spark: SparkSession, base: str, dedupe: bool = True) -> DataFrame:
    """Valid visits joined to the watchlist version current at their log time."""
    versions = watchlist.versions(watchlist_changes(spark, base))
    matched = joins.asof_join(visits(spark, base, dedupe=False), versions,
                              row_bound=watchlist_row_bound(spark, base))
    return drop_copies(matched) if dedupe else matched


def matched_columns() -> list:
    """Columns of a matched visit as the visit-level jobs return them."""
    return ["kafka_partition", "kafka_offset", "person_id", "ts_ms", "location_key",
            F.col("location.location_id").alias("location_id"),
            F.col("location.name").alias("name"),
            F.col("location.longitude").alias("longitude"),
            F.col("location.latitude").alias("latitude")]
