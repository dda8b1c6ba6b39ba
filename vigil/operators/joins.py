"""Stream-to-table joins: lookups against the watchlist, current or as-of.

The watchlist side is small next to the visits, but it is not bounded by
construction, so it is broadcast only after its row count has been checked
against a limit.  Above the limit, lookups of the current entry are left to a
shuffle join, where adaptive execution splits skewed keys, and as-of lookups
become an ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.scan import last_value, time_bucket
from vigil.session import materialize

#: Width of the log-time buckets of as-of lookups in a large table.
_BUCKET_SECONDS = 60
#: Default row limit under which a lookup table is broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(table: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, row_bound: int | None = None) -> bool:
    """Whether ``table`` has at most ``max_rows`` rows.

    ``row_bound`` is a known upper bound on the table's rows (for a snapshot,
    the row count of its changelog); when it is within the limit the table
    is not counted.  Otherwise the count runs the table's plan once; lookup
    tables are aggregates of a changelog, so this is cheap next to the fact
    side.
    """
    return (row_bound is not None and row_bound <= max_rows) or table.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       row_bound: int | None = None) -> DataFrame:
    """``broadcast(table)`` when :func:`is_small` says so, else ``table``."""
    return F.broadcast(table) if is_small(table, max_rows, row_bound) else table


def entry_struct(prefix: str = "") -> F.Column:
    """The watchlist entry attached to a matched visit."""
    return F.struct(
        F.col(prefix + "location_id").alias("location_id"),
        F.col(prefix + "name").alias("name"),
        F.col(prefix + "longitude").alias("longitude"),
        F.col(prefix + "latitude").alias("latitude"),
    )


def lookup_join(visits: DataFrame, watchlist: DataFrame, on: str = "location_id",
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                row_bound: int | None = None) -> DataFrame:
    """Inner equi-join of visits to the current watchlist entries.

    ``visits[on]`` must equal ``location_key`` exactly.  Unmatched visits
    vanish; a visit matches at most one entry (keys are unique).  Output:
    the visit columns plus ``location_key`` and ``location`` (the entry).
    """
    table = watchlist.select(
        F.col("location_key"), entry_struct().alias("location"))
    table = broadcast_if_small(table, max_broadcast_rows, row_bound)
    return visits.join(table, visits[on] == table["location_key"], "inner")


def asof_join(visits: DataFrame, versions: DataFrame, on: str = "location_id",
              time_col: str = "log_time",
              max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
              row_bound: int | None = None) -> DataFrame:
    """Join each visit to the entry version current at its log time.

    ``versions`` are upserts with ``[valid_from, valid_to)`` intervals, as
    :func:`vigil.operators.watchlist.versions` makes them: a visit matches
    the version of key ``visits[on]`` whose interval holds the visit's
    ``time_col``; while a key is deleted no interval holds it.  A change at
    the same log time as the visit is already in effect.

    With few versions this is an equi-join on the key with a range condition:
    they are broadcast, and each visit probes only its key's few versions.
    With many, visits and versions go through one ordered scan per key, in which
    each visit takes the last version before it.  The scan's buckets spread a key
    with a large share of all visits over many tasks.
    """
    found = versions.select(
        "location_key", "valid_from", "valid_to", entry_struct().alias("location"))
    if not is_small(found, max_broadcast_rows, row_bound):
        return _asof_scan(visits, found, on, time_col)
    table = F.broadcast(found)
    t = F.col(time_col)
    cond = ((visits[on] == table["location_key"]) & (table["valid_from"] <= t)
            & (table["valid_to"].isNull() | (t < table["valid_to"])))
    return visits.join(table, cond, "inner").drop("valid_from", "valid_to")


def _asof_scan(visits: DataFrame, versions: DataFrame, on: str, time_col: str) -> DataFrame:
    """The as-of join by a scan over visits and versions together.

    The scan reads its rows twice, so the decoded visits are written first.
    """
    # a version replaced at its own log time was never current; the others of a key differ in valid_from
    current = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    changes = current.select(F.col("location_key").alias(on), F.col("valid_from").alias(time_col),
                             F.lit(0).alias("_turn"), F.struct("valid_to", "location").alias("_version"))
    written = materialize(visits.sparkSession, visits.where(F.col(on).isNotNull() & F.col(time_col).isNotNull()), "asof_join")
    both = written.withColumn("_turn", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    seen = last_value(both, "_version", "_current", [time_col, "_turn"],
                      time_bucket(F.col(time_col), _BUCKET_SECONDS), [on])
    until = F.col("_current.valid_to")
    return (seen.where((F.col("_turn") == 1) & F.col("_current").isNotNull() & (until.isNull() | (F.col(time_col) < until)))
            .select(*visits.columns, F.col(on).alias("location_key"), F.col("_current.location").alias("location")))
