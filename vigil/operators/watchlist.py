"""The watchlist changelog as a table: snapshots, versions, merges, churn.

A changelog holds upserts and deletes (tombstones) per location key.  The
latest change per key in arrival order is the current entry; a delete
removes it.  All functions take decoded changes
(:func:`vigil.sources.decode.valid_watchlist_changes`, with re-landed
copies already removed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import instant, utc_day
from vigil.operators.scan import next_row, prev_row, time_bucket

SNAPSHOT_COLUMNS = ["location_key", "location_id", "name", "longitude", "latitude", "updated_at"]
VERSION_COLUMNS = ["location_key", "kafka_partition", "kafka_offset", "location_id", "name",
                   "longitude", "latitude", "valid_from", "valid_to"]

_ENTRY_FIELDS = ["deleted", "location_id", "name", "longitude", "latitude", "log_time"]
_ARRIVAL = ["log_time", "kafka_partition", "kafka_offset"]
#: Width of the log-time buckets per-key change history is scanned in; a key
#: with a great many changes is spread over many tasks.
_BUCKET_SECONDS = 86_400


def _arrival() -> Column:
    return F.struct("log_time", "kafka_partition", "kafka_offset")


def _as_of(changes: DataFrame, as_of) -> DataFrame:
    as_of = instant(as_of)
    if as_of is None:
        return changes
    return changes.where(F.col("log_time") <= F.lit(as_of))


def latest_changes(changes: DataFrame, as_of=None, fields: Sequence[str] = _ENTRY_FIELDS) -> DataFrame:
    """The last change per key (deletes included), as of a time.

    ``max_by`` is an ordinary aggregate, so it combines map-side before the
    shuffle: one row per key and task crosses the network.
    """
    last = F.max_by(F.struct(*fields), _arrival())
    return (_as_of(changes, as_of).groupBy("location_key").agg(last.alias("e"))
            .select("location_key", *[F.col("e." + c).alias(c) for c in fields]))


def snapshot(changes: DataFrame, as_of=None) -> DataFrame:
    """Current entry per location key as of ``as_of`` (default: all changes).

    Deletes are applied after picking the latest change, so a re-add after a
    delete counts and a delete after an upsert removes the key.
    """
    return (latest_changes(changes, as_of).where(~F.col("deleted"))
            .select("location_key", "location_id", "name", "longitude", "latitude",
                    F.col("log_time").alias("updated_at")))


def versions(changes: DataFrame, include_deletes: bool = False) -> DataFrame:
    """Every upsert of a key with the interval ``[valid_from, valid_to)`` it was current.

    ``valid_to`` is the log time of the key's next change (upsert or delete),
    null for the current version.  Versions replaced at the same log time
    have an empty interval and are kept.  With ``include_deletes`` the
    deletes are returned too (``deleted`` true), which as-of joins need.
    """
    out = next_row(changes, ["log_time"], _ARRIVAL,
                   time_bucket(F.col("log_time"), _BUCKET_SECONDS), partition_by=["location_key"])
    out = out.withColumn("valid_from", F.col("log_time")).withColumnRenamed(
        "next_log_time", "valid_to")
    if include_deletes:
        return out.select(*VERSION_COLUMNS, "deleted")
    return out.where(~F.col("deleted")).select(*VERSION_COLUMNS)


def changes_since(changes: DataFrame, since) -> DataFrame:
    """The changes that an as-of lookup at ``since`` or later can still need.

    These are all changes after ``since`` and, for each key, the entry current then.
    """
    current = latest_changes(changes.where(F.col("log_time") <= F.lit(since)), fields=[*_ENTRY_FIELDS, *_ARRIVAL[1:]])
    return (changes.where(F.col("log_time") > F.lit(since))
            .unionByName(current.where(~F.col("deleted")).select(*changes.columns)))


def merge(stored: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to a stored snapshot table.

    Per key the batch's last change decides: a delete removes the row, an
    upsert inserts or replaces it (``updated_at`` = its log time).  Keys the
    batch does not touch keep their rows.  Applying the same batch again
    gives the same table.
    """
    last = latest_changes(batch_changes)
    upserts = last.where(~F.col("deleted")).select(
        "location_key", "location_id", "name", "longitude", "latitude",
        F.col("log_time").alias("updated_at"))
    untouched = stored.join(last.select("location_key"), "location_key", "left_anti")
    return untouched.select(*SNAPSHOT_COLUMNS).unionByName(upserts.select(*SNAPSHOT_COLUMNS))


def churn_daily(changes: DataFrame) -> DataFrame:
    """Per UTC day of log time: adds, updates, deletes and no-op deletes.

    Changes are replayed per key in arrival order from an empty list: an
    upsert of an unlisted key is an add, of a listed key an update; a delete
    of a listed key is a delete, of an unlisted key a no-op delete.  Whether
    a key is listed before a change is just whether its previous change was
    an upsert, so looking up each change's predecessor (a two-level scan, so
    a key with a great many changes is spread over many tasks) replaces the
    replay.
    """
    with_prev = prev_row(changes, ["deleted"], _ARRIVAL,
                         time_bucket(F.col("log_time"), _BUCKET_SECONDS),
                         partition_by=["location_key"])
    listed_before = F.coalesce(~F.col("prev_deleted"), F.lit(False))
    kinds = with_prev.select(
        utc_day(F.col("log_time")).alias("day"),
        F.when(~F.col("deleted") & ~listed_before, "adds")
        .when(~F.col("deleted"), "updates")
        .when(listed_before, "deletes")
        .otherwise("noop_deletes").alias("kind"))
    counts = [F.sum(F.when(F.col("kind") == k, 1).otherwise(0)).cast("long").alias(k)
              for k in ("adds", "updates", "deletes", "noop_deletes")]
    return kinds.groupBy("day").agg(*counts)


def unlisted_before(changes: DataFrame) -> DataFrame:
    """For each entry that lists a key anew, the time before it in which the key was not listed.

    From ``unlisted_from`` (null: always) to ``listed_at`` the key had no entry; the
    other columns are those of the entry that came.  A key's times don't overlap.
    """
    def before(rows: DataFrame, fields: list[str]) -> DataFrame:
        return prev_row(rows, fields, _ARRIVAL, time_bucket(F.col("log_time"), _BUCKET_SECONDS),
                        partition_by=["location_key"])

    # only the first of several deletes in a row changes anything
    effective = before(changes, ["deleted"]).where(~F.col("deleted") | ~F.col("prev_deleted")).drop("prev_deleted")
    added = before(effective, ["deleted", "log_time"]).where(~F.col("deleted") & F.coalesce(F.col("prev_deleted"), F.lit(True)))
    return added.select("location_key", F.col("prev_log_time").alias("unlisted_from"), F.col("log_time").alias("listed_at"),
                        "location_id", "name", "longitude", "latitude")
