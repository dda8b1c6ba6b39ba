"""Streaming location alerts and live watchlist lookups.

Alerts follow the closed-window rules exactly: one event-time clock over
matched visits in arrival order, zero grace, and each window emitted once,
when the clock reaches its end.  Spark's native watermark moves only between
micro-batches, so it would keep some visits that arrive late within a
micro-batch; the jobs therefore run each micro-batch with ``foreachBatch``:

1. the micro-batch's matched visits get the clock of the visits before
   them (the stored clock, then a parallel prefix maximum within the
   batch), and late ones are set aside;
2. kept visits join the open windows stored by the previous micro-batch;
3. windows whose end the new clock has reached are emitted, the rest are
   stored as the new open windows.

State (clock, open windows and, for live lookups, the watchlist's versions) is
small and is kept per micro-batch by :class:`vigil.streaming.state.BatchState`;
outputs are written per micro-batch, so a replayed batch replaces its
earlier attempt and nothing is lost or repeated after a restart.

Live lookups expect the landing to deliver a watchlist change no later
(in micro-batches) than the visits logged after it, as time-aligned landing
files do.  Visits may come later than that: see :func:`live_watchlist_visits`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import joins, watchlist
from vigil.operators.windows import event_clock, window_lists, with_window
from vigil.sources.decode import parse_visits, parse_watchlist, VISIT_COLUMNS
from vigil.sources.topics import RECORD_COLUMNS
from vigil.streaming.audit import StreamAudit
from vigil.streaming.sources import record_stream
from vigil.streaming.state import BatchState, new_records

WINDOW_SECONDS = 60
THRESHOLD = 2

_MATCHED = ["kafka_partition", "kafka_offset", "log_time", "person_id", "ts_ms", "location_key",
            "location"]
#: What the alerts need of a decoded visit record.
_VISIT = ["kafka_partition", "kafka_offset", "log_time", "person_id", "location_id", "ts_ms", "reason"]
_CHANGE_ENTRY = ["location_key", "deleted", "location_id", "name", "longitude", "latitude",
                 "log_time", "kafka_partition", "kafka_offset"]


def advance_windows(spark: SparkSession, state: BatchState, batch_id: int, matched: DataFrame,
                    window_seconds: int, threshold: int, group_col: str,
                    stages: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the close rules for one micro-batch of matched visits; return its alerts.

    ``matched`` holds one row per record with ``_MATCHED`` columns.  The visits
    kept and the groups closed are put into ``stages``, if given; the visits kept are
    then persisted in ``state``, so that counting them does not run the clock again.
    """
    prev_clock_df = state.latest_before("clock", batch_id)
    prev_clock = prev_clock_df.first()["clock_ms"] if prev_clock_df is not None else None
    visits = with_window(matched.select(*_MATCHED), window_seconds)
    clocked = event_clock(visits)
    clock = (F.greatest(F.col("clock_ms"), F.lit(prev_clock)) if prev_clock is not None
             else F.col("clock_ms"))
    clocked = clocked.withColumn("clock_ms", clock.cast("long"))
    kept = clocked.where(F.col("clock_ms").isNull()
                         | (F.col("window_end_ms") > F.col("clock_ms")))
    batch_max = matched.agg(F.max("ts_ms")).first()[0]
    new_clock = max([c for c in (prev_clock, batch_max) if c is not None], default=None)
    kept = kept.select(*visits.columns)
    if stages is not None:
        kept = state.persist(kept)
    # a window that outlasts the batch's clock was open for each of its visits: none of them is late
    pending, waiting = kept, visits
    prev_open = state.latest_before("open", batch_id)
    if prev_open is not None:
        pending, waiting = prev_open.unionByName(kept), prev_open.unionByName(visits)
    if new_clock is None:
        closed = pending.limit(0)
        still_open = waiting
    else:
        closed = pending.where(F.col("window_end_ms") <= F.lit(new_clock))
        still_open = waiting.where(F.col("window_end_ms") > F.lit(new_clock))
    state.write("open", batch_id, still_open)
    state.write("clock", batch_id, spark.createDataFrame([(new_clock,)], "clock_ms bigint"))
    if stages is not None:
        stages |= {"kept": kept, "closed": closed.select(group_col, "window_start_ms").distinct()}
    return window_lists(closed.drop("window_start_ms", "window_end_ms"), group_col,
                        window_seconds, min_count=threshold + 1)


def _person_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select("person_id", "window_start", "window_end", "visit_count", "visits")


def _location_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select("location_key", "window_start", "window_end",
                         F.col("first_person_id").alias("person_id"), "visit_count", "visits")


def _run(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir + "/query")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _valid_visits(stream: DataFrame) -> DataFrame:
    return parse_visits(stream).where(F.col("reason").isNull()).select(*VISIT_COLUMNS)


def location_alerts_stream(spark: SparkSession, visit_source: str | DataFrame, watchlist_table: DataFrame,
                           out_dir: str, checkpoint_dir: str,
                           window_seconds: int = WINDOW_SECONDS, threshold: int = THRESHOLD,
                           by: str = "person", available_now: bool = True) -> StreamingQuery:
    """Alerts over a landed visit stream and a watchlist fixed for the run.

    ``by="person"`` groups by person (columns of the batch alerts),
    ``by="location"`` by watched location, naming the first visitor.
    Alerts are appended per micro-batch under ``out_dir/alerts``.
    """
    group_col = "person_id" if by == "person" else "location_key"
    shape = _person_alerts if by == "person" else _location_alerts

    def write(alerts: DataFrame, batch_id: int) -> None:
        shape(alerts).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    return closed_alerts_stream(spark, visit_source, watchlist_table, write, checkpoint_dir,
                                group_col, window_seconds, threshold, available_now)


def closed_alerts_stream(spark: SparkSession, visit_source: str | DataFrame, watchlist_table: DataFrame,
                         write: Callable[[DataFrame, int], None], checkpoint_dir: str,
                         group_col: str = "person_id", window_seconds: int = WINDOW_SECONDS,
                         threshold: int = THRESHOLD, available_now: bool = True,
                         audit: StreamAudit | None = None) -> StreamingQuery:
    """Hand the alerts of each micro-batch to ``write``, with the micro-batch's number.

    ``audit`` gets the counts of records, matched and kept visits, closed groups and
    alerts sent, as job ``alerts``.  The watchlist is worked out once for all micro-batches.
    """
    state = BatchState(spark, checkpoint_dir + "/state")
    entries = watchlist_table.select("location_key", joins.entry_struct().alias("location")).persist()
    table = joins.broadcast_if_small(entries)
    if audit:
        audit.start("alerts", "all", ["records", "matched", "kept", "closed", "sent"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = new_records(state, batch_id, parse_visits(batch).select(*_VISIT))
        visits = records.where(F.col("reason").isNull())
        matched = visits.join(table, visits["location_id"] == table["location_key"], "inner")
        matched = state.persist(matched.select(*_MATCHED))
        stages = {"records": records, "matched": matched} if audit else None
        alerts = state.persist(advance_windows(spark, state, batch_id, matched, window_seconds, threshold,
                                               group_col, stages))
        write(alerts, batch_id)
        if audit:
            audit.record("alerts", "all", batch_id, stages | {"sent": alerts})
        state.release()

    try:
        return _run(record_stream(spark, visit_source), handle, checkpoint_dir, available_now)
    finally:
        if available_now:
            entries.unpersist()


def _as_records(stream: DataFrame, kind: str) -> DataFrame:
    return stream.withColumn("kind", F.lit(kind))


def _slowest_partition(state: BatchState, batch_id: int, visits: DataFrame, partitions: int | None):
    """The log time that every visit partition has reached; null until all of them were heard of."""
    heard = visits.select("kafka_partition", "log_time")
    prev = state.latest_before("heard", batch_id)
    if prev is not None:
        heard = prev.unionByName(heard)
    state.write("heard", batch_id, heard.groupBy("kafka_partition").agg(F.max("log_time").alias("log_time")))
    if partitions is None:
        return None
    reached = state.read("heard", batch_id).agg(F.count(F.lit(1)).alias("n"), F.min("log_time").alias("log_time")).first()
    return reached["log_time"] if reached["n"] >= partitions else None


def _live_match(spark: SparkSession, state: BatchState, batch_id: int, batch: DataFrame,
                visit_partitions: int | None) -> DataFrame:
    """As-of matches of one micro-batch's visits; stores the updated watchlist versions.

    Versions are those stored followed by the batch's changes in arrival order;
    each visit takes the version current at its log time.  Offsets marked in the
    state tell copies of earlier records.  ``batch`` holds both topics, as
    :func:`_live_stream` gives them, and is read once.
    """
    batch = batch.persist()
    records = new_records(state, batch_id, batch.where(F.col("kind") == "visit").select(*_VISIT), "seen_visits")
    log = new_records(state, batch_id, batch.where(F.col("kind") == "watchlist").select(*RECORD_COLUMNS), "seen_changes")
    batch.unpersist()
    visits = records.where(F.col("reason").isNull())
    changes = parse_watchlist(log).where(F.col("reason").isNull()).select(*_CHANGE_ENTRY)
    prev = state.latest_before("watchlist", batch_id)
    if prev is not None:
        changes = prev.select(*_CHANGE_ENTRY).unionByName(changes)
    changes = state.persist(changes)
    slowest = _slowest_partition(state, batch_id, records, visit_partitions)
    needed = changes if slowest is None else watchlist.changes_since(changes, slowest)
    state.write("watchlist", batch_id, needed)
    return joins.asof_join(visits, watchlist.versions(changes), row_bound=changes.count()).select(*_MATCHED)


def _live_stream(spark: SparkSession, visit_source: str | DataFrame, watchlist_source: str | DataFrame) -> DataFrame:
    """Decoded visits and the watchlist's records in one stream; ``kind`` tells them apart."""
    visits = _as_records(parse_visits(record_stream(spark, visit_source)).select(*_VISIT), "visit")
    changes = _as_records(record_stream(spark, watchlist_source), "watchlist")
    return visits.unionByName(changes, allowMissingColumns=True)


def live_watchlist_visits(spark: SparkSession, visit_source: str | DataFrame, watchlist_source: str | DataFrame,
                          out_dir: str, checkpoint_dir: str, available_now: bool = True,
                          visit_partitions: int | None = None) -> StreamingQuery:
    """Visits matched against a watchlist whose changes apply while the job runs.

    Matched visits are appended per micro-batch under ``out_dir/visits``; a
    later change never alters rows already written.

    A visit takes the entry that was current when it was logged, however many
    micro-batches its partition lags behind.  Replaced and deleted entries are
    therefore kept.  Give the visit topic's number of partitions as
    ``visit_partitions`` to keep them only until every partition is past them.
    """
    state = BatchState(spark, checkpoint_dir + "/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        matched = _live_match(spark, state, batch_id, batch, visit_partitions)
        (matched.select("kafka_partition", "kafka_offset", "person_id", "ts_ms", "location_key",
                        F.col("location.location_id").alias("location_id"),
                        F.col("location.name").alias("name"),
                        F.col("location.longitude").alias("longitude"),
                        F.col("location.latitude").alias("latitude"))
         .write.mode("overwrite").parquet(f"{out_dir}/visits/batch={batch_id}"))
        state.release()

    return _run(_live_stream(spark, visit_source, watchlist_source), handle, checkpoint_dir,
                available_now)


def location_alerts_live(spark: SparkSession, visit_source: str | DataFrame, watchlist_source: str | DataFrame,
                         out_dir: str, checkpoint_dir: str,
                         window_seconds: int = WINDOW_SECONDS, threshold: int = THRESHOLD,
                         available_now: bool = True, visit_partitions: int | None = None) -> StreamingQuery:
    """Closed-window alerts over visits matched as :func:`live_watchlist_visits` does."""
    state = BatchState(spark, checkpoint_dir + "/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        matched = state.persist(_live_match(spark, state, batch_id, batch, visit_partitions))
        alerts = advance_windows(spark, state, batch_id, matched, window_seconds, threshold,
                                 "person_id")
        _person_alerts(alerts).write.mode("overwrite").parquet(
            f"{out_dir}/alerts/batch={batch_id}")
        state.release()

    return _run(_live_stream(spark, visit_source, watchlist_source), handle, checkpoint_dir,
                available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs written under ``path`` (the ``batch`` column dropped)."""
    return spark.read.parquet(path).drop("batch")



def location_alerts_watermarked(spark: SparkSession, visit_source: str | DataFrame,
                                watchlist_table: DataFrame, out_dir: str, checkpoint_dir: str,
                                window_seconds: int = WINDOW_SECONDS,
                                threshold: int = THRESHOLD, grace_seconds: int = 0,
                                available_now: bool = True) -> StreamingQuery:
    """Alerts from Spark's own event-time watermark and windowed aggregation.

    A lower-latency alternative to :func:`location_alerts_stream`: matched
    visits (the watermark is set after the lookup, so only matched visits
    move the clock) are grouped by person and ``window(event_time, W)`` in
    append mode, and each window is written once the watermark passes its
    end.  The watermark advances between micro-batches, so a visit that is
    late relative to earlier visits of its own micro-batch is still counted;
    for the exact record-by-record rule use :func:`location_alerts_stream`.
    """
    table = joins.broadcast_if_small(watchlist_table.select(
        "location_key", joins.entry_struct().alias("location")))
    # one watermark per stream: re-landed copies are dropped by the set in each window
    visits = _valid_visits(record_stream(spark, visit_source))
    matched = visits.join(table, visits["location_id"] == table["location_key"], "inner")
    element = F.struct("log_time", "kafka_partition", "kafka_offset", "person_id", "location",
                       "ts_ms")
    windows = (matched.withWatermark("event_time", f"{int(grace_seconds)} seconds")
               .groupBy("person_id", F.window("event_time", f"{int(window_seconds)} seconds"))
               .agg(F.collect_set(element).alias("_elements")))
    ordered = F.sort_array("_elements")
    alerts = windows.where(F.size("_elements") > threshold).select(
        "person_id", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.size("_elements").cast("long").alias("visit_count"),
        F.transform(ordered, lambda e: F.struct(e["person_id"].alias("person_id"),
                                                e["location"].alias("location"),
                                                e["ts_ms"].alias("ts_ms"))).alias("visits"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir + "/alerts")
              .option("checkpointLocation", checkpoint_dir + "/query"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
