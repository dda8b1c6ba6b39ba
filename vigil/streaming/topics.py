"""Jobs from topic to topic: records stream in, keyed records stream out.

The input is a folder of landed record files or any stream with the same
columns, such as a broker topic.  The output goes to a micro-batch writer of
:mod:`vigil.sources.sinks`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import joins
from vigil.operators.scan import number_bucket
from vigil.operators.windows import event_clock, window_lists, with_window
from vigil.plans.alerts import encode_alerts
from vigil.plans.rewards import encode_rewards
from vigil.sources.decode import VISIT_COLUMNS, parse_orders, parse_visits, rejects
from vigil.sources.topics import ORDER_TOPIC
from vigil.streaming.alerts import THRESHOLD, WINDOW_SECONDS, closed_alerts_stream
from vigil.streaming.audit import StreamAudit
from vigil.streaming.rewards import add_rewards, valid_orders
from vigil.streaming.sources import record_stream
from vigil.streaming.state import BatchState, new_records

#: Writes the records of one micro-batch, given its number.
Writer = Callable[[DataFrame, int], None]

#: Width of the offset buckets that a partition's clock is scanned in.
_OFFSET_BUCKET = 100_000
_KEYED_VISIT = ["group", "kafka_partition", "kafka_offset", "person_id", "ts_ms", "location"]


def _run(records: DataFrame, write: Writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _advance_partitions(state: BatchState, batch_id: int, matched: DataFrame, window_seconds: int, threshold: int) -> DataFrame:
    """Run the close rules for one micro-batch, with a clock for each topic partition; return its alerts.

    ``matched`` holds one row per record with the columns ``_KEYED_VISIT``.  A visit whose
    window its partition's clock has passed is late and dropped.  The clock is scanned
    in buckets of offsets, so a partition's visits spread over many tasks.
    """
    clocked = event_clock(with_window(matched, window_seconds), ("kafka_partition",), order_by=("kafka_offset",),
                          bucket=number_bucket(F.col("kafka_offset"), _OFFSET_BUCKET))
    reached = matched.groupBy("kafka_partition").agg(F.max("ts_ms").alias("reached_ms"))
    before, clock = state.latest_before("clocks", batch_id), F.col("clock_ms")
    if before is not None:
        clocked = clocked.join(F.broadcast(before), "kafka_partition", "left")
        clock = F.greatest("clock_ms", "reached_ms")
        reached = before.unionByName(reached).groupBy("kafka_partition").agg(F.max("reached_ms").alias("reached_ms"))
    state.write("clocks", batch_id, reached)
    pending = clocked.where(clock.isNull() | (F.col("window_end_ms") > clock)).select(*_KEYED_VISIT, "window_end_ms")
    waiting = state.latest_before("open", batch_id)
    if waiting is not None:
        pending = waiting.unionByName(pending)
    pending = pending.join(F.broadcast(state.read("clocks", batch_id)), "kafka_partition")
    passed = F.col("window_end_ms") <= F.col("reached_ms")
    state.write("open", batch_id, pending.where(~passed).drop("reached_ms"))
    return window_lists(pending.where(passed).select(*_KEYED_VISIT), "group", window_seconds, min_count=threshold + 1,
                        order_by=("kafka_offset",))


def keyed_alert_topic_stream(spark: SparkSession, visits: str | DataFrame, watchlist_table: DataFrame, write: Writer,
                             checkpoint_dir: str, window_seconds: int = WINDOW_SECONDS, threshold: int = THRESHOLD,
                             available_now: bool = True) -> StreamingQuery:
    """Alerts of visits that match the watchlist, and are grouped, by their record key.

    A key stays in its partition, so every partition has a clock of its own, and one
    that lags behind the others loses nothing.  The clocks and the visits of open
    windows are kept per micro-batch.  The watchlist is fixed for the run.
    """
    state = BatchState(spark, checkpoint_dir + "/state")
    table = joins.broadcast_if_small(watchlist_table.select("location_key", joins.entry_struct().alias("location")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = new_records(state, batch_id, parse_visits(batch).select(*VISIT_COLUMNS, "reason"))
        valid = records.where(F.col("reason").isNull())
        group = F.struct("kafka_partition", F.col("record_key").alias("group_key"))
        matched = state.persist(valid.join(table, F.col("record_key") == F.col("location_key")).withColumn("group", group)
                                .select(*_KEYED_VISIT))
        alerts = _advance_partitions(state, batch_id, matched, window_seconds, threshold).select(
            "group.*", "window_start", F.col("first_person_id").alias("person_id"), "visits")
        write(encode_alerts(alerts, "group_key", others=("kafka_partition",)), batch_id)
        state.release()

    return _run(record_stream(spark, visits), handle, checkpoint_dir + "/query", available_now)


def location_alert_topic_stream(spark: SparkSession, visits: str | DataFrame, watchlist_table: DataFrame, write: Writer,
                                checkpoint_dir: str, available_now: bool = True,
                                audit: StreamAudit | None = None) -> StreamingQuery:
    """Each closed window's person alert as one record, keyed by person and window.

    ``audit`` gets the counts of each stage as job ``alerts``.
    """
    return closed_alerts_stream(spark, visits, watchlist_table, lambda alerts, batch_id: write(encode_alerts(alerts), batch_id),
                                checkpoint_dir, available_now=available_now, audit=audit)


def reward_topic_stream(spark: SparkSession, orders: str | DataFrame, write: Writer, write_rejects: Writer,
                        checkpoint_dir: str, available_now: bool = True,
                        audit: StreamAudit | None = None) -> StreamingQuery:
    """Each valid order's reward and the customer's total so far, keyed as the order was.

    Invalid orders go to ``write_rejects`` with the reason.  An order that comes late
    still counts, from then on.  ``audit`` gets the counts of records, rejects and
    rewards sent as job ``rewards``; records are rejects plus rewards, or some were lost.
    Each order is decoded once for both outputs.
    """
    state = BatchState(spark, checkpoint_dir + "/state")
    if audit:
        audit.start("rewards", "sent", ["sent"])
        audit.start("rewards", "rejects", ["records", "rejects"])

    def send(rewards: DataFrame, batch_id: int) -> None:
        records = encode_rewards(rewards)
        if not audit:
            return write(records, batch_id)
        records = records.persist()
        write(records, batch_id)
        audit.record("rewards", "sent", batch_id, {"sent": records})
        records.unpersist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # only a reject's text is sent on
        text = F.when(F.col("reason").isNotNull(), F.col("record_value"))
        parsed = new_records(state, batch_id, parse_orders(batch).withColumn("record_value", text))
        rejected = rejects(parsed, ORDER_TOPIC)
        write_rejects(rejected, batch_id)
        if audit:
            audit.record("rewards", "rejects", batch_id, {"records": parsed, "rejects": rejected})
        add_rewards(spark, state, batch_id, valid_orders(parsed), send)
        state.release()

    return _run(record_stream(spark, orders), handle, checkpoint_dir + "/query", available_now)
