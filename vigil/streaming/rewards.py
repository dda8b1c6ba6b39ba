"""Streaming order rewards and reward balances.

``order_rewards_stream`` sums each micro-batch with the two-level scan of the
batch job and keeps the customers' balances for the next one: every order
yields one row when it arrives, totals never expire, and a restart from the
checkpoint continues exactly where the last committed micro-batch ended.
``reward_balances_stream`` is a streaming aggregation in update mode whose
changed rows are upserted into a stored balance table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.money import TOTAL_TYPE, order_reward
from vigil.operators.tables import VersionedTable
from vigil.plans.rewards import REWARD_COLUMNS, merge_balances, running_rewards
from vigil.sources.decode import parse_orders, rejects
from vigil.sources.topics import ORDER_TOPIC, drop_copies
from vigil.streaming.sources import record_stream, without_copies
from vigil.streaming.state import BatchState

_NO_BALANCES = "customer_id bigint, total_rewards decimal(30,5), orders bigint, last_log_time timestamp"


def valid_orders(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "log_time", "record_key", "order_id", "customer_id", "order_sum")


def add_rewards(spark: SparkSession, state: BatchState, batch_id: int, orders: DataFrame,
                write: Callable[[DataFrame, int], None]) -> None:
    """Hand the rewards of one micro-batch's valid orders to ``write`` and store the new balances."""
    prior = state.latest_before("customers", batch_id)
    if prior is None:
        prior = spark.createDataFrame([], _NO_BALANCES)
    write(running_rewards(orders, prior=prior).select(*REWARD_COLUMNS), batch_id)
    state.write("customers", batch_id, merge_balances(prior, orders))


def rewards_stream(spark: SparkSession, orders: DataFrame, write: Callable[[DataFrame, int], None],
                   checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Hand the rewards of each micro-batch of parsed orders to ``write``, with its number.

    Totals continue from the balances that the micro-batch before left.  An order that
    comes late, from a partition behind the others, counts when it comes.
    """
    state = BatchState(spark, checkpoint_dir + "/balances")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        add_rewards(spark, state, batch_id, batch, write)
        batch.unpersist()

    writer = valid_orders(orders).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def order_rewards_stream(spark: SparkSession, source_dir: str | DataFrame, out_dir: str,
                         checkpoint_dir: str, available_now: bool = True
                         ) -> list[StreamingQuery]:
    """Start the rewards query and its rejects query over a landed order stream.

    Rewards are written to ``out_dir/rewards``, a folder per micro-batch, keyed
    by the input record key; invalid records go to ``out_dir/rejects``.  With ``available_now``
    both queries process what is available and are awaited.
    """
    def write(rewards: DataFrame, batch_id: int) -> None:
        rewards.write.mode("overwrite").parquet(f"{out_dir}/rewards/batch={batch_id}")

    queries = [
        rewards_stream(spark, parse_orders(without_copies(record_stream(spark, source_dir))), write,
                       f"{checkpoint_dir}/rewards", available_now),
        _start(rejects(parse_orders(without_copies(record_stream(spark, source_dir))), ORDER_TOPIC),
               f"{out_dir}/rejects", f"{checkpoint_dir}/rejects", available_now),
    ]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def reward_balances_stream(spark: SparkSession, source_dir: str | DataFrame, table_dir: str,
                           checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the balance table at ``table_dir`` from a landed order stream.

    A streaming aggregation per customer runs in update mode; each
    micro-batch's changed rows are upserted into the stored table, and the
    micro-batch id is recorded so a replayed batch is not applied twice.
    """
    parsed = parse_orders(without_copies(record_stream(spark, source_dir)))
    valid = parsed.where(F.col("reason").isNull()).withColumn(
        "rewards", order_reward(F.col("order_sum")))
    balances = valid.groupBy("customer_id").agg(
        F.sum("rewards").cast(TOTAL_TYPE).alias("total_rewards"),
        F.count(F.lit(1)).alias("orders"),
        F.max("log_time").alias("last_log_time"))
    table = VersionedTable(spark, table_dir)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        tag = f"micro-batch {batch_id}"
        if table.has_applied(tag):
            return
        if table.current_version() is None:
            merged = changed
        else:
            merged = table.read().join(changed.select("customer_id"), "customer_id",
                                       "left_anti").unionByName(changed)
        table.commit(merged, tag)

    writer = (balances.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def order_rewards_stream_by_batch(spark: SparkSession, source_dir: str | DataFrame, out_dir: str,
                                  table_dir: str, checkpoint_dir: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Per-order rewards together with a balance table for readers.

    As :func:`order_rewards_stream`, but every micro-batch continues from the
    balance table at ``table_dir``, writes them under ``out_dir/rewards/batch=<id>`` and then
    upserts the balances, recording the micro-batch id.  A replayed batch
    whose balances were already recorded is skipped; one that was not is
    recomputed from the same balances and overwrites its own output.  Each
    micro-batch rewrites the balance table, so micro-batches should be large.
    """
    orders = valid_orders(parse_orders(without_copies(record_stream(spark, source_dir))))
    table = VersionedTable(spark, table_dir)
    empty = spark.createDataFrame([], _NO_BALANCES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"micro-batch {batch_id}"
        if table.has_applied(tag):
            return
        batch = drop_copies(batch).persist()
        prior = table.read() if table.current_version() is not None else empty
        (running_rewards(batch, prior=prior).select(*REWARD_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/rewards/batch={batch_id}"))
        table.commit(merge_balances(prior, batch), tag)
        batch.unpersist()

    writer = orders.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
