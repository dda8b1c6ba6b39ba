"""Order rewards: a tenth of every order, and each customer's running total.

Orders carry no event time; arrival order ``(log_time, kafka_partition,
kafka_offset)`` decides running totals.  Rewards are exact decimals: an
amount is ``decimal(18,4)``, a reward ``decimal(20,5)`` and a total
``decimal(30,5)``.

Running totals use the two-level scan of :mod:`vigil.operators.scan`, so a
customer with a large share of all orders is still summed by many tasks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.money import TOTAL_TYPE, order_reward
from vigil.functions.time import instant, utc_day
from vigil.operators.audit import Taps
from vigil.operators.scan import number_bucket, running_aggregate, time_bucket
from vigil.operators.tables import VersionedTable
from vigil.plans import ingest, inputs, sql_base
from vigil.session import materialize, new_work_dir
from vigil.sources.topics import ARRIVAL, ORDER_TOPIC, read_topic

#: Width of the log-time buckets running totals are scanned in.
TOTAL_BUCKET_SECONDS = 3600
#: Width of the offset buckets of per-partition totals.
OFFSET_BUCKET = 100_000
#: Default cut between a stored run and the orders after it.
DEFAULT_CUT = dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)

REWARD_COLUMNS = ["kafka_partition", "kafka_offset", "record_key", "customer_id", "rewards",
                  "total_rewards"]
BALANCE_COLUMNS = ["customer_id", "total_rewards", "orders", "last_log_time"]


def with_rewards(orders: DataFrame) -> DataFrame:
    """Add ``rewards`` = ``order_sum / 10``, exact."""
    return orders.withColumn("rewards", order_reward(F.col("order_sum")))


def running_rewards(orders: DataFrame, prior: DataFrame | None = None,
                    bucket_seconds: int = TOTAL_BUCKET_SECONDS) -> DataFrame:
    """Per order: ``rewards`` and the customer's ``total_rewards`` so far, with its log time.

    ``orders`` holds one row per record.  With ``prior`` (``customer_id,
    total_rewards``), totals continue from those balances.
    """
    rewarded = with_rewards(orders)
    totals = running_aggregate(
        rewarded, "rewards", "total_rewards", ["log_time", "kafka_partition", "kafka_offset"],
        time_bucket(F.col("log_time"), bucket_seconds), partition_by=["customer_id"],
        how="sum", inclusive=True)
    total = F.col("total_rewards").cast(TOTAL_TYPE)
    if prior is not None:
        totals = totals.join(prior.select("customer_id", F.col("total_rewards").alias("_prior")),
                             "customer_id", "left")
        total = (F.coalesce(F.col("_prior"), F.lit(0)) + total).cast(TOTAL_TYPE)
    return totals.withColumn("total_rewards", total).select(*REWARD_COLUMNS, "log_time")


def _write_rewards(spark: SparkSession, records: DataFrame,
                   out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the reward job on order records: ``(orders, rejects, rewards)`` as written."""
    orders, rejected = ingest.store_decoded(spark, records, ORDER_TOPIC, out_dir + "/orders")
    running_rewards(orders).write.mode("overwrite").parquet(out_dir + "/rewards")
    return orders, rejected, spark.read.parquet(out_dir + "/rewards")


def order_rewards(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per valid order: reward and the customer's running total.

    Writes the rewards, with the key of each order's record, to
    ``out_dir/rewards``, and the decoded orders to ``out_dir/orders``, where
    invalid records stand apart with the reason.
    """
    out_dir = out_dir or new_work_dir(spark, "order_rewards")
    return _write_rewards(spark, read_topic(spark, base, ORDER_TOPIC), out_dir)[2].select(
        *REWARD_COLUMNS)


def reward_stage_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rows, and sums of rewards, at each stage of one run of the reward job.

    Stages: ``landed`` rows, distinct ``records``, ``rejects``, ``rewards`` and
    customers' ``balances``.  Records are rejects plus rewards, and the last two
    amounts agree, or orders were lost or counted twice.
    """
    taps = Taps()
    landed = taps.tap(read_topic(spark, base, ORDER_TOPIC), "landed")
    orders, rejected, rewards = _write_rewards(
        spark, landed, out_dir or new_work_dir(spark, "reward_stage_counts"))
    last = rewards.groupBy("customer_id").agg(
        F.max_by("total_rewards", F.struct(*ARRIVAL)).alias("rewards"))
    invalid = rejected.count()

    def stage(name: str, table: DataFrame) -> tuple:
        amount = F.coalesce(F.sum("rewards"), F.lit(0)).cast(TOTAL_TYPE)
        return (name, *table.agg(F.count(F.lit(1)), amount).first())

    return spark.createDataFrame(
        [("landed", taps.counts()["landed"], None), ("records", orders.count() + invalid, None),
         ("rejects", invalid, None), stage("rewards", rewards), stage("balances", last)],
        "stage string, row_count bigint, amount decimal(30,5)")


def order_rewards_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """Rewards with totals kept per input partition and customer, in offset order.

    This is how a per-partition state store computes them: a customer whose
    orders arrive on several partitions gets one total per partition.
    """
    rewarded = with_rewards(materialize(spark, inputs.orders(spark, base), "orders"))
    totals = running_aggregate(
        rewarded, "rewards", "total_rewards", ["kafka_offset"],
        number_bucket(F.col("kafka_offset"), OFFSET_BUCKET),
        partition_by=["kafka_partition", "customer_id"], how="sum", inclusive=True)
    return totals.withColumn("total_rewards", F.col("total_rewards").cast(TOTAL_TYPE)).select(
        *REWARD_COLUMNS)


def balances(orders: DataFrame) -> DataFrame:
    """Per customer: exact total of rewards, order count, latest log time."""
    return with_rewards(orders).groupBy("customer_id").agg(
        F.sum("rewards").cast(TOTAL_TYPE).alias("total_rewards"),
        F.count(F.lit(1)).alias("orders"),
        F.max("log_time").alias("last_log_time"))


def reward_balances(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Current balance per customer, as of a log time (default: all orders)."""
    orders = inputs.orders(spark, base)
    if as_of is not None:
        orders = orders.where(F.col("log_time") <= F.lit(instant(as_of)))
    return balances(orders).select(*BALANCE_COLUMNS)


def merge_balances(stored: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Upsert a stored balance table with a batch of new orders.

    Customers with new orders get their total and count increased and their
    last log time moved; new customers are inserted; others stay.
    """
    batch = balances(new_orders).select(
        "customer_id", F.col("total_rewards").alias("_add"), F.col("orders").alias("_n"),
        F.col("last_log_time").alias("_last"))
    merged = stored.join(batch, "customer_id", "full_outer")
    return merged.select(
        "customer_id",
        (F.coalesce(F.col("total_rewards"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0)))
        .cast(TOTAL_TYPE).alias("total_rewards"),
        (F.coalesce(F.col("orders"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0)))
        .alias("orders"),
        F.greatest(F.col("last_log_time"), F.col("_last")).alias("last_log_time"))


def _commit_after(table: VersionedTable, merged: DataFrame, new_orders: DataFrame, cut) -> DataFrame:
    """Store ``merged``, the balances as of ``cut`` with ``new_orders``, as the next version."""
    last = new_orders.agg(F.max("log_time")).first()[0]
    end = cut if last is None else last.astimezone(cut.tzinfo)
    return table.commit(merged, f"order_log after {cut.isoformat()} up to {end.isoformat()}", end)


def reward_balances_merge(spark: SparkSession, base: str, store_dir: str, cut=None) -> DataFrame:
    """Upsert the stored balances with the orders logged after ``cut``.

    It starts from the version stored as of the cut, not from the latest, so a
    second run counts nothing twice and takes in what was logged since the first.
    """
    cut = instant(cut, DEFAULT_CUT)
    table = VersionedTable(spark, store_dir)
    new_orders = materialize(spark, inputs.orders(spark, base).where(
        F.col("log_time") > F.lit(cut)), "orders_after_cut")
    return _commit_after(table, merge_balances(table.read(cut), new_orders), new_orders, cut)


def order_rewards_incremental(spark: SparkSession, base: str, store_dir: str,
                              cut=None) -> DataFrame:
    """Rewards for orders logged after ``cut``, continuing stored balances.

    Reads the balance table stored at ``store_dir`` as of the cut, computes the
    rewards of the later orders with totals continuing from it, writes them, and
    stores the balances after them as a new version.  Running it again gives the
    same rows, and those of orders logged since.
    """
    cut = instant(cut, DEFAULT_CUT)
    table = VersionedTable(spark, store_dir)
    prior = table.read(cut)
    new_orders = materialize(spark, inputs.orders(spark, base).where(
        F.col("log_time") > F.lit(cut)), "orders_after_cut")
    out_dir = new_work_dir(spark, "order_rewards_incremental")
    running_rewards(new_orders, prior=prior).select(*REWARD_COLUMNS).write.mode(
        "overwrite").parquet(out_dir)
    _commit_after(table, merge_balances(prior, new_orders), new_orders, cut)
    return spark.read.parquet(out_dir)


def encode_rewards(rewards: DataFrame) -> DataFrame:
    """Rewards as output-topic records: the input key and a compact JSON value.

    The value is exactly ``{"customerId":100,"rewards":1.02000,
    "totalRewards":2.04000}``: no spaces, plain decimals with 5 places.
    """
    value = F.concat(
        F.lit('{"customerId":'), F.col("customer_id").cast("string"),
        F.lit(',"rewards":'), F.col("rewards").cast("string"),
        F.lit(',"totalRewards":'), F.col("total_rewards").cast("string"), F.lit("}"))
    return rewards.select("kafka_partition", "kafka_offset", "record_key", value.alias("record_value"))


def reward_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All order rewards as output-topic records, written to a topic-shaped folder."""
    records = encode_rewards(order_rewards(spark, base))
    out_dir = out_dir or new_work_dir(spark, "reward_records")
    records.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def customer_daily_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and UTC day of log time: orders, rewards, closing balance.

    Days are aggregated first; the closing balance is then a running sum over
    a customer's days, a window whose size is the number of days.
    """
    daily = with_rewards(inputs.orders(spark, base)).groupBy(
        "customer_id", utc_day(F.col("log_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("rewards").cast(TOTAL_TYPE).alias("day_rewards"))
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("closing_total", F.sum("day_rewards").over(w).cast(TOTAL_TYPE))


def top_reward_customers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest balances (ties by smaller id).

    ``orderBy().limit(k)`` keeps a top-k per task before one small merge;
    ranks are numbered over those ``k`` rows only.
    """
    top = (balances(inputs.orders(spark, base))
           .orderBy(F.col("total_rewards").desc(), F.col("customer_id").asc()).limit(k))
    w = Window.orderBy(F.col("total_rewards").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "total_rewards")


def repeat_order_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Orders of a customer that earned rewards more than once, with the excess.

    The excess is what all rewards of the order id add up to beyond the first
    one in arrival order.  Refunds keep their sign, so it may be negative.
    """
    orders = with_rewards(inputs.orders(spark, base)).where(F.col("order_id").isNotNull())
    repeats = orders.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min_by("rewards", F.struct(*ARRIVAL)).alias("first_rewards"),
        F.sum("rewards").cast(TOTAL_TYPE).alias("total_rewards")).where(F.col("orders") > 1)
    return repeats.withColumn(
        "excess_rewards", (F.col("total_rewards") - F.col("first_rewards")).cast(TOTAL_TYPE))


def reward_anomalies(spark: SparkSession, base: str, multiple: int = 3, trailing_days: int = 7,
                     min_days: int = 3) -> DataFrame:
    """Days on which a customer's rewards exceed a multiple of its recent median.

    The baseline is the exact median over the customer's days with orders among
    the ``trailing_days`` before; customers with fewer than ``min_days`` such
    days are not judged.  The window holds one row per customer and day.
    """
    day_number = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    recent = (Window.partitionBy("customer_id").orderBy(day_number)
              .rangeBetween(-trailing_days, -1))
    history = F.sort_array(F.collect_list("day_rewards").over(recent))
    days = customer_daily_rewards(spark, base).withColumn("history", history).withColumn(
        "baseline_days", F.size("history").cast("long")).where(F.col("baseline_days") >= min_days)
    middle = F.expr("history[int((baseline_days - 1) div 2)] + history[int(baseline_days div 2)]")
    judged = days.withColumn("baseline", (middle * F.lit(Decimal("0.5"))).cast("decimal(31,6)"))
    return judged.where((F.col("baseline") > 0)
                        & (F.col("day_rewards") > F.col("baseline") * multiple)).select(
        "customer_id", "day", "day_rewards", "baseline", "baseline_days")


# -- reference SQL (DuckDB) ---------------------------------------------------

_RUNNING = """CAST(sum(rewards) OVER (PARTITION BY customer_id
                 ORDER BY log_time, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(30, 5))"""

ORDER_REWARDS_SQL = "WITH " + sql_base.ORDERS_CTES + f"""
SELECT kafka_partition, kafka_offset, record_key, customer_id, rewards,
       {_RUNNING} AS total_rewards
FROM orders"""

ORDER_REWARDS_PARTITIONED_SQL = "WITH " + sql_base.ORDERS_CTES + """
SELECT kafka_partition, kafka_offset, record_key, customer_id, rewards,
       CAST(sum(rewards) OVER (PARTITION BY kafka_partition, customer_id ORDER BY kafka_offset
                               ROWS UNBOUNDED PRECEDING) AS DECIMAL(30, 5)) AS total_rewards
FROM orders"""

ORDER_REWARDS_INCREMENTAL_SQL = "WITH " + sql_base.ORDERS_CTES + f"""
SELECT kafka_partition, kafka_offset, record_key, customer_id, rewards,
       {_RUNNING} AS total_rewards
FROM orders QUALIFY log_time > TIMESTAMP '2026-03-05 00:00:00'"""

REWARD_BALANCES_SQL = "WITH " + sql_base.ORDERS_CTES + """
SELECT customer_id, CAST(sum(rewards) AS DECIMAL(30, 5)) AS total_rewards, count(*) AS orders,
       max(log_time) AS last_log_time
FROM orders GROUP BY customer_id"""

REWARD_BALANCES_MERGE_SQL = REWARD_BALANCES_SQL

REWARD_RECORDS_SQL = "WITH " + sql_base.ORDERS_CTES + f""",
r AS (SELECT kafka_partition, kafka_offset, record_key, customer_id, rewards,
             {_RUNNING} AS total_rewards FROM orders)
SELECT kafka_partition, kafka_offset, record_key,
       '{{"customerId":' || customer_id || ',"rewards":' || CAST(rewards AS VARCHAR)
       || ',"totalRewards":' || CAST(total_rewards AS VARCHAR) || '}}' AS record_value
FROM r"""

CUSTOMER_DAILY_REWARDS_SQL = "WITH " + sql_base.ORDERS_CTES + """,
daily AS (
  SELECT customer_id, CAST(log_time AS DATE) AS day, count(*) AS orders,
         CAST(sum(rewards) AS DECIMAL(30, 5)) AS day_rewards
  FROM orders GROUP BY ALL)
SELECT customer_id, day, orders, day_rewards,
       CAST(sum(day_rewards) OVER (PARTITION BY customer_id ORDER BY day
                                   ROWS UNBOUNDED PRECEDING) AS DECIMAL(30, 5)) AS closing_total
FROM daily"""

TOP_REWARD_CUSTOMERS_SQL = "WITH " + sql_base.ORDERS_CTES + """,
b AS (SELECT customer_id, CAST(sum(rewards) AS DECIMAL(30, 5)) AS total_rewards
      FROM orders GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_rewards DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_rewards
FROM b QUALIFY rank <= 10"""

REWARD_STAGE_COUNTS_SQL = "WITH " + sql_base.ORDERS_CTES + """
SELECT 'landed' AS stage, count(*) AS row_count, CAST(NULL AS DECIMAL(30, 5)) AS amount FROM order_log
UNION ALL SELECT 'records', count(*), NULL FROM order_rec
UNION ALL SELECT 'rejects', count(*), NULL FROM order_parsed WHERE reason IS NOT NULL
UNION ALL SELECT 'rewards', count(*), CAST(coalesce(sum(rewards), 0) AS DECIMAL(30, 5)) FROM orders
UNION ALL SELECT 'balances', count(DISTINCT customer_id),
                 CAST(coalesce(sum(rewards), 0) AS DECIMAL(30, 5)) FROM orders"""

REPEAT_ORDER_REWARDS_SQL = "WITH " + sql_base.ORDERS_CTES + """,
r AS (SELECT customer_id, order_id, count(*) AS orders,
             arg_min(rewards, struct_pack(a := log_time, b := kafka_partition, c := kafka_offset))
               AS first_rewards,
             CAST(sum(rewards) AS DECIMAL(30, 5)) AS total_rewards
      FROM orders WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT *, CAST(total_rewards - first_rewards AS DECIMAL(30, 5)) AS excess_rewards FROM r"""

REWARD_ANOMALIES_SQL = "WITH " + sql_base.ORDERS_CTES + """,
daily AS (
  SELECT customer_id, CAST(log_time AS DATE) AS day, CAST(sum(rewards) AS DECIMAL(30, 5)) AS day_rewards
  FROM orders GROUP BY 1, 2),
past AS (
  SELECT d.customer_id, d.day, d.day_rewards, list_sort(list(p.day_rewards)) AS h,
         count(*) AS baseline_days
  FROM daily d JOIN daily p ON p.customer_id = d.customer_id AND p.day < d.day AND p.day >= d.day - 7
  GROUP BY ALL),
judged AS (
  SELECT *, CAST((h[(baseline_days + 1) // 2] + h[baseline_days // 2 + 1]) * 0.5 AS DECIMAL(31, 6))
              AS baseline
  FROM past WHERE baseline_days >= 3)
SELECT customer_id, day, day_rewards, baseline, baseline_days
FROM judged WHERE baseline > 0 AND day_rewards > 3 * baseline"""
