"""Contact tracing from watched locations, and per-partition stream clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import window_start_ms
from vigil.operators.graph import connected_components
from vigil.operators.scan import number_bucket
from vigil.operators.windows import close_rules
from vigil.plans import inputs, sql_base
from vigil.session import ensure_checkpoint_dir, materialize
from vigil.sources.decode import parse_visits
from vigil.sources.topics import RECORD_ID, VISIT_TOPIC, drop_copies, read_topic

#: Window size (seconds) of a co-visit.
CO_VISIT_WINDOW_SECONDS = 60
#: Width of the offset buckets the per-partition clock is scanned in.
OFFSET_BUCKET = 100_000


def co_visit_links(spark: SparkSession, base: str,
                   window_seconds: int = CO_VISIT_WINDOW_SECONDS) -> DataFrame:
    """Edges ``u, v`` that connect the people of every (location, window) group.

    Everyone present at a watched location within one window is linked to
    the group's least person id, a star that connects the group exactly as
    all its pairs would, without emitting the pairs.  Both sides of the join
    grow with the visits, so neither is broadcast.
    """
    present = materialize(spark, inputs.matched_visits(spark, base, dedupe=False)
                          .select("location_key", "person_id",
                                  window_start_ms(F.col("ts_ms"), window_seconds).alias("ws"))
                          .distinct(), "co_visits")
    leaders = present.groupBy("location_key", "ws").agg(
        F.min("person_id").alias("leader"), F.count("person_id").alias("people"))
    return (present.join(leaders.where(F.col("people") > 1).hint("merge"), ["location_key", "ws"])
            .where(F.col("person_id") != F.col("leader"))
            .select(F.col("person_id").alias("u"), F.col("leader").alias("v")))


def contact_clusters(spark: SparkSession, base: str,
                     window_seconds: int = CO_VISIT_WINDOW_SECONDS) -> DataFrame:
    """People linked by chains of co-visits: component id (least person id) and size."""
    ensure_checkpoint_dir(spark)
    comps = connected_components(co_visit_links(spark, base, window_seconds))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes.hint("merge"), "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("cluster_id"),
        "cluster_size")


def partition_stream_time(spark: SparkSession, base: str, window_seconds: int = 60,
                          offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per visit topic partition: volume, event-time clock and late visits.

    Each partition's valid visits are walked in offset order; a visit is late
    when its window ended by the largest event time seen before it in that
    partition.  The walk is the two-level scan, bucketed by offset.
    """
    records = materialize(spark, drop_copies(parse_visits(read_topic(spark, base, VISIT_TOPIC)).select(
        *RECORD_ID, "ts_ms", F.col("reason").isNull().alias("valid"))), "visits")
    volume = records.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("records"))
    clocked = close_rules(records.where("valid"), window_seconds, partition_by=("kafka_partition",),
                          order_by=("kafka_offset",),
                          bucket=number_bucket(F.col("kafka_offset"), offset_bucket))
    stats = clocked.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("valid_visits"),
        F.max("ts_ms").alias("max_ts_ms"),
        F.sum(F.col("late").cast("long")).alias("late_visits"))
    return volume.join(stats, "kafka_partition", "left").select(
        "kafka_partition", "records",
        F.coalesce(F.col("valid_visits"), F.lit(0)).alias("valid_visits"),
        "max_ts_ms", F.coalesce(F.col("late_visits"), F.lit(0)).alias("late_visits"))


def location_alerts_partition_clock(spark: SparkSession, base: str,
                                    window_seconds: int = 60, threshold: int = 2,
                                    partitions: int | None = None) -> DataFrame:
    """Alerts with late drops decided per internal shuffle partition.

    A stream processor that re-keys visits by person writes them to a
    repartition topic; each of its partitions keeps its own event-time
    clock.  Here a matched visit goes to partition ``pmod(hash(person_id),
    partitions)`` (default: as many as the visit topic has) and is late when
    its window ended by that partition's clock; windows close on the same
    clock.  Output columns are those of the closed-window alerts plus
    ``clock_partition``.
    """
    from vigil.plans.alerts import ALERT_COLUMNS, alerts_from_closed
    matched = materialize(spark, inputs.matched_visits(spark, base, dedupe=True), "matched")
    if partitions is None:
        partitions = (read_topic(spark, base, VISIT_TOPIC)
                      .agg(F.countDistinct("kafka_partition")).first()[0]) or 1
    keyed = matched.withColumn(
        "clock_partition", F.pmod(F.hash("person_id"), F.lit(int(partitions))))
    closed = close_rules(keyed, window_seconds, partition_by=("clock_partition",))
    alerts = alerts_from_closed(closed, window_seconds, threshold)
    part = F.pmod(F.hash("person_id"), F.lit(int(partitions))).alias("clock_partition")
    return alerts.select(*ALERT_COLUMNS, part)


# -- reference SQL (DuckDB) ---------------------------------------------------

PARTITION_STREAM_TIME_SQL = "WITH " + sql_base.VISITS_CTES + """,
clocked AS (
  SELECT kafka_partition, ts_ms,
         max(ts_ms) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
  FROM visits),
stats AS (
  SELECT kafka_partition, count(*) AS valid_visits, max(ts_ms) AS max_ts_ms,
         count(*) FILTER (WHERE ts_ms - ts_ms % 60000 + 60000 <= clock_ms) AS late_visits
  FROM clocked GROUP BY 1),
vol AS (SELECT kafka_partition, count(*) AS records FROM visit_rec GROUP BY 1)
SELECT v.kafka_partition, v.records, coalesce(s.valid_visits, 0) AS valid_visits, s.max_ts_ms,
       coalesce(s.late_visits, 0) AS late_visits
FROM vol v LEFT JOIN stats s USING (kafka_partition)"""
