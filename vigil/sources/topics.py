"""Landed broker topics.

Each topic is landed as a table of broker records::

    kafka_partition int, kafka_offset long, log_time timestamp,
    record_key string, record_value string

``(kafka_partition, kafka_offset)`` names one broker record; a landing
connector may write a record more than once, always with identical
columns.  Arrival order across partitions is
``(log_time, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VISIT_TOPIC = "visit_log"
ORDER_TOPIC = "order_log"
WATCHLIST_TOPIC = "watchlist_log"
TOPICS = (VISIT_TOPIC, ORDER_TOPIC, WATCHLIST_TOPIC)

#: Identity of a broker record.
RECORD_ID = ["kafka_partition", "kafka_offset"]
#: Arrival order across partitions.
ARRIVAL = ["log_time", "kafka_partition", "kafka_offset"]

#: Bytes of landed files per partition when a scan is spread over the cores.
SPREAD_BYTES = 1 << 20

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "log_time", "record_key", "record_value"]
RECORD_SCHEMA = ("kafka_partition int, kafka_offset bigint, log_time timestamp, "
                 "record_key string, record_value string")


def topic_path(base: str, topic: str) -> str:
    """Location of a landed topic table below ``base``."""
    return f"{base.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, base: str, topic: str, spread: bool = True) -> DataFrame:
    """Read one landed topic with its fixed record layout.

    Decoding JSON values is the costly part of every job.  When the files
    give fewer scan partitions than their size warrants (a few large row
    groups), the records are hash-partitioned on their record id, about one
    partition per ``SPREAD_BYTES`` of files and at most one per core, so that
    all cores decode; that partitioning also serves the later removal of
    re-landed copies, which then needs no shuffle of its own.  Large inputs
    already have enough splits, and tiny ones are not worth a shuffle; both
    are read as they are.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(topic_path(base, topic))
    if spread:
        size = records._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        wanted = min(spark.sparkContext.defaultParallelism,
                     max(1, -(-int(str(size)) // SPREAD_BYTES)))
        if records.rdd.getNumPartitions() < wanted:
            records = records.repartition(wanted, *RECORD_ID)
    return records


def drop_copies(rows: DataFrame) -> DataFrame:
    """One row per broker record: drop re-landed copies.

    Copies of a record agree in every column (and so do rows decoded from
    them), so removing rows equal in all columns is the same as keeping one
    row per ``(kafka_partition, kafka_offset)``; it runs as a hash
    aggregate, and records spread by :func:`read_topic` are already
    partitioned for it.  Producer re-sends have new offsets and are all kept.
    """
    return rows.distinct()


def distinct_records(records: DataFrame) -> DataFrame:
    """The distinct broker records of a landed topic."""
    return drop_copies(records)


def arrival_key(prefix: str = "") -> Column:
    """A struct that sorts records in arrival order."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL])
