"""Sinks for keyed records: a topic-shaped folder or a broker topic.

Records have ``record_key`` and ``record_value`` columns (strings or
binary) and may have others.  A failed write fails the job; nothing is
retried silently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_folder(path: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that adds records to ``path/topic=<topic>``.

    Each micro-batch has a folder of its own, so one that is repeated after a
    failure replaces what its first attempt left, and no record stands twice.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{path}/topic={topic}/batch={batch_id}")
    return write


def read_topic_folder(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """All records that :func:`topic_folder` has written for ``topic``."""
    return spark.read.parquet(f"{path}/topic={topic}").drop("batch")


def kafka_topic(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer to a broker topic (needs the Kafka connector on the classpath).

    A micro-batch that is repeated after a failure sends its records again, with
    the same keys and values.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        (records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    return write
