"""Streaming sources of landed topic records.

A landing connector writes a topic as files, each holding the records of a
stretch of arrival order; a file stream over that folder replays the topic
in order, one or more files per micro-batch.  With a broker connector on
the classpath, ``spark.readStream.format("kafka")`` gives the same columns
after a projection (``partition``, ``offset``, ``timestamp``, ``key`` and
``value`` cast to strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.topics import RECORD_SCHEMA


def topic_stream(spark: SparkSession, source_dir: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the landed record files under ``source_dir`` in file order."""
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def record_stream(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """``source`` itself if it streams records already, else the files landed in that folder."""
    return topic_stream(spark, source) if isinstance(source, str) else source


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a broker topic with the landed record columns (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("log_time"), F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"))


def without_copies(records: DataFrame) -> DataFrame:
    """Drop re-landed copies of a record (same partition and offset) in a stream.

    Age says nothing about copies: a partition may lag hours behind the others, and
    its records still come for the first time.  So the state keeps the partition and
    offset of every record, a few bytes each, which a RocksDB state store holds on
    disk.  A broker repeats no offset; its streams do without this.
    """
    return records.dropDuplicates(["kafka_partition", "kafka_offset"])
