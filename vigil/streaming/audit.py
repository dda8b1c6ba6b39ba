"""How many records passed each stage of a running stream.

Every micro-batch stores its own row counts, in a folder of its own.  One that is
repeated after a failure replaces its first counts, so the sums neither double nor
miss anything, whenever the stream was stopped.  They can be read while it runs.

The counts are taken from the rows that the micro-batch keeps and writes, not from
accumulators, which would count a task twice if a lost executor makes it run again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "job string, stage string, row_count bigint"


class StreamAudit:
    """Row counts by job and stage under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _write(self, counts: DataFrame, job: str, query: str, batch: int) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/query={job}-{query}/batch={batch}")

    def start(self, job: str, query: str, stages: list[str]) -> None:
        """Name the stages that a query counts, so that each has a row from the start."""
        self._write(self.spark.createDataFrame([(job, stage, 0) for stage in stages], _SCHEMA), job, query, -1)

    def record(self, job: str, query: str, batch_id: int, stages: Mapping[str, DataFrame]) -> None:
        """Store the row count of each stage's part of one micro-batch."""
        counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(job).alias("job"), F.lit(stage).alias("stage"), "row_count")
                  for stage, rows in stages.items()]
        self._write(reduce(DataFrame.unionByName, counts), job, query, batch_id)

    def read(self) -> DataFrame:
        """``job, stage, row_count`` summed over all micro-batches so far."""
        return (self.spark.read.schema(_SCHEMA).parquet(self.path)
                .groupBy("job", "stage").agg(F.sum("row_count").alias("row_count")))
