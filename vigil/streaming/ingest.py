"""Continuous ingestion of the visit topic into a typed table and a rejects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.sources.decode import VISIT_COLUMNS, parse_visits, rejects
from vigil.sources.topics import VISIT_TOPIC
from vigil.streaming.sources import record_stream, without_copies


def visit_ingest_stream(spark: SparkSession, source_dir: str | DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Split a landed visit stream into ``out_dir/typed`` and ``out_dir/rejects``.

    Re-landed copies are dropped, first deliveries of any age are kept; each micro-batch writes its own folder in both tables, so a replayed
    batch replaces its earlier attempt and every record lands once.
    """
    parsed = parse_visits(without_copies(record_stream(spark, source_dir))).drop("_v")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("reason").isNull()).select(*VISIT_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/typed/batch={batch_id}"))
        (rejects(batch, VISIT_TOPIC)
         .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}"))
        batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
