"""The watchlist table maintained continuously from its changelog stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import watchlist
from vigil.operators.tables import VersionedTable
from vigil.sources.decode import parse_watchlist, WATCHLIST_COLUMNS
from vigil.sources.topics import drop_copies
from vigil.streaming.sources import record_stream, without_copies


def watchlist_table_stream(spark: SparkSession, source_dir: str | DataFrame, table_dir: str,
                           checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of watchlist changes to the table at ``table_dir``.

    Per key the batch's last change decides (an upsert replaces the row, a
    delete removes it); the micro-batch id is recorded with the new table
    version, so a replayed batch is not applied twice.
    """
    changes = (parse_watchlist(without_copies(record_stream(spark, source_dir)))
               .where(F.col("reason").isNull()).select(*WATCHLIST_COLUMNS))
    table = VersionedTable(spark, table_dir)
    empty = spark.createDataFrame(
        [], "location_key string, location_id string, name string, longitude double, "
            "latitude double, updated_at timestamp")

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"micro-batch {batch_id}"
        if table.has_applied(tag):
            return
        stored = table.read() if table.current_version() is not None else empty
        table.commit(watchlist.merge(stored, drop_copies(batch)), tag)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
