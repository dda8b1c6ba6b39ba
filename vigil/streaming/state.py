"""Per-micro-batch state tables for ``foreachBatch`` jobs.

A job that needs exact record-order semantics (an event-time clock that
moves record by record, a lookup table that changes between records) keeps
its state as small tables written once per micro-batch under
``<root>/<name>/batch=<id>``.  Batch ``N`` reads the state of the latest
completed batch before it, so a batch that is replayed after a failure
reads the same state and overwrites the same outputs: results are written
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.joins import broadcast_if_small
from vigil.sources.topics import drop_copies

#: Most blocks of offsets, of 4 KB each, that are broadcast.
_BROADCAST_BLOCKS = 10_000


class BatchState:
    """State tables of a ``foreachBatch`` job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[int]] = {}
        self._persisted: list[DataFrame] = []

    def persist(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows``, which a micro-batch needs several times, until :meth:`release`."""
        self._persisted.append(rows.persist())
        return self._persisted[-1]

    def release(self) -> None:
        """Let go of what the micro-batch has persisted, at its end."""
        while self._persisted:
            self._persisted.pop().unpersist()

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _is_complete(self, name: str, batch_id: int) -> bool:
        fs, marker = self._fs(self._path(name, batch_id) + "/_SUCCESS")
        return fs.exists(marker)

    def _stored_batches(self, name: str) -> list[int]:
        fs, path = self._fs(f"{self.root}/{name}")
        if not fs.exists(path):
            return []
        labels = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted((int(x.split("=", 1)[1]) for x in labels if x.startswith("batch=")), reverse=True)

    def read(self, name: str, batch_id: int) -> DataFrame:
        """State ``name`` as ``batch_id`` left it."""
        return self.spark.read.parquet(self._path(name, batch_id))

    def latest_before(self, name: str, batch_id: int) -> DataFrame | None:
        """State ``name`` as the latest completed batch before ``batch_id`` left it.

        That is nearly always the batch just before; the others are only looked
        through if it has no state.
        """
        if batch_id > 0 and self._is_complete(name, batch_id - 1):
            return self.read(name, batch_id - 1)
        for earlier in self._stored_batches(name):
            if earlier < batch_id and self._is_complete(name, earlier):
                return self.read(name, earlier)
        return None

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write state ``name`` of ``batch_id`` (replacing a partial earlier attempt).

        A batch starts only when the one before is committed, so no batch will ever
        read what came before the state that this one continues.  Such states are
        removed if this run wrote them.
        """
        df.write.mode("overwrite").parquet(self._path(name, batch_id))
        written = self._written.setdefault(name, [])
        for old in sorted(b for b in written if b < batch_id)[:-1]:
            fs, path = self._fs(self._path(name, old))
            fs.delete(path, True)
            written.remove(old)
        if batch_id not in written:
            written.append(batch_id)


def new_records(state: BatchState, batch_id: int, records: DataFrame, name: str = "seen") -> DataFrame:
    """The records of a micro-batch that came in no earlier one, each once.

    They are persisted in ``state`` while their offsets are stored, so ``records`` are
    read only once.  Decode them first: then each is decoded once, and neither the removal
    of copies nor the persisted rows carry the records' texts.

    A partition may lag hours behind the others, so a record's age says nothing about
    whether it is a copy.  State ``name`` therefore marks every offset that has come:
    one bit each, in blocks of 32,768 offsets of a partition.
    """
    block, position = F.bitmap_bucket_number("kafka_offset"), F.bitmap_bit_position("kafka_offset")
    seen = state.latest_before(name, batch_id)
    once = drop_copies(records)
    if seen is not None:
        known = broadcast_if_small(seen.toDF("_partition", "_block", "_offsets"), _BROADCAST_BLOCKS)
        byte = F.conv(F.hex(F.substring("_offsets", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        came = F.getbit(byte, (position % 8).cast("int")) == 1
        once = once.join(known, (F.col("kafka_partition") == F.col("_partition")) & (block == F.col("_block")) & came, "left_anti")
    once = state.persist(once)
    marks = (once.groupBy("kafka_partition", block.alias("block"))
             .agg(F.bitmap_construct_agg(position).alias("offsets")))
    if seen is not None:
        marks = (seen.unionByName(marks).groupBy("kafka_partition", "block")
                 .agg(F.bitmap_or_agg("offsets").alias("offsets")))
    state.write(name, batch_id, marks)
    return once
