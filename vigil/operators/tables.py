"""A stored table with numbered versions and a log of applied batches.

Merges (upserts and deletes) are written as a new version folder and then
recorded, so a reader always sees a complete version, a failed merge leaves
the previous version current, and a batch whose id is already recorded is
not applied twice.  Versions are plain Parquet folders on the shared file
system; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, batch_id string, as_of timestamp"


class VersionedTable:
    """Numbered Parquet versions under ``root`` plus an applied-batch log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf).exists(hpath)

    def _log(self) -> DataFrame | None:
        path = self.root + "/_batches"
        if not self._exists(path):
            return None
        return self.spark.read.schema(_LOG_SCHEMA).parquet(path)

    def current_version(self, as_of: dt.datetime | None = None) -> int | None:
        """The latest version, or the latest that holds nothing later than ``as_of``."""
        log = self._log()
        if log is None:
            return None
        if as_of is not None:
            log = log.where(F.col("as_of") <= F.lit(as_of))
        row = log.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def has_applied(self, batch_id: str) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def read(self, as_of: dt.datetime | None = None) -> DataFrame:
        version = self.current_version(as_of)
        if version is None:
            raise FileNotFoundError(f"no stored version under {self.root}" + (f" as of {as_of}" if as_of else ""))
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def commit(self, df: DataFrame, batch_id: str, as_of: dt.datetime | None = None) -> DataFrame:
        """Write ``df`` as the next version and record ``batch_id``.

        ``as_of`` is the log time up to which the version holds all records.
        """
        version = (self.current_version() or 0) + 1
        path = f"{self.root}/v={version}"
        df.write.mode("overwrite").parquet(path)
        entry = self.spark.createDataFrame([(version, batch_id, as_of)], _LOG_SCHEMA)
        entry.write.mode("append").parquet(self.root + "/_batches")
        return self.spark.read.parquet(path)
