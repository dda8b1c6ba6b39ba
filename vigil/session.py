"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or sinks put
them under the folder named by ``spark.checkpoint.dir``, which on a cluster
is a shared, fault-tolerant file system (falling back to the SQL warehouse
folder).  The library never picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  Timestamps are handled as UTC instants.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "vigil",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already set
    on the SparkContext).  When the session names none, the SQL warehouse
    folder (``spark.sql.warehouse.dir``), which a cluster shares as well, is
    used instead.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_vigil"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame ``checkpoint()`` at ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in a fresh work folder and read it back.

    Plans that consume an expensive input (decoded JSON) in several
    branches read the written table instead of decoding it again, and a
    lost executor only costs a re-read of that table, not the lineage.
    """
    path = new_work_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
