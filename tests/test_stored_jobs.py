"""Jobs that update a stored table, run again and run after the log has grown."""

import datetime as dt

from pyspark.sql import functions as F
from vigil.plans import alerts, rewards

CUT = rewards.DEFAULT_CUT
LATER = CUT + dt.timedelta(days=2)


def _logs(spark, folder, sf_small, until):
    for topic in ("order_log", "watchlist_log"):
        (spark.read.parquet(f"{sf_small}/{topic}.parquet").where(F.col("log_time") <= F.lit(until))
         .write.parquet(f"{folder}/{topic}.parquet"))
    return str(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stage_counts_with_an_empty_watchlist(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/visit_log.parquet").limit(200).write.parquet(f"{tmp_path}/visit_log.parquet")
    spark.read.parquet(f"{sf_small}/watchlist_log.parquet").limit(0).write.parquet(f"{tmp_path}/watchlist_log.parquet")
    counts = dict(map(tuple, alerts.alert_stage_counts(spark, str(tmp_path)).select("stage", "row_count").collect()))
    assert max(counts.values()) > 0 and min(counts.values()) == 0
