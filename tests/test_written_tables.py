"""What the jobs write beside the rows they return."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.functions.keys import windowed_key_parts
from vigil.plans import alerts, ingest, rewards


def _rows(df, *columns):
    return sorted(df.select(*columns).collect(), key=repr)


def test_order_rewards_sets_invalid_records_apart(spark, sf_medium, tmp_path):
    out = str(tmp_path / "out")
    returned = rewards.order_rewards(spark, sf_medium, out)
    assert _rows(spark.read.parquet(out + "/rewards"), *returned.columns) == _rows(returned, "*")
    columns = ["kafka_partition", "kafka_offset", "record_value", "reason"]
    expected = ingest.all_rejects(spark, sf_medium).where("topic = 'order_log'")
    assert not expected.isEmpty()
    assert _rows(spark.read.parquet(out + "/orders/status=rejected"), *columns) == _rows(expected, *columns)


def test_closed_alerts_keep_late_visits_apart(spark, sf_medium, tmp_path):
    out = str(tmp_path / "out")
    returned = alerts.location_alerts_closed(spark, sf_medium, out_dir=out)
    late = spark.read.parquet(out + "/visits/late=true")
    columns = ["kafka_partition", "kafka_offset", "clock_ms"]
    assert _rows(late, *columns) == _rows(alerts.late_visits(spark, sf_medium), *columns)
    key, start = windowed_key_parts(F.col("alert_key"))
    keys = spark.read.parquet(out + "/alerts").select(key.alias("k"), start.alias("s"))
    assert _rows(keys, "k", "s") == _rows(returned.select(
        F.col("person_id").alias("k"), F.unix_millis("window_start").alias("s")), "k", "s")
