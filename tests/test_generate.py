"""Generated topic records run through the same jobs as landed ones."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from vigil.plans import rewards
from vigil.sources.generate import generate_locations, generate_orders, generate_visits


def _land(spark, n_orders=600, persons=400):
    base = tempfile.mkdtemp(prefix="generated-")
    generate_orders(spark, n_orders).write.parquet(os.path.join(base, "order_log.parquet"))
    generate_locations(spark, 40).write.parquet(os.path.join(base, "watchlist_log.parquet"))
    generate_visits(spark, persons).write.parquet(os.path.join(base, "visit_log.parquet"))
    return base


def test_draws_do_not_depend_on_partitioning(spark):
    a = generate_orders(spark, 200).select("kafka_offset", "record_value")
    b = generate_orders(spark, 200).repartition(7).select("kafka_offset", "record_value")
    assert sorted(a.collect()) == sorted(b.collect())
    drawn = a.select(F.get_json_object("record_value", "$.customerId").cast("int").alias("c"))
    assert {r.c for r in drawn.distinct().collect()} == set(range(100, 106))
