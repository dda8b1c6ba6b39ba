"""Synthetic topic records for load tests and demos.

Generates landed records (``kafka_partition, kafka_offset, log_time,
record_key, record_value``) for the three topics with ``spark.range``, so
any volume is produced in parallel and the same jobs read it as they read
real landings.  Random draws are a hash of ``(seed, field, row id)``, so a
row's values do not depend on how the range is partitioned; ids and
coordinates are drawn from 100..105, both ends included, which repeats
order and customer ids and gives 36 possible places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.geo import location_id

#: Smallest and largest value of a draw.
DRAW_LOW, DRAW_HIGH = 100, 105
#: The fixed order amount and place name of generated records.
ORDER_AMOUNT = "10.2"
PLACE_NAME = "test"
DEFAULT_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def draw(seed: int, field: str, row: Column) -> Column:
    """A uniform integer in ``DRAW_LOW..DRAW_HIGH`` from ``(seed, field, row)``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    value = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.lit(DRAW_LOW) + F.pmod(value, F.lit(DRAW_HIGH - DRAW_LOW + 1))


def _records(rows: DataFrame, key: Column, value: Column, time: Column,
             partitions: int) -> DataFrame:
    return rows.select(
        F.pmod(F.hash(key), F.lit(partitions)).cast("int").alias("kafka_partition"),
        F.col("id").alias("kafka_offset"),
        time.alias("log_time"),
        key.alias("record_key"),
        value.alias("record_value"))


def _time(start: dt.datetime, every_ms: int) -> Column:
    return F.timestamp_millis(F.lit(int(start.timestamp() * 1000)) + F.col("id") * every_ms)


def generate_orders(spark: SparkSession, n: int, seed: int = 1, every_ms: int = 5000,
                    start: dt.datetime = DEFAULT_START, partitions: int = 4) -> DataFrame:
    """``n`` orders of a fixed amount with drawn order and customer ids, keyed by customer."""
    rows = spark.range(n).select(
        "id", draw(seed, "orderId", F.col("id")).alias("o"),
        draw(seed, "customerId", F.col("id")).alias("c"))
    value = F.to_json(F.struct(F.col("o").alias("orderId"), F.col("c").alias("customerId"),
                               F.lit(ORDER_AMOUNT).cast("decimal(18,1)").alias("orderSum")))
    return _records(rows, F.col("c").cast("string"), value, _time(start, every_ms), partitions)


def generate_locations(spark: SparkSession, n: int, seed: int = 1, every_ms: int = 5000,
                       start: dt.datetime = DEFAULT_START, partitions: int = 4) -> DataFrame:
    """``n`` watchlist upserts at drawn whole-number coordinates, keyed by location id."""
    rows = spark.range(n).select(
        "id", draw(seed, "longitude", F.col("id")).cast("double").alias("lon"),
        draw(seed, "latitude", F.col("id")).cast("double").alias("lat"))
    key = location_id(F.col("lon"), F.col("lat"))
    value = F.to_json(F.struct(key.alias("locationId"), F.lit(PLACE_NAME).alias("name"),
                               F.col("lon").alias("longitude"), F.col("lat").alias("latitude")))
    return _records(rows, key, value, _time(start, every_ms), partitions)


def person_id(seed: int, person: Column) -> Column:
    """A lower-case UUID-shaped id for a generated person."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("person"), person.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_visits(spark: SparkSession, persons: int, burst: int = 5, seed: int = 1,
                    every_ms: int = 3000, start: dt.datetime = DEFAULT_START,
                    partitions: int = 4) -> DataFrame:
    """Each new person visits ``burst`` drawn places at one instant, keyed by person."""
    people = spark.range(persons).withColumnRenamed("id", "p")
    rows = people.select("p", F.explode(F.sequence(F.lit(0), F.lit(burst - 1))).alias("i"))
    rows = rows.withColumn("id", F.col("p") * burst + F.col("i"))
    lon = draw(seed, "visitLongitude", F.col("id")).cast("double")
    lat = draw(seed, "visitLatitude", F.col("id")).cast("double")
    pid = person_id(seed, F.col("p"))
    ts = F.lit(int(start.timestamp() * 1000)) + F.col("p") * every_ms
    value = F.to_json(F.struct(pid.alias("personId"), location_id(lon, lat).alias("locationId"),
                               ts.alias("timestamp")))
    return _records(rows, pid, value, F.timestamp_millis(ts), partitions)
