"""Column helpers: location ids, distance, money, windows, windowed keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from vigil.functions import (
    distance_miles,
    location_id,
    order_reward,
    window_start_ms,
    windowed_key,
    windowed_key_parts,
)


def test_location_id_java_double_text(spark):
    rows = spark.createDataFrame(
        [(100.0, 105.0), (0.0001, -0.0), (12.5, 3.0), (1.0, 0.0), (None, 1.0)],
        "lon double, lat double")
    got = [r[0] for r in rows.select(location_id(F.col("lon"), F.col("lat"))).collect()]
    assert got == ["100.0:105.0", "1.0E-4:-0.0", "12.5:3.0", "1.0:0.0", None]


def test_distance_known_values(spark):
    pairs = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 90.0, 0.0), (0.0, 0.0, 0.0, 180.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r[0] for r in pairs.select(distance_miles(
        F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))).collect()]
    assert [round(x, 5) for x in got] == [69.04677, 6214.20903, 12428.41806]


def test_distance_self_is_zero_not_nan_and_null_stays_null(spark):
    lats = [(x / 10.0, (x * 7) % 360 - 180.0) for x in range(-900, 1051, 7)]
    pts = spark.createDataFrame(lats, "lat double, lon double")
    d = pts.select(distance_miles(F.col("lat"), F.col("lon"), F.col("lat"), F.col("lon")).alias("d"))
    worst = d.agg(F.max("d"), F.sum(F.isnan("d").cast("int"))).first()
    assert worst[0] < 0.001 and worst[1] == 0
    nulls = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    assert nulls.select(distance_miles(F.col("lat"), F.col("lon"), F.lit(0.0), F.lit(0.0))
                        ).first()[0] is None


def test_distance_is_symmetric(spark):
    pts = spark.createDataFrame([(10.5, -20.25, 101.0, 100.0), (-45.0, 170.0, 44.9, -170.0)],
                                "a double, b double, c double, d double")
    row = pts.select(
        distance_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        distance_miles(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y")).collect()
    assert all(abs(r.x - r.y) < 1e-9 for r in row)


def test_order_reward_exact(spark):
    amounts = spark.createDataFrame(
        [(Decimal("10.2"),), (Decimal("-5"),), (Decimal("0.01"),), (Decimal("99999999999999.9999"),)],
        "a decimal(18,4)")
    got = [r[0] for r in amounts.select(order_reward(F.col("a"))).collect()]
    assert got == [Decimal("1.02000"), Decimal("-0.50000"), Decimal("0.00100"),
                   Decimal("9999999999999.99999")]


def test_windows_are_epoch_aligned_and_end_exclusive(spark):
    ts = spark.createDataFrame([(0,), (2999,), (3000,), (5999,)], "t long")
    got = [r[0] for r in ts.select(window_start_ms(F.col("t"), 3)).collect()]
    assert got == [0, 0, 3000, 3000]


def test_windowed_key_layout_and_round_trip(spark):
    df = spark.createDataFrame([("1", 3000), ("person-é", 1772458431000)], "k string, s long")
    keyed = df.select("k", "s", windowed_key(F.col("k"), F.col("s")).alias("key"))
    assert keyed.select(F.hex("key")).first()[0] == "310000000000000BB8"
    key, start = windowed_key_parts(F.col("key"))
    back = keyed.select(key.alias("k2"), start.alias("s2"), "k", "s").collect()
    assert all(r.k2 == r.k and r.s2 == r.s for r in back)
