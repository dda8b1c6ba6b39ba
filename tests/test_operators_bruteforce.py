"""Skew-safe scans, connected components and radius joins against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.operators import joins, watchlist
from vigil.operators.graph import connected_components
from vigil.operators.scan import last_value, next_row, number_bucket, running_aggregate
from vigil.plans.geo import within_radius


def _skewed_rows(n=2000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randrange(30)}")
        rows.append((key, i * 3 + rng.randrange(3), float(rng.randrange(-50, 100))))
    return rows


def test_running_sum_and_max_match_one_window(spark):
    df = spark.createDataFrame(_skewed_rows(), "k string, o long, v double")
    w = Window.partitionBy("k").orderBy("o")
    expected = df.select(
        "k", "o",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.max("v").over(Window.partitionBy("k")).alias("t"))
    bucket = number_bucket(F.col("o"), 97)
    got = running_aggregate(df, "v", "s", ["o"], bucket, partition_by=["k"], how="sum")
    got = running_aggregate(got, "v", "m", ["o"], bucket, partition_by=["k"], how="max",
                            inclusive=False, total_out="t")
    assert sorted(got.select("k", "o", "s", "m", "t").collect(), key=repr) == sorted(
        expected.collect(), key=repr)


def test_global_clock_matches_unpartitioned_window(spark):
    df = spark.createDataFrame([(k, o, v) for k, o, v in _skewed_rows(500)], "k string, o long, v double")
    expected = df.select("o", F.max("v").over(
        Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = running_aggregate(df, "v", "m", ["o"], number_bucket(F.col("o"), 50), how="max",
                            inclusive=False)
    assert sorted(got.select("o", "m").collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_next_row_matches_lead(spark):
    df = spark.createDataFrame(_skewed_rows(), "k string, o long, v double")
    expected = df.select("k", "o", F.lead("o").over(Window.partitionBy("k").orderBy("o"))
                         .alias("next_o"))
    got = next_row(df, ["o"], ["o"], number_bucket(F.col("o"), 113), partition_by=["k"])
    assert sorted(got.select("k", "o", "next_o").collect(), key=repr) == sorted(
        expected.collect(), key=repr)


def test_last_value_matches_one_window(spark):
    df = spark.createDataFrame([(k, o, v if v > 60 else None) for k, o, v in _skewed_rows()], "k string, o long, v double")
    expected = df.select("k", "o", F.last("v", ignorenulls=True).over(
        Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)).alias("last"))
    got = last_value(df, "v", "last", ["o"], number_bucket(F.col("o"), 97), partition_by=["k"])
    assert sorted(got.select("k", "o", "last").collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_asof_scan_equals_broadcast_lookup(spark):
    """Half of all visits and nearly all versions are of one place; many share a log time."""
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    when = lambda: start + dt.timedelta(seconds=rng.randrange(3600))
    place = lambda: rng.choice(["hot"] * 10 + ["a", "b", "c", "unlisted", None, "a", "b", "c", "a", "b"])
    visits = spark.createDataFrame([(0, i, when(), place()) for i in range(3000)],
                                   "kafka_partition int, kafka_offset long, log_time timestamp, location_id string")
    keys = ["hot"] * 900 + ["a", "b", "c"] * 10
    changes = spark.createDataFrame(
        [(0, i, when(), k, i % 7 == 0, k, f"name {i}", 1.0, None) for i, k in enumerate(keys)],
        "kafka_partition int, kafka_offset long, log_time timestamp, location_key string, deleted boolean, "
        "location_id string, name string, longitude double, latitude double")
    versions = watchlist.versions(changes)
    scanned = joins.asof_join(visits, versions, max_broadcast_rows=0)
    probed = joins.asof_join(visits, versions)
    assert scanned.columns == probed.columns
    assert sorted(scanned.collect(), key=repr) == sorted(probed.collect(), key=repr)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = scanned.where("location_key = 'hot'").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 4


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    names = [f"p{i:03d}" for i in range(200)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(150)]
    edges += [(names[i], names[i + 1]) for i in range(150, 199)]  # a long chain
    edges += [("p000", "p000")]  # a self-loop
    got = connected_components(spark.createDataFrame(edges, "u string, v string"))
    expected = _union_find([(u, v) for u, v in edges])
    assert {r.node: r.component for r in got.collect()} == expected


def _miles(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    x = (math.sin(p1) * math.sin(p2)
         + math.cos(p1) * math.cos(p2) * math.cos(math.radians(lo1) - math.radians(lo2)))
    return 1.15077945 * 60 * math.degrees(math.acos(max(-1.0, min(1.0, x))))


def test_radius_join_matches_all_pairs(spark):
    rng = random.Random(11)
    pts = []
    for i in range(300):
        base_lat, base_lon = rng.choice([(45.0, 7.0), (89.99, 0.0), (101.0, 102.0), (0.0, 179.99)])
        pts.append((f"k{i}", base_lat + rng.uniform(-0.02, 0.02),
                    base_lon + rng.uniform(-0.02, 0.02)))
    pts.append(("far", 80.0, -180.0 + 1e-9))  # the same place as (100, 0) on the sphere
    pts.append(("mirror", 100.0, 0.0))
    left = spark.createDataFrame(pts, "a string, lat double, lon double")
    right = left.select(F.col("a").alias("b"), "lat", "lon")
    got = {(r.a, r.b) for r in within_radius(left, right, 1.0).collect() if r.a != r.b}
    expected = {(p[0], q[0]) for p in pts for q in pts
                if p[0] != q[0] and _miles(p[1:], q[1:]) <= 1.0}
    assert got == expected
    assert ("far", "mirror") in got


def test_prev_row_matches_lag(spark):
    from vigil.operators.scan import prev_row
    df = spark.createDataFrame(_skewed_rows(), "k string, o long, v double")
    expected = df.select("k", "o", F.lag("v").over(Window.partitionBy("k").orderBy("o"))
                         .alias("prev_v"))
    got = prev_row(df, ["v"], ["o"], number_bucket(F.col("o"), 89), partition_by=["k"])
    assert sorted(got.select("k", "o", "prev_v").collect(), key=repr) == sorted(
        expected.collect(), key=repr)


def test_scans_shuffle_their_rows_once(spark, tmp_path):
    """One shuffle each for the rows, the summaries and the summaries by key; no join."""
    from vigil.operators.scan import prev_row
    spark.createDataFrame(_skewed_rows(50), "k string, o long, v double").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    bucket = number_bucket(F.col("o"), 50)
    for scanned in (running_aggregate(df, "v", "s", ["o"], bucket, partition_by=["k"], total_out="t"),
                    next_row(df, ["v"], ["o"], bucket, partition_by=["k"]),
                    prev_row(df, ["v"], ["o"], bucket, partition_by=["k"])):
        plan = scanned._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 3
        assert "Join" not in plan
