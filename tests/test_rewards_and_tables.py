"""Running rewards, balance merges and watchlist tables on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vigil.operators import joins, watchlist
from vigil.plans.rewards import balances, merge_balances, running_rewards

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ORDER_SCHEMA = ("kafka_partition int, kafka_offset bigint, log_time timestamp, "
                "record_key string, order_id bigint, customer_id bigint, order_sum decimal(18,4)")


def _orders(spark, rows):
    data = [(0, i, T0 + dt.timedelta(hours=i), str(c), oid, c, Decimal(amount))
            for i, (oid, c, amount) in enumerate(rows)]
    return spark.createDataFrame(data, ORDER_SCHEMA)


def test_running_rewards_in_arrival_order(spark):
    orders = _orders(spark, [(105, 100, "10.2"), (101, 101, "10.2"), (105, 100, "10.2"),
                             (100, 100, "-5"), (102, 101, "0.01")])
    got = running_rewards(orders, bucket_seconds=7200).orderBy("kafka_offset").collect()
    assert [r.rewards for r in got] == [Decimal(x) for x in
                                        ("1.02", "1.02", "1.02", "-0.5", "0.001")]
    assert [r.total_rewards for r in got] == [Decimal(x) for x in
                                              ("1.02", "1.02", "2.04", "1.54", "1.021")]


def test_last_total_equals_balance(spark):
    rows = [(i, 100 + i % 3, f"{(i * 37) % 101 - 50}.{i % 10}") for i in range(60)]
    orders = _orders(spark, rows)
    last = (running_rewards(orders, bucket_seconds=3600 * 5)
            .groupBy("customer_id").agg(F.max_by("total_rewards", "kafka_offset").alias("t")))
    bal = balances(orders).select("customer_id", F.col("total_rewards").alias("b"))
    assert last.join(bal, "customer_id").where("t != b").count() == 0


def test_merge_balances_equals_full_rebuild_and_prior_totals(spark):
    rows = [(i, 100 + i % 4, f"{i % 7}.25") for i in range(30)]
    orders = _orders(spark, rows)
    cut = T0 + dt.timedelta(hours=14, minutes=30)
    before = orders.where(F.col("log_time") <= F.lit(cut))
    after = orders.where(F.col("log_time") > F.lit(cut))
    merged = merge_balances(balances(before), after)
    full = balances(orders)
    assert sorted(merged.collect()) == sorted(full.collect())
    continued = running_rewards(after, prior=balances(before)).orderBy("kafka_offset").collect()
    whole = {r.kafka_offset: r.total_rewards for r in running_rewards(orders).collect()}
    assert all(whole[r.kafka_offset] == r.total_rewards for r in continued)


CHANGE_SCHEMA = ("kafka_partition int, kafka_offset bigint, log_time timestamp, "
                 "location_key string, deleted boolean, location_id string, name string, "
                 "longitude double, latitude double")


def _change(i, key, name=None, deleted=False, minutes=0):
    return (0, i, T0 + dt.timedelta(minutes=minutes), key, deleted,
            None if deleted else key, name, None if deleted else 1.0,
            None if deleted else 0.0)


def test_snapshot_versions_and_asof(spark):
    """Visit a, upsert old, visit b, upsert new, visit c, delete, visit d."""
    changes = spark.createDataFrame([
        _change(1, "1.0:0.0", "old", minutes=1),
        _change(3, "1.0:0.0", "new", minutes=3),
        _change(5, "1.0:0.0", deleted=True, minutes=5),
    ], CHANGE_SCHEMA)
    visits = spark.createDataFrame(
        [(0, i, T0 + dt.timedelta(minutes=m), "p", "1.0:0.0", m * 60000)
         for i, m in [(10, 0), (11, 2), (12, 4), (13, 6)]],
        "kafka_partition int, kafka_offset bigint, log_time timestamp, person_id string, "
        "location_id string, ts_ms bigint")
    asof = joins.asof_join(visits, watchlist.versions(changes)).collect()
    assert sorted((r.kafka_offset, r.location.name) for r in asof) == [(11, "old"), (12, "new")]
    assert watchlist.snapshot(changes).count() == 0
    snap = joins.lookup_join(visits, watchlist.snapshot(changes, as_of=T0 + dt.timedelta(minutes=4)))
    assert snap.count() == 4


def test_watchlist_merge_is_idempotent_and_matches_snapshot(spark):
    changes = spark.createDataFrame([
        _change(1, "a", "one", minutes=1), _change(2, "b", "two", minutes=2),
        _change(3, "a", deleted=True, minutes=3), _change(4, "c", "three", minutes=4),
        _change(5, "b", "two again", minutes=5), _change(6, "d", deleted=True, minutes=6),
        _change(7, "a", "back", minutes=7),
    ], CHANGE_SCHEMA)
    cut = T0 + dt.timedelta(minutes=2, seconds=30)
    stored = watchlist.snapshot(changes, as_of=cut)
    batch = changes.where(F.col("log_time") > F.lit(cut))
    once = watchlist.merge(stored, batch)
    twice = watchlist.merge(once, batch)
    full = watchlist.snapshot(changes)
    assert sorted(once.collect()) == sorted(full.collect()) == sorted(twice.collect())


def test_churn_counts(spark):
    changes = spark.createDataFrame([
        _change(1, "a", "one"), _change(2, "a", "one"), _change(3, "a", deleted=True),
        _change(4, "a", deleted=True), _change(5, "b", deleted=True), _change(6, "a", "x"),
    ], CHANGE_SCHEMA)
    row = watchlist.churn_daily(changes).first()
    assert (row.adds, row.updates, row.deletes, row.noop_deletes) == (2, 1, 1, 2)


def test_running_totals_beyond_the_reward_type(spark):
    big = "99999999999999.9999"
    orders = _orders(spark, [(i, 100, big) for i in range(150)])
    last = running_rewards(orders).orderBy(F.col("kafka_offset").desc()).first()
    assert last.total_rewards == Decimal(big) * 150 / 10
