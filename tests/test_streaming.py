"""Streaming jobs over small landed files: stream equals batch, across restarts.

Records are made up for the test.  Each test lands two files, runs the
stream, lands a third file and runs it again from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vigil.operators.tables import VersionedTable
from vigil.sources.topics import RECORD_SCHEMA
from vigil.streaming import alerts as salerts
from vigil.streaming import ingest as singest
from vigil.streaming import rewards as srewards
from vigil.streaming import watchlist as swatch

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _land(spark, folder, index, rows):
    """Write one landed file; later files get later modification times."""
    path = os.path.join(folder, f"chunk={index:03d}")
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.utime(os.path.join(path, name), (1_700_000_000 + index, 1_700_000_000 + index))


def _order(offset, seconds, customer, amount, key=None):
    value = None if amount is None else f'{{"customerId":{customer},"orderSum":{amount}}}'
    return (0, offset, T0 + dt.timedelta(seconds=seconds), key or str(customer), value)


def test_order_rewards_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    batches = [
        [_order(0, 0, 100, "10.2"), _order(1, 1, 101, "10.2"), _order(1, 1, 101, "10.2")],
        [_order(2, 2, 100, "10.2"), _order(3, 3, 100, "-5"), _order(4, 4, 7, None)],
        [_order(5, 5, 101, "0.01"), _order(2, 2, 100, "10.2")],  # a late re-landed copy
    ]
    _land(spark, src, 0, batches[0])
    _land(spark, src, 1, batches[1])
    srewards.order_rewards_stream(spark, src, work + "/out", work + "/ck")
    _land(spark, src, 2, batches[2])
    srewards.order_rewards_stream(spark, src, work + "/out", work + "/ck")
    got = {r.kafka_offset: r.total_rewards
           for r in spark.read.parquet(work + "/out/rewards").collect()}
    assert got == {0: Decimal("1.02"), 1: Decimal("1.02"), 2: Decimal("2.04"),
                   3: Decimal("1.54"), 5: Decimal("1.021")}
    assert spark.read.parquet(work + "/out/rejects").count() == 1


def test_order_totals_need_no_step_per_customer(spark):
    """The only keyed state is that of copy removal; totals are a scan over each micro-batch."""
    work = tempfile.mkdtemp(prefix="stream-")
    _land(spark, work + "/src", 0, [_order(0, 0, 100, "10.2"), _order(1, 1, 101, "10.2")])
    rewards = srewards.order_rewards_stream(spark, work + "/src", work + "/out", work + "/ck")[0]
    assert [step["operatorName"] for step in rewards.lastProgress["stateOperators"]] == ["dedupe"]


def test_balances_stream_upserts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    _land(spark, src, 0, [_order(0, 0, 100, "10.2"), _order(1, 1, 101, "3")])
    srewards.reward_balances_stream(spark, src, work + "/table", work + "/ck")
    _land(spark, src, 1, [_order(2, 2, 100, "-5"), _order(2, 2, 100, "-5")])
    srewards.reward_balances_stream(spark, src, work + "/table", work + "/ck")
    got = {r.customer_id: (r.total_rewards, r.orders)
           for r in VersionedTable(spark, work + "/table").read().collect()}
    assert got == {100: (Decimal("0.52"), 2), 101: (Decimal("0.3"), 1)}


def _visit(offset, seconds, person, location, ts, key=None, partition=0):
    value = f'{{"personId":"{person}","locationId":"{location}","timestamp":{ts}}}'
    return (partition, offset, T0 + dt.timedelta(seconds=seconds), key or person, value)


def _place(offset, seconds, key, name=None, delete=False):
    lon, lat = key.split(":")
    value = None if delete else f'{{"name":"{name}","longitude":{lon},"latitude":{lat}}}'
    return (0, offset, T0 + dt.timedelta(seconds=seconds), key, value)


def test_visit_ingest_stream_splits_records(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    _land(spark, src, 0, [_visit(0, 0, "a", "1.0:0.0", 5), (0, 1, T0, None, "{oops")])
    singest.visit_ingest_stream(spark, src, work + "/out", work + "/ck")
    _land(spark, src, 1, [_visit(2, 3, "b", "1.0:0.0", 9), _visit(2, 3, "b", "1.0:0.0", 9)])
    singest.visit_ingest_stream(spark, src, work + "/out", work + "/ck")
    typed = salerts.read_batches(spark, work + "/out/typed")
    rejected = salerts.read_batches(spark, work + "/out/rejects")
    assert sorted(r.kafka_offset for r in typed.collect()) == [0, 2]
    assert [r.reason for r in rejected.collect()] == ["null_key"]


def test_watchlist_table_stream(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    _land(spark, src, 0, [_place(0, 0, "1.0:0.0", "a"), _place(1, 1, "2.0:0.0", "b")])
    swatch.watchlist_table_stream(spark, src, work + "/table", work + "/ck")
    _land(spark, src, 1, [_place(2, 2, "1.0:0.0", delete=True), _place(3, 3, "2.0:0.0", "b2")])
    swatch.watchlist_table_stream(spark, src, work + "/table", work + "/ck")
    got = {r.location_key: r.name for r in VersionedTable(spark, work + "/table").read().collect()}
    assert got == {"2.0:0.0": "b2"}


def test_alert_stream_closes_windows_across_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    table = spark.createDataFrame(
        [("1.0:0.0", "1.0:0.0", "a", 1.0, 0.0)],
        "location_key string, location_id string, name string, longitude double, latitude double")
    # window 3 s, any visit alerts: 0, 3000 | 100 (late), 3500 | 9000 closes [3000, 6000)
    _land(spark, src, 0, [_visit(0, 0, "x", "1.0:0.0", 0), _visit(1, 1, "x", "1.0:0.0", 3000),
                          _visit(2, 2, "x", "9.0:0.0", 50000)])
    salerts.location_alerts_stream(spark, src, table, work + "/out", work + "/ck",
                                   window_seconds=3, threshold=0)
    _land(spark, src, 1, [_visit(3, 3, "x", "1.0:0.0", 100), _visit(4, 4, "x", "1.0:0.0", 3500)])
    _land(spark, src, 2, [_visit(5, 5, "x", "1.0:0.0", 9000)])
    salerts.location_alerts_stream(spark, src, table, work + "/out", work + "/ck",
                                   window_seconds=3, threshold=0)
    got = [[v.ts_ms for v in r.visits]
           for r in salerts.read_batches(spark, work + "/out/alerts").collect()]
    assert sorted(got) == [[0], [3000, 3500]]


def test_alert_stream_needs_no_state_row_for_each_record(spark):
    """A visit landed again in a later micro-batch is still known as a copy."""
    work = tempfile.mkdtemp(prefix="stream-")
    table = spark.createDataFrame(
        [("1.0:0.0", "1.0:0.0", "a", 1.0, 0.0)],
        "location_key string, location_id string, name string, longitude double, latitude double")
    first = _visit(0, 0, "x", "1.0:0.0", 0)
    _land(spark, work + "/src", 0, [first])
    _land(spark, work + "/src", 1, [first, _visit(1, 1, "x", "1.0:0.0", 9000)])
    query = salerts.location_alerts_stream(spark, work + "/src", table, work + "/out", work + "/ck",
                                           window_seconds=3, threshold=0)
    assert query.lastProgress["stateOperators"] == []
    assert [r.visit_count for r in salerts.read_batches(spark, work + "/out/alerts").collect()] == [1]


def test_alert_stream_works_out_the_watchlist_once(spark):
    """Over two micro-batches, the second of which closes a window that the first left open."""
    work = tempfile.mkdtemp(prefix="stream-")
    read = spark.sparkContext.accumulator(0)
    entries = spark.sparkContext.parallelize([("1.0:0.0", "1.0:0.0", "a", 1.0, 0.0)], 1).map(lambda row: (read.add(1), row)[1])
    table = spark.createDataFrame(
        entries, "location_key string, location_id string, name string, longitude double, latitude double")
    _land(spark, work + "/src", 0, [_visit(0, 0, "x", "1.0:0.0", 3000), _visit(1, 1, "x", "1.0:0.0", 100)])
    _land(spark, work + "/src", 1, [_visit(2, 2, "x", "1.0:0.0", 3500), _visit(3, 3, "x", "1.0:0.0", 9000)])
    salerts.location_alerts_stream(spark, work + "/src", table, work + "/out", work + "/ck", window_seconds=3, threshold=0)
    got = salerts.read_batches(spark, work + "/out/alerts").collect()
    assert [[v.ts_ms for v in r.visits] for r in got] == [[3000, 3500]]
    assert read.value == 1


def test_live_lookup_applies_changes_in_order(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    vsrc, wsrc = os.path.join(work, "visits"), os.path.join(work, "watch")
    k = "1.0:0.0"
    _land(spark, vsrc, 0, [_visit(0, 0, "p", k, 0)])
    _land(spark, wsrc, 0, [_place(0, 1, k, "old")])
    _land(spark, vsrc, 1, [_visit(1, 2, "p", k, 1)])
    _land(spark, wsrc, 1, [_place(1, 3, k, "new")])
    salerts.live_watchlist_visits(spark, vsrc, wsrc, work + "/out", work + "/ck")
    _land(spark, vsrc, 2, [_visit(2, 4, "p", k, 2), _visit(3, 6, "p", k, 3)])
    _land(spark, wsrc, 2, [_place(2, 5, k, delete=True)])
    salerts.live_watchlist_visits(spark, vsrc, wsrc, work + "/out", work + "/ck")
    got = sorted((r.kafka_offset, r.name)
                 for r in salerts.read_batches(spark, work + "/out/visits").collect())
    assert got == [(1, "old"), (2, "new")]


@pytest.mark.parametrize("partitions", [None, 2])
def test_live_lookup_finds_the_entry_of_a_lagging_visit(spark, partitions):
    """Partition 1 comes four micro-batches after its visits were logged, with a restart before it."""
    work = tempfile.mkdtemp(prefix="stream-")
    vsrc, wsrc = os.path.join(work, "visits"), os.path.join(work, "watch")
    k, gone = "1.0:0.0", "2.0:0.0"
    places = [[_place(0, 1, k, "first"), _place(1, 1, gone, "gone")], [_place(2, 10, k, "second")],
              [_place(3, 20, k, "third"), _place(4, 20, gone, delete=True)], [_place(5, 30, k, delete=True)]]
    visits = [[_visit(0, 2, "p", k, 0), _visit(0, 3, "q", k, 0, partition=1)], [_visit(1, 12, "p", k, 1)],
              [_visit(2, 22, "p", k, 2), _visit(3, 22, "p", gone, 2)], [_visit(4, 32, "p", k, 3)]]
    run = lambda: salerts.live_watchlist_visits(spark, vsrc, wsrc, work + "/out", work + "/ck", visit_partitions=partitions)
    for index, (v, w) in enumerate(zip(visits, places)):
        _land(spark, vsrc, index, v)
        _land(spark, wsrc, index, w)
    run()
    _land(spark, vsrc, 4, [_visit(1, 4, "q", k, 4, partition=1), _visit(2, 5, "q", gone, 4, partition=1),
                           _visit(3, 10, "q", k, 4, partition=1), _visit(4, 25, "q", k, 4, partition=1),
                           _visit(5, 25, "q", gone, 4, partition=1), _visit(6, 28, "q", k, 4, partition=1)])
    run()
    got = sorted((r.kafka_partition, r.kafka_offset, r.name)
                 for r in salerts.read_batches(spark, work + "/out/visits").collect())
    assert got == [(0, 0, "first"), (0, 1, "second"), (0, 2, "third"), (1, 0, "first"), (1, 1, "first"),
                   (1, 2, "gone"), (1, 3, "second"), (1, 4, "third"), (1, 6, "third")]
    stored = salerts.BatchState(spark, work + "/ck/state").latest_before("watchlist", 1000)
    # both partitions are past all changes but the last: that one and the entry before it are left
    assert stored.count() == (6 if partitions is None else 2)


def test_live_lookup_drops_copies_without_a_state_row_for_each_record(spark):
    """A visit and a change landed again after a restart; the change was replaced meanwhile."""
    work = tempfile.mkdtemp(prefix="stream-")
    vsrc, wsrc = os.path.join(work, "visits"), os.path.join(work, "watch")
    k = "1.0:0.0"
    visits = [[_visit(0, 2, "p", k, 0)] * 2, [_visit(0, 2, "p", k, 0), _visit(1, 6, "p", k, 1)]]
    places = [[_place(0, 1, k, "old")], [_place(0, 1, k, "old"), _place(1, 5, k, "new")]]
    for index in (0, 1):
        _land(spark, vsrc, index, visits[index])
        _land(spark, wsrc, index, places[index])
        query = salerts.live_watchlist_visits(spark, vsrc, wsrc, work + "/out", work + "/ck")
        assert query.lastProgress["stateOperators"] == []
    got = sorted((r.kafka_offset, r.name) for r in salerts.read_batches(spark, work + "/out/visits").collect())
    assert got == [(0, "old"), (1, "new")]


def test_live_lookup_reads_each_record_once(spark):
    """Odd records, made up for the test, count as read but match nothing."""
    work = tempfile.mkdtemp(prefix="stream-")
    k = "1.0:0.0"
    _land(spark, work + "/visits", 0, [_visit(0, 2, "p", k, 0), (0, 1, T0, None, None), (0, 2, T0, "p", "{oops")])
    _land(spark, work + "/watch", 0, [_place(0, 1, k, "old"), (0, 1, T0, None, None), (0, 2, T0, k, "{oops")])
    query = salerts.location_alerts_live(spark, work + "/visits", work + "/watch", work + "/out", work + "/ck",
                                         window_seconds=3, threshold=0)
    assert sum(step["numInputRows"] for step in query.recentProgress) == 6
    assert salerts.read_batches(spark, work + "/out/alerts").count() == 0
    _land(spark, work + "/visits", 1, [_visit(3, 3, "p", k, 9000)])
    _land(spark, work + "/watch", 1, [_place(3, 4, k, "new")])
    salerts.location_alerts_live(spark, work + "/visits", work + "/watch", work + "/out", work + "/ck", window_seconds=3, threshold=0)
    assert [r.visits[0].location.name for r in salerts.read_batches(spark, work + "/out/alerts").collect()] == ["old"]


def test_watermarked_alerts_match_exact_stream_without_late_visits(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    table = spark.createDataFrame(
        [("1.0:0.0", "1.0:0.0", "a", 1.0, 0.0), ("2.0:0.0", "2.0:0.0", "b", 2.0, 0.0)],
        "location_key string, location_id string, name string, longitude double, latitude double")
    visits = [[_visit(0, 0, "x", "1.0:0.0", 0), _visit(1, 1, "x", "2.0:0.0", 1000),
               _visit(2, 2, "y", "9.0:0.0", 90000)],
              [_visit(3, 3, "x", "1.0:0.0", 2000), _visit(4, 4, "y", "1.0:0.0", 4000),
               _visit(5, 5, "y", "2.0:0.0", 5000)],
              [_visit(6, 6, "x", "1.0:0.0", 7000), _visit(7, 7, "y", "1.0:0.0", 13000)]]
    for i, rows in enumerate(visits):
        _land(spark, src, i, rows)
    salerts.location_alerts_watermarked(spark, src, table, work + "/wm", work + "/ck-wm",
                                        window_seconds=3, threshold=1)
    salerts.location_alerts_stream(spark, src, table, work + "/exact", work + "/ck-exact",
                                   window_seconds=3, threshold=1)
    wm = spark.read.parquet(work + "/wm/alerts")
    exact = salerts.read_batches(spark, work + "/exact/alerts")
    shape = lambda df: sorted((r.person_id, [v.ts_ms for v in r.visits], r.visit_count)
                              for r in df.collect())
    assert shape(wm) == shape(exact) == [("x", [0, 1000, 2000], 3), ("y", [4000, 5000], 2)]


def _land_by_hours(spark, sf_dir, topic, folder, hours):
    """Cut a topic table into files of ``hours`` of log time, in order."""
    from vigil.sources.topics import read_topic
    chunk_us = hours * 3600 * 1_000_000
    records = read_topic(spark, sf_dir, topic, spread=False).withColumn(
        "chunk", F.floor(F.unix_micros("log_time") / F.lit(chunk_us)).cast("long"))
    chunks = sorted(r.chunk for r in records.select("chunk").distinct().collect())
    for i, k in enumerate(chunks):
        _land(spark, folder, i, [tuple(r)[:5] for r in records.where(F.col("chunk") == k)
                                 .drop("chunk").collect()])


def test_stream_alerts_do_not_depend_on_micro_batch_boundaries(spark, sf_small):
    from vigil.plans import alerts, inputs
    table = inputs.current_watchlist(spark, sf_small)
    expected = sorted(alerts.location_alerts_closed(spark, sf_small).collect(), key=repr)
    for hours in (30, 100):
        work = tempfile.mkdtemp(prefix="stream-")
        _land_by_hours(spark, sf_small, "visit_log", work + "/src", hours)
        salerts.location_alerts_stream(spark, work + "/src", table, work + "/out", work + "/ck")
        got = salerts.read_batches(spark, work + "/out/alerts")
        assert sorted(got.collect(), key=repr) == expected


def test_rewards_by_batch_equal_the_batch_job(spark, sf_small):
    from vigil.plans import rewards
    work = tempfile.mkdtemp(prefix="stream-")
    _land_by_hours(spark, sf_small, "order_log", work + "/src", 60)
    srewards.order_rewards_stream_by_batch(spark, work + "/src", work + "/out", work + "/table",
                                           work + "/ck")
    got = salerts.read_batches(spark, work + "/out/rewards")
    cols = ["kafka_partition", "kafka_offset", "record_key", "customer_id", "rewards",
            "total_rewards"]
    assert sorted(got.select(*cols).collect(), key=repr) == sorted(
        rewards.order_rewards(spark, sf_small).collect(), key=repr)
    balances = VersionedTable(spark, work + "/table").read()
    assert sorted(balances.collect(), key=repr) == sorted(
        rewards.reward_balances(spark, sf_small).collect(), key=repr)


def test_first_deliveries_count_once_however_late(spark):
    """A partition hours behind the others, copies of its records, and a restart in between."""
    work = tempfile.mkdtemp()
    hours = 3600
    visits, orders = f"{work}/visits", f"{work}/orders"
    _land(spark, visits, 0, [_visit(0, 9 * hours, "p", "x", 1)])
    _land(spark, orders, 0, [_order(0, 9 * hours, 1, "10.0")])

    def run():
        srewards.order_rewards_stream(spark, orders, f"{work}/rewards", f"{work}/c1")
        singest.visit_ingest_stream(spark, visits, f"{work}/ingested", f"{work}/c2")

    run()
    late = [_visit(0, 2 * hours, "p", "x", 2, partition=1), _visit(1, 3 * hours, "p", "x", 3, partition=1)]
    late_order = (1, *_order(0, 2 * hours, 1, "20.0")[1:])
    for index in (1, 2):  # landed twice
        _land(spark, visits, index, late)
        _land(spark, orders, index, [late_order])
        run()
    assert spark.read.parquet(f"{work}/ingested/typed").count() == 3
    totals = [str(r.total_rewards) for r in spark.read.parquet(f"{work}/rewards/rewards").orderBy("total_rewards").collect()]
    assert totals == ["1.00000", "3.00000"]
