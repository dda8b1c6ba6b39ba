"""Jobs from topic to topic: equal to the batch jobs, across restarts and lagging partitions.

Topics are landed in pieces, with a stop of the stream after each piece.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vigil.plans import alerts, inputs, rewards
from vigil.sources.sinks import read_topic_folder, topic_folder
from vigil.sources.topics import RECORD_SCHEMA, read_topic
from vigil.streaming import topics
from vigil.streaming.audit import StreamAudit


def _pieces(records, lagging=None):
    """Six pieces by log time, each again with the last records of the one before; a partition may lag three behind."""
    low, high = records.agg(F.min(F.unix_micros("log_time")), F.max(F.unix_micros("log_time"))).first()
    piece = F.floor(3 * (F.unix_micros("log_time") - low) / (high - low + 1))
    if lagging is not None:
        piece = F.when(F.col("kafka_partition") == lagging, piece + 3).otherwise(piece)
    rows = records.withColumn("piece", piece).cache()
    return [rows.where((F.col("piece") == k) | ((F.col("piece") == k - 1) & (F.col("kafka_offset") % 50 == 0))).drop("piece")
            for k in range(6 if lagging is not None else 3)]


def _landed(rows, folder, k):
    path = f"{folder}/piece={k}"
    rows.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000 + k, 1_700_000_000 + k))


def _records(df, *columns):
    return sorted(((*(r[c] for c in columns), bytes(r.record_key), json.loads(r.record_value)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("lagging", [None, 1])
def test_keyed_alerts_equal_the_batch_job(spark, sf_medium, tmp_path, lagging):
    source, out = str(tmp_path / "visits"), str(tmp_path / "out")
    table = inputs.current_watchlist(spark, sf_medium)
    for k, rows in enumerate(_pieces(read_topic(spark, sf_medium, "visit_log"), lagging)):
        _landed(rows, source, k)
        topics.keyed_alert_topic_stream(spark, source, table, topic_folder(out, "alerts"), str(tmp_path / "checkpoint"))
    columns = ("kafka_partition", "group_key", "window_start")
    batch = str(tmp_path / "batch")
    expected = alerts.location_alerts_by_record_key_closed(spark, sf_medium, out_dir=batch)
    encoded = alerts.encode_alerts(expected.withColumn("group", F.struct("kafka_partition", "group_key")).drop("kafka_partition"), "group_key")
    found = read_topic_folder(spark, out, "alerts")
    assert found.count() == expected.count() > 0
    assert _records(found, *columns[1:]) == _records(encoded, *columns[1:])
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, expected.select(*columns).collect()))


def test_keyed_alerts_walk_no_partition_in_one_task(spark, sf_small, tmp_path):
    _landed(read_topic(spark, sf_small, "visit_log"), str(tmp_path / "visits"), 0)
    query = topics.keyed_alert_topic_stream(spark, str(tmp_path / "visits"), inputs.current_watchlist(spark, sf_small),
                                            topic_folder(str(tmp_path / "out"), "alerts"), str(tmp_path / "checkpoint"))
    assert query.lastProgress["stateOperators"] == []


def test_person_alerts_equal_the_batch_records(spark, sf_small, tmp_path):
    source, out = str(tmp_path / "visits"), str(tmp_path / "out")
    table = inputs.current_watchlist(spark, sf_small)
    for k, rows in enumerate(_pieces(read_topic(spark, sf_small, "visit_log"))):
        _landed(rows, source, k)
        topics.location_alert_topic_stream(spark, source, table, topic_folder(out, "alerts"), str(tmp_path / "checkpoint"))
    columns = ("person_id", "window_start")
    assert _records(read_topic_folder(spark, out, "alerts"), *columns) == _records(alerts.alert_records(spark, sf_small), *columns)


def test_reward_records_equal_the_batch_records(spark, sf_small, tmp_path):
    source, out = str(tmp_path / "orders"), str(tmp_path / "out")
    for k, rows in enumerate(_pieces(read_topic(spark, sf_small, "order_log"))):
        _landed(rows, source, k)
        topics.reward_topic_stream(spark, source, topic_folder(out, "rewards"), topic_folder(out, "rejects"), str(tmp_path / "checkpoint"))
    found = read_topic_folder(spark, out, "rewards")
    expected = rewards.reward_records(spark, sf_small)
    assert sorted(map(tuple, found.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    every = read_topic(spark, sf_small, "order_log").distinct().count()
    assert read_topic_folder(spark, out, "rejects").count() == every - found.count()


def test_orders_are_read_once_without_a_state_row_for_each(spark, sf_small, tmp_path):
    _landed(read_topic(spark, sf_small, "order_log"), str(tmp_path / "orders"), 0)
    out = str(tmp_path / "out")
    query = topics.reward_topic_stream(spark, str(tmp_path / "orders"), topic_folder(out, "rewards"), topic_folder(out, "rejects"),
                                       str(tmp_path / "checkpoint"))
    assert query.lastProgress["stateOperators"] == []


def test_odd_orders_are_rejected_once_with_their_text(spark, tmp_path):
    """Null keys and values and broken text, made up for the test and landed again after a stop."""
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    orders = [(0, 0, day, None, '{"customerId":1,"orderSum":10}'), (0, 1, day, "a", None), (0, 2, day, None, "{oops"),
              (0, 3, day, "b", '{"customerId":1,"orderSum":"x"}')]
    out = str(tmp_path / "out")
    for k in (0, 1):
        _landed(spark.createDataFrame(orders * 2, RECORD_SCHEMA), str(tmp_path / "orders"), k)
        topics.reward_topic_stream(spark, str(tmp_path / "orders"), topic_folder(out, "rewards"), topic_folder(out, "rejects"),
                                   str(tmp_path / "checkpoint"))
    rejected = read_topic_folder(spark, out, "rejects").select("kafka_offset", "record_key", "record_value", "reason")
    assert sorted(map(tuple, rejected.collect())) == [
        (1, "a", None, "null_value"), (2, None, "{oops", "not_object"), (3, "b", '{"customerId":1,"orderSum":"x"}', "bad_amount")]
    assert read_topic_folder(spark, out, "rewards").count() == 1


def test_stage_counts_equal_the_batch_jobs(spark, sf_small, tmp_path):
    """Over stops and copies landed again; the counts of a repeated micro-batch replace its first ones."""
    audit, out = StreamAudit(spark, str(tmp_path / "audit")), str(tmp_path / "out")
    table = inputs.current_watchlist(spark, sf_small)
    pieces = [_pieces(read_topic(spark, sf_small, topic)) for topic in ("visit_log", "order_log")]
    for k, (visits, orders) in enumerate(zip(*pieces)):
        _landed(visits, str(tmp_path / "visits"), k)
        _landed(orders, str(tmp_path / "orders"), k)
        topics.location_alert_topic_stream(spark, str(tmp_path / "visits"), table, topic_folder(out, "alerts"),
                                           str(tmp_path / "c1"), audit=audit)
        topics.reward_topic_stream(spark, str(tmp_path / "orders"), topic_folder(out, "rewards"),
                                   topic_folder(out, "rejects"), str(tmp_path / "c2"), audit=audit)
    counts = {(r.job, r.stage): r.row_count for r in audit.read().collect()}
    batch = {r.stage: r.row_count for r in alerts.alert_stage_counts(spark, sf_small).collect()}
    money = {r.stage: r.row_count for r in rewards.reward_stage_counts(spark, sf_small).collect()}
    assert counts == {
        ("alerts", "records"): batch["records"], ("alerts", "matched"): batch["matched"], ("alerts", "kept"): batch["kept"],
        ("alerts", "closed"): batch["emitted"], ("alerts", "sent"): batch["alerts"],
        ("rewards", "records"): money["records"], ("rewards", "rejects"): money["rejects"], ("rewards", "sent"): money["rewards"]}
    assert counts["alerts", "sent"] == read_topic_folder(spark, out, "alerts").count() > 0
    assert counts["rewards", "sent"] == read_topic_folder(spark, out, "rewards").count() > 0
    audit.record("rewards", "sent", 0, {"sent": spark.range(0)})
    audit.record("rewards", "sent", 0, {"sent": spark.range(5)})
    audit.record("rewards", "sent", 1000, {"sent": spark.range(7)})
    first = read_topic_folder(spark, out, "rewards").count() - spark.read.parquet(f"{out}/topic=rewards/batch=0").count()
    assert {r.stage: r.row_count for r in audit.read().where("job = 'rewards'").collect()}["sent"] == first + 12


def test_a_repeated_micro_batch_replaces_its_first_attempt(spark, tmp_path):
    write = topic_folder(str(tmp_path), "t")
    write(spark.createDataFrame([("a", "1"), ("b", "2")], "record_key string, record_value string"), 0)
    write(spark.createDataFrame([("a", "1")], "record_key string, record_value string"), 0)
    write(spark.createDataFrame([("c", "3")], "record_key string, record_value string"), 1)
    assert sorted(r.record_key for r in read_topic_folder(spark, str(tmp_path), "t").collect()) == ["a", "c"]
