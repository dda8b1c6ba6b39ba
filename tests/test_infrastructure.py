"""Versioned tables, per-batch stream state and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from vigil.operators.tables import VersionedTable
from vigil.session import checkpoint_root, materialize, new_work_dir
from vigil.streaming.state import BatchState, new_records


def test_versioned_table_records_batches(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    table = VersionedTable(spark, root)
    assert table.current_version() is None and not table.has_applied("a")
    table.commit(spark.createDataFrame([(1,)], "x int"), "a")
    table.commit(spark.createDataFrame([(2,), (3,)], "x int"), "b")
    assert table.current_version() == 2
    assert table.has_applied("a") and table.has_applied("b") and not table.has_applied("c")
    assert sorted(r.x for r in table.read().collect()) == [2, 3]


def test_batch_state_reads_the_latest_completed_batch(spark):
    state = BatchState(spark, tempfile.mkdtemp(prefix="state-"))
    assert state.latest_before("clock", 0) is None
    state.write("clock", 0, spark.createDataFrame([(10,)], "clock_ms long"))
    state.write("clock", 2, spark.createDataFrame([(30,)], "clock_ms long"))
    # an attempt without its completion marker does not count
    partial = os.path.join(state.root, "clock", "batch=5")
    os.makedirs(partial)
    assert state.latest_before("clock", 2).first().clock_ms == 10
    assert state.latest_before("clock", 9).first().clock_ms == 30


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root + "/job/") and first != second
    df = materialize(spark, spark.range(5), "numbers")
    assert df.count() == 5
    assert df.inputFiles()[0].split(":", 1)[-1].lstrip("/").startswith(root.lstrip("/"))


def test_records_are_new_only_once(spark, tmp_path):
    """Whatever block of offsets they stand in, and however late their partition is."""
    state = BatchState(spark, str(tmp_path))
    edges = [0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, 65_537]
    batches = [[(0, o) for o in edges[::2]] * 2, [(0, o) for o in edges], [(0, o) for o in edges] + [(1, 8)], [(1, 7), (1, 8)]]
    found = [sorted(map(tuple, new_records(state, k, spark.createDataFrame(rows, "kafka_partition int, kafka_offset long")).collect()))
             for k, rows in enumerate(batches)]
    assert found == [[(0, o) for o in edges[::2]], [(0, o) for o in edges[1::2]], [(1, 8)], [(1, 7)]]


def test_a_micro_batch_is_read_once_to_tell_its_new_records(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)
    state = BatchState(spark, str(tmp_path))
    for k, offsets in enumerate([[1, 1, 2], [2, 3]]):
        rows = spark.sparkContext.parallelize([(0, x) for x in offsets], 1).map(lambda row: (read.add(1), row)[1])
        records = new_records(state, k, spark.createDataFrame(rows, "kafka_partition int, kafka_offset long"))
        assert records.count() == [2, 1][k]
        state.release()
    assert read.value == 5
