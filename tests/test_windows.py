"""Tumbling-window lists and the zero-grace, emit-on-close rules."""

from __future__ import annotations

import datetime as dt

import pytest

from vigil.operators.windows import close_rules, window_lists

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("kafka_partition int, kafka_offset bigint, log_time timestamp, person_id string, "
          "ts_ms bigint, location_key string, "
          "location struct<location_id:string,name:string,longitude:double,latitude:double>")


def _matched(spark, visits):
    """Visits as ``(person, ts_ms, key)`` in arrival order, one second apart."""
    rows = []
    for i, (person, ts, key) in enumerate(visits):
        lon = float(key.split(":")[0])
        rows.append((0, i, T0 + dt.timedelta(seconds=i), person, ts, key,
                     (key, key, lon, 0.0)))
    return spark.createDataFrame(rows, SCHEMA)


def _closed_alerts(spark, visits, window_seconds, threshold):
    closed = close_rules(_matched(spark, visits), window_seconds)
    kept = closed.where("NOT late AND emitted")
    alerts = window_lists(kept, "person_id", window_seconds, min_count=threshold + 1)
    return {(r.person_id, r.window_start_ms): [v.ts_ms for v in r.visits]
            for r in alerts.collect()}


@pytest.mark.parametrize("case,threshold,expected", [
    ([0, 2999, 3000], 1, {0: [0, 2999]}),          # end is exclusive
    ([0, 1, 3000], 1, {0: [0, 1]}),                # strict threshold ...
    ([0, 1, 3000], 2, {}),                         # ... more than N, not N
    ([0, 0, 3000], 1, {0: [0, 0]}),                # repeat visits count
    ([2000, 2500, 500, 3000], 1, {0: [2000, 2500, 500]}),  # out of order, window open
    ([0, 1, 2], 1, {}),                            # never closed
    ([0, 3000, 100, 200, 300, 9000], 0, {0: [0], 3000: [3000]}),  # late visits dropped
])
def test_close_rules(spark, case, threshold, expected):
    visits = [("x", ts, "1.0:0.0") for ts in case]
    got = _closed_alerts(spark, visits, 3, threshold)
    assert {w: ts for (_, w), ts in got.items()} == expected


def test_late_flags_and_clock(spark):
    visits = [("x", ts, "1.0:0.0") for ts in [0, 3000, 100, 200, 300, 9000]]
    rows = close_rules(_matched(spark, visits), 3).orderBy("kafka_offset").collect()
    assert [r.late for r in rows] == [False, False, True, True, True, False]
    assert [r.clock_ms for r in rows] == [None, 0, 3000, 3000, 3000, 3000]
    assert [r.emitted for r in rows] == [True, True, True, True, True, False]


@pytest.mark.parametrize("t,closed,all_windows", [
    (0, {0: [1, 2, 3]}, {0: [1, 2, 3]}),
    (1000, {0: [1, 2]}, {0: [1, 2], 3000: [3, 4]}),
    (2000, {}, {3000: [2, 3, 4]}),
])
def test_person_alerts_on_four_watched_places(spark, t, closed, all_windows):
    """Four listed places, one person a second apart, then an unlisted visit.

    Only matched visits reach the windows, so the last (unmatched) visit
    does not advance the clock.  Window 3 s, threshold 1.
    """
    visits = [("1", t, "1.0:0.0"), ("1", t + 1000, "2.0:0.0"), ("1", t + 2000, "3.0:0.0"),
              ("1", t + 3000, "4.0:0.0")]
    seq = {t + 1000 * i: i + 1 for i in range(4)}
    got_closed = _closed_alerts(spark, visits, 3, 1)
    assert {w: [seq[x] for x in ts] for (_, w), ts in got_closed.items()} == closed
    lists = window_lists(_matched(spark, visits), "person_id", 3, min_count=2).collect()
    assert {r.window_start_ms: [seq[v.ts_ms] for v in r.visits] for r in lists} == all_windows


def test_keyed_variant_names_first_visitor(spark):
    visits = [("x", 0, "7.0:0.0"), ("y", 1, "7.0:0.0"), ("z", 3000, "7.0:0.0")]
    closed = close_rules(_matched(spark, visits), 3).where("NOT late AND emitted")
    alerts = window_lists(closed, "location_key", 3, min_count=2).collect()
    assert len(alerts) == 1
    assert alerts[0].first_person_id == "x"
    assert [v.person_id for v in alerts[0].visits] == ["x", "y"]


def test_copies_counted_once(spark):
    df = _matched(spark, [("x", 0, "1.0:0.0"), ("x", 10, "1.0:0.0")])
    doubled = df.unionByName(df.limit(1))
    lists = window_lists(doubled, "person_id", 3).collect()
    assert [r.visit_count for r in lists] == [2]


def test_alerts_for_dataframes_match_the_folder_job(spark, sf_small):
    from vigil.plans import alerts, inputs
    from vigil.sources.decode import valid_visits
    from vigil.sources.topics import read_topic
    visits = valid_visits(read_topic(spark, sf_small, "visit_log"))
    table = inputs.current_watchlist(spark, sf_small)
    got = alerts.alerts_for(visits, table, closed=True).drop("first_person_id")
    assert sorted(got.collect(), key=repr) == sorted(
        alerts.location_alerts_closed(spark, sf_small).collect(), key=repr)


def test_results_do_not_depend_on_partition_count(spark, sf_small):
    from vigil.plans import alerts, rewards
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append((sorted(rewards.order_rewards(spark, sf_small).collect(), key=repr),
                        sorted(alerts.location_alerts_closed(spark, sf_small).collect(),
                               key=repr)))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_alerts_for_keyed_variants_match_the_folder_jobs(spark, sf_small):
    from vigil.plans import alerts, inputs
    from vigil.sources.decode import valid_visits
    from vigil.sources.topics import read_topic
    visits = valid_visits(read_topic(spark, sf_small, "visit_log"))
    table = inputs.current_watchlist(spark, sf_small)
    by_place = alerts.alerts_for(visits, table, group_by="location_key").withColumnRenamed(
        "first_person_id", "person_id")
    assert sorted(by_place.collect(), key=repr) == sorted(
        alerts.location_alerts_by_location(spark, sf_small).collect(), key=repr)
    by_key = (alerts.alerts_for(visits, table, join_on="record_key", group_by="record_key")
              .withColumnRenamed("record_key", "group_key")
              .withColumnRenamed("first_person_id", "person_id"))
    assert sorted(by_key.collect(), key=repr) == sorted(
        alerts.location_alerts_by_record_key(spark, sf_small).collect(), key=repr)
