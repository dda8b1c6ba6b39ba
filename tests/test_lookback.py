"""Second looks at past visits: reference SQL and the laws that tie them to other jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root
from vigil.plans import alerts, lookback


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (lookback.visits_before_listing, lookback.VISITS_BEFORE_LISTING_SQL),
    (lookback.watchlist_stays, lookback.WATCHLIST_STAYS_SQL),
    (lookback.late_alert_corrections, lookback.LATE_ALERT_CORRECTIONS_SQL),
], ids=["listing", "stays", "corrections"])
def test_equals_reference_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert assert_same(job(spark, base), base, sql) > 0 or folder != "sf0.01"


def test_a_stay_over_midnight_of_a_very_active_person(spark):
    gap, midnight = 600_000, lookback.STAY_BUCKET_MS
    times = [midnight + k * gap for k in range(-300, 300)] + [midnight + 300 * gap + 1]
    rows = spark.createDataFrame([("p", t, t, 1, t // midnight) for t in times],
                                 "person_id string, start_ms long, end_ms long, visit_count long, day long")
    daily = lookback.joined_stays(rows, ["person_id", "day"], gap).drop("day")
    assert daily.count() > 2
    found = sorted(tuple(r) for r in lookback.joined_stays(daily, ["person_id"], gap).collect())
    assert found == [("p", times[0], times[-2], 600), ("p", times[-1], times[-1], 1)]


def test_corrections_complete_the_live_alerts(spark, sf_medium):
    key = ["person_id", "window_start"]
    sent = alerts.location_alerts_closed(spark, sf_medium)
    corrections = lookback.late_alert_corrections(spark, sf_medium).cache()
    columns = [*key, "visit_count"]
    patched = sent.join(corrections, key, "left_anti").select(*columns).union(corrections.select(*columns))
    closed = alerts.closed_rules_applied(spark, sf_medium).where("emitted").agg(F.max("window_end_ms")).first()[0]
    complete = alerts.location_alerts(spark, sf_medium).where(F.unix_millis("window_end") <= closed).select(*columns)
    assert sorted(map(tuple, patched.collect())) == sorted(map(tuple, complete.collect()))
    corrections.unpersist()
