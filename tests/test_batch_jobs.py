"""Every batch job against its reference SQL, plus approximate and plan checks.

The reference SQL restates each job's result in DuckDB over the same
landed tables; the ``odd`` tables add nulls, repeated rows and repeated
keys.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from vigil.plans import alerts, contacts, rewards


def test_contact_clusters_match_brute_force(spark, sf_small):
    """Connected components of all co-visit pairs, computed in DuckDB and Python."""
    sql = alerts.sql_base.MATCHED_CTES.join(["WITH ", """
SELECT DISTINCT a.person_id AS u, b.person_id AS v
FROM matched a JOIN matched b
  ON a.location_key = b.location_key AND a.ts_ms // 60000 = b.ts_ms // 60000
 AND a.person_id < b.person_id"""])
    _, pairs = duckdb_rows(sf_small, sql)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in pairs:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = {(x, root, len(group)) for root, group in members.items() for x in group}
    got = {tuple(r) for r in contacts.contact_clusters(spark, sf_small).collect()}
    assert got == expected


def test_contact_joins_send_no_side_through_the_driver(spark, sf_small):
    """Both sides hold people or visits, however small the tables at hand."""
    for job in (contacts.co_visit_links, contacts.contact_clusters):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_partition_clock_alerts_are_closed_alerts_when_one_partition(spark, sf_small):
    one = contacts.location_alerts_partition_clock(spark, sf_small, partitions=1).drop(
        "clock_partition")
    assert sorted(one.collect(), key=repr) == sorted(
        alerts.location_alerts_closed(spark, sf_small).collect(), key=repr)


def test_alert_records_decode_back(spark, sf_small):
    from vigil.functions.keys import windowed_key_parts
    recs = alerts.alert_records(spark, sf_small)
    key, start = windowed_key_parts(F.col("record_key"))
    parsed = recs.select("person_id", F.unix_millis("window_start").alias("ws"),
                         key.alias("k"), start.alias("s"),
                         F.get_json_object("record_value", "$.personId").alias("p"))
    assert parsed.where("k != person_id OR s != ws OR p != person_id").count() == 0
    assert recs.count() == alerts.location_alerts_closed(spark, sf_small).count()
