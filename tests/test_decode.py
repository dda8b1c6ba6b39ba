"""Decoding and validating topic records, with hand-built odd values.

All keys and values here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vigil.sources.decode import parse_orders, parse_visits, parse_watchlist

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _records(spark, rows):
    data = [(0, i, T0, key, value) for i, (key, value) in enumerate(rows)]
    return spark.createDataFrame(
        data, "kafka_partition int, kafka_offset bigint, log_time timestamp, "
              "record_key string, record_value string")


def test_visit_rules_and_reasons(spark):
    rows = [
        ("p1", '{"personId":"p1","locationId":"1.0:2.0","timestamp":5}'),
        ("p1", '{"timestamp":0, "locationId":" 1.0:2.0 ", "personId":"P1","extra":{"a":[1]}}'),
        (None, '{"personId":"p1","locationId":"1.0:2.0","timestamp":5}'),
        ("p1", None),
        ("p1", "{oops"),
        ("p1", "[]"),
        ("p1", "null"),
        ("p1", ""),
        ("p1", '{"personId":7,"locationId":"1.0:2.0","timestamp":5}'),
        ("p1", '{"personId":"p1","locationId":null,"timestamp":5}'),
        ("p1", '{"personId":"p1","locationId":"1.0:2.0","timestamp":"5"}'),
        ("p1", '{"personId":"p1","locationId":"1.0:2.0","timestamp":5.0}'),
        ("p1", '{"personId":"p1","locationId":"1.0:2.0","timestamp":-1}'),
        ("p1", '{"personId":"p1","locationId":"1.0:2.0","timestamp":1e3}'),
        ("p1", '{"personId":"p1","locationId":"1.0:2.0","timestamp":99999999999999999999}'),
        ("p1", '{"PersonId":"p1","locationId":"1.0:2.0","timestamp":5}'),
    ]
    got = parse_visits(_records(spark, rows)).orderBy("kafka_offset").collect()
    reasons = [r.reason for r in got]
    assert reasons == [None, None, "null_key", "null_value", "not_object", "not_object",
                       "not_object", "not_object", "bad_person", "bad_location",
                       "bad_timestamp", "bad_timestamp", "bad_timestamp", "bad_timestamp",
                       "bad_timestamp", "bad_person"]
    assert (got[1].person_id, got[1].location_id, got[1].ts_ms) == ("P1", " 1.0:2.0 ", 0)


def test_order_amounts_exact(spark):
    rows = [
        ("100", '{"orderId":105,"customerId":100,"orderSum":10.2}'),
        ("100", '{"customerId":100,"orderSum":1.234E1,"channel":"web"}'),
        ("100", '{"orderSum":12.50000,"customerId":100,"orderId":null}'),
        (None, '{"orderId":"7","customerId":100,"orderSum":-5}'),
        ("100", '{"orderId":1,"customerId":100,"orderSum":12.345678}'),
        ("100", '{"orderId":1,"customerId":100,"orderSum":"12.5"}'),
        ("100", '{"orderId":1,"customerId":100,"orderSum":100000000000000}'),
        ("100", '{"orderId":1,"customerId":"100","orderSum":1}'),
        ("100", '{"orderId":1,"orderSum":1}'),
        ("100", '{"orderId":1,"customerId":100,"orderSum":null}'),
        ("100", None),
        ("100", '{"orderId":1,"customerId":100,"orderSum":99999999999999.9999}'),
    ]
    got = parse_orders(_records(spark, rows)).orderBy("kafka_offset").collect()
    assert [r.reason for r in got] == [None, None, None, None, "bad_amount", "bad_amount",
                                       "bad_amount", "bad_customer", "bad_customer",
                                       "bad_amount", "null_value", None]
    assert [r.order_sum for r in got[:4]] == [Decimal("10.2"), Decimal("12.34"),
                                              Decimal("12.5"), Decimal("-5")]
    assert [r.order_id for r in got[:4]] == [105, None, None, None]
    assert got[11].order_sum == Decimal("99999999999999.9999")


def test_watchlist_changes(spark):
    rows = [
        ("0.0:-0.0", '{"name":"Zero","longitude":0.0,"latitude":-0.0}'),
        (" 12.5:3.0", '{"locationId":"x","name":"Caf\\u00e9","longitude":12.5,"latitude":3}'),
        ("100.0:105.0", '{"longitude":100,"latitude":105,"name":null}'),
        ("100.0:105.0", None),
        (None, None),
        ("k", '{"longitude":"1.0","latitude":2.0,"name":"q"}'),
        ("k", "{oops"),
        ("k", '{"longitude":1.0,"name":"no latitude"}'),
    ]
    got = parse_watchlist(_records(spark, rows)).orderBy("kafka_offset").collect()
    assert [r.reason for r in got] == [None, None, None, None, "null_key", "bad_coordinates",
                                       "not_object", "bad_coordinates"]
    assert [r.location_id for r in got[:4]] == ["0.0:-0.0", "12.5:3.0", "100.0:105.0", None]
    assert got[1].name == "Café" and got[1].location_key == " 12.5:3.0"
    assert got[3].deleted and not got[0].deleted


def _values(spark, values):
    rows = [(0, k, "key", value) for k, value in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, record_key string, record_value string").selectExpr(
        "kafka_partition", "kafka_offset", "timestamp_seconds(0) AS log_time", "record_key", "record_value")


def test_text_after_the_value_is_invalid(spark):
    visit = '{"personId": "p", "locationId": "1.0:2.0", "timestamp": 5}'
    values = [visit, f" {visit}\n", f"{visit} x", f"{visit}{visit}", f"{visit},{visit}", f"{visit}] x", f"[{visit}]", ""]
    reasons = [r.reason for r in parse_visits(_values(spark, values)).orderBy("kafka_offset").collect()]
    assert reasons == [None, None] + ["not_object"] * 6


def test_amounts_are_exact(spark):
    good = {"12.34": "12.3400", "1.234E1": "12.3400", "12.50000": "12.5000", "99999999999999.9999E0": "99999999999999.9999",
            "-0.0001": "-0.0001", "0e99": "0.0000", "0.00000": "0.0000", "5": "5.0000", "1e2": "100.0000"}
    bad = ["12.3400000000000000000001", "0.00001", "1E14", "100000000000000", "1e-5", "1e99999999999", '"5"', "null"]
    rows = parse_orders(_values(spark, [f'{{"customerId": 1, "orderSum": {x}}}' for x in [*good, *bad]])).orderBy("kafka_offset").collect()
    assert [str(r.order_sum) for r in rows] == [*good.values(), *["None"] * len(bad)]
    assert [r.reason for r in rows] == [None] * len(good) + ["bad_amount"] * len(bad)


def test_names_and_far_timestamps(spark):
    names = ['"a"', "5", '{"b": 1}', "null"]
    rows = parse_watchlist(_values(spark, [f'{{"name": {x}, "longitude": 1, "latitude": 2}}' for x in names])).orderBy("kafka_offset")
    assert [r.name for r in rows.collect()] == ["a", None, None, None]
    # nanoseconds where milliseconds belong: valid, but no instant that a timestamp can hold
    far = parse_visits(_values(spark, ['{"personId": "p", "locationId": "x", "timestamp": 9223372036854775807}'])).first()
    assert far.reason is None and far.event_time is None and far.ts_ms == 2 ** 63 - 1
