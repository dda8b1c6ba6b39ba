"""Order amounts decode exactly whatever their JSON spelling.

Amounts are generated for the test and written as plain decimals, with
trailing zeros, or in exponent notation; all rows are decoded in one job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.sources.decode import parse_orders

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

amounts = st.builds(
    lambda units, scale, sign: (Decimal(units).scaleb(-scale) * sign),
    st.integers(min_value=0, max_value=10 ** 12), st.integers(min_value=0, max_value=6),
    st.sampled_from([1, -1]))
spellings = st.sampled_from(["plain", "zeros", "exponent"])


def _spell(value: Decimal, how: str) -> str:
    if how == "plain":
        return format(value, "f")
    if how == "zeros":
        text = format(value, "f")
        return text + ("000" if "." in text else ".000")
    return format(value, "E")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, spellings), min_size=20, max_size=40))
def test_amounts_decode_exactly(spark, cases):
    rows = [(0, i, T0, "1", f'{{"customerId":1,"orderSum":{_spell(v, how)}}}')
            for i, (v, how) in enumerate(cases)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, "
                                     "log_time timestamp, record_key string, record_value string")
    got = {r.kafka_offset: (r.reason, r.order_sum) for r in parse_orders(df).collect()}
    for i, (value, _) in enumerate(cases):
        exact = value == value.quantize(Decimal("0.0001"))
        if exact and abs(value) < 10 ** 14:
            assert got[i] == (None, value), (i, cases[i], got[i])
        else:
            assert got[i][0] == "bad_amount", (i, cases[i], got[i])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-10 ** 15, max_value=10 ** 15),
                          st.sampled_from(["int", "fraction", "exponent", "quoted"])),
                min_size=20, max_size=40))
def test_visit_timestamps_must_be_non_negative_integers(spark, cases):
    spelled = {"int": "{}", "fraction": "{}.0", "exponent": "{}e0", "quoted": '"{}"'}
    rows = [(0, i, T0, "p", '{"personId":"p","locationId":"1.0:2.0","timestamp":'
             + spelled[how].format(ts) + "}") for i, (ts, how) in enumerate(cases)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, "
                                     "log_time timestamp, record_key string, record_value string")
    from vigil.sources.decode import parse_visits
    # event times this far out do not fit a Python datetime, so only these columns are read
    got = {r.kafka_offset: (r.reason, r.ts_ms)
           for r in parse_visits(df).select("kafka_offset", "reason", "ts_ms").collect()}
    for i, (ts, how) in enumerate(cases):
        if how == "int" and ts >= 0:
            assert got[i] == (None, ts)
        else:
            assert got[i][0] == "bad_timestamp"
