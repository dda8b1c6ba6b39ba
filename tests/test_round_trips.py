"""Encoders checked by exact round trips through the decoders."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.plans import alerts, ingest
from vigil.sources.decode import parse_orders, parse_visits, parse_watchlist
from vigil.sources.topics import ORDER_TOPIC, VISIT_TOPIC, WATCHLIST_TOPIC, read_topic


def _rows(df, cols):
    return sorted(df.select(*cols).collect(), key=repr)


def test_republished_records_decode_to_the_same_rows(spark, sf_small):
    out = ingest.republish_records(spark, sf_small)
    for topic, parse, cols in [
        (VISIT_TOPIC, parse_visits, ["kafka_partition", "kafka_offset", "record_key",
                                     "person_id", "location_id", "ts_ms"]),
        (ORDER_TOPIC, parse_orders, ["kafka_partition", "kafka_offset", "record_key",
                                     "order_id", "customer_id", "order_sum"]),
        (WATCHLIST_TOPIC, parse_watchlist, ["kafka_partition", "kafka_offset", "location_key",
                                            "deleted", "location_id", "name", "longitude",
                                            "latitude"]),
    ]:
        original = read_topic(spark, sf_small, topic)
        typed, _ = ingest.split_topic(original, topic)
        again = (out.where(F.col("topic") == topic)
                 .join(original.select("kafka_partition", "kafka_offset", "log_time").distinct(),
                       ["kafka_partition", "kafka_offset"])
                 .select("kafka_partition", "kafka_offset", "log_time", "record_key",
                         "record_value"))
        decoded = parse(again).where(F.col("reason").isNull())
        assert _rows(decoded, cols) == _rows(typed, cols)


def test_alert_values_parse_back_to_the_evidence(spark, sf_small):
    schema = ("personId string, personLocationDataList array<struct<personId:string,"
              "location:struct<locationId:string,name:string,longitude:double,latitude:double>,"
              "timestamp:bigint>>")
    recs = alerts.alert_records(spark, sf_small)
    parsed = recs.select("person_id", "window_start",
                         F.from_json("record_value", schema).alias("v"))
    back = parsed.select(
        "person_id", "window_start",
        F.transform("v.personLocationDataList", lambda e: F.struct(
            e["personId"].alias("person_id"),
            F.struct(e["location"]["locationId"].alias("location_id"),
                     e["location"]["name"].alias("name"),
                     e["location"]["longitude"].alias("longitude"),
                     e["location"]["latitude"].alias("latitude")).alias("location"),
            e["timestamp"].alias("ts_ms"))).alias("visits"))
    closed = alerts.location_alerts_closed(spark, sf_small).select(
        "person_id", "window_start", "visits")
    assert sorted(back.collect(), key=repr) == sorted(closed.collect(), key=repr)
