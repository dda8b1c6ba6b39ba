"""Ingest jobs: typed tables, rejects, compaction and re-publishing.

Every record of a topic lands in exactly one of two tables: the typed table
when it is valid, the rejects table (with the first reason it fails)
otherwise.  Re-landed copies (same partition and offset) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.scan import time_bucket
from vigil.plans import sql_base
from vigil.session import new_work_dir
from vigil.sources import decode
from vigil.sources.topics import (
    ARRIVAL,
    ORDER_TOPIC,
    RECORD_ID,
    TOPICS,
    VISIT_TOPIC,
    WATCHLIST_TOPIC,
    drop_copies,
    read_topic,
)

_PARSERS = {
    VISIT_TOPIC: (decode.parse_visits, decode.VISIT_COLUMNS),
    ORDER_TOPIC: (decode.parse_orders, decode.ORDER_COLUMNS),
    WATCHLIST_TOPIC: (decode.parse_watchlist, decode.WATCHLIST_COLUMNS),
}

#: Largest log-time gap (seconds) between a record and its re-send.
RESEND_SECONDS = 60


def split_topic(records: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, rejects)`` of one topic's records, one row per record.

    Decoding comes first, so only narrow rows are shuffled to drop copies.
    """
    parse, columns = _PARSERS[topic]
    parsed = parse(records)
    typed = drop_copies(parsed.where(F.col("reason").isNull()).select(*columns))
    rejected = drop_copies(decode.rejects(parsed, topic))
    return typed, rejected


def store_decoded(spark: SparkSession, records: DataFrame, topic: str,
                  out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode a topic's records once, write them, and return ``(typed, rejects)``.

    Both are parts of one table, ``out_dir/status=typed`` and
    ``out_dir/status=rejected``.  Only rejected records keep their raw value.
    """
    parse, columns = _PARSERS[topic]
    valid = F.col("reason").isNull()
    kept = [c for c in dict.fromkeys([*columns, *decode.REJECT_COLUMNS])
            if c not in ("topic", "record_value")]
    decoded = drop_copies(parse(records).select(
        *kept, F.when(~valid, F.col("record_value")).alias("record_value"),
        F.when(valid, "typed").otherwise("rejected").alias("status")))
    decoded.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    stored = spark.read.schema(decoded.schema).parquet(out_dir)
    return (stored.where(F.col("status") == "typed").select(*columns),
            decode.rejects(stored.where(F.col("status") == "rejected"), topic))


def ingest_topic(spark: SparkSession, base: str, topic: str,
                 out_dir: str | None = None) -> DataFrame:
    """Write the typed and rejected records of a topic; return the typed ones."""
    out_dir = out_dir or new_work_dir(spark, f"ingest_{topic}")
    return store_decoded(spark, read_topic(spark, base, topic), topic, out_dir)[0]


def decode_visits(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated visits; invalid records go to a rejects table."""
    return ingest_topic(spark, base, VISIT_TOPIC, out_dir)


def decode_orders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed orders; invalid records go to a rejects table."""
    return ingest_topic(spark, base, ORDER_TOPIC, out_dir)


def decode_watchlist_changes(spark: SparkSession, base: str,
                             out_dir: str | None = None) -> DataFrame:
    """Typed watchlist upserts and deletes; invalid records go to a rejects table."""
    return ingest_topic(spark, base, WATCHLIST_TOPIC, out_dir)


def all_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid records of all three topics with the first reason each fails."""
    parts = [decode.rejects(_PARSERS[t][0](read_topic(spark, base, t)), t) for t in TOPICS]
    return drop_copies(reduce(DataFrame.unionByName, parts))


def record_rejects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table of invalid records across the topics."""
    out_dir = out_dir or new_work_dir(spark, "record_rejects")
    all_rejects(spark, base).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def landed_record_dedup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Compact each landed topic so every broker record appears once.

    One compacted table per topic is written (``topic=<name>``); compacting a
    compacted table changes nothing.  Producer re-sends (new offsets) stay.
    """
    out_dir = out_dir or new_work_dir(spark, "landed_record_dedup")
    for topic in TOPICS:
        (drop_copies(read_topic(spark, base, topic))
         .write.mode("overwrite").parquet(f"{out_dir}/topic={topic}"))
    return spark.read.parquet(out_dir).select(
        "topic", "kafka_partition", "kafka_offset", "log_time", "record_key", "record_value")


def canonical_values(spark: SparkSession, base: str) -> DataFrame:
    """Every valid record with its value re-encoded in canonical JSON.

    Visits: ``{personId, locationId, timestamp}``; orders: ``{orderId,
    customerId, orderSum}`` (orderId null when absent); watchlist upserts:
    ``{locationId, name, longitude, latitude}`` with the id derived from the
    coordinates; watchlist deletes: a null value.  Extra fields are dropped.
    """
    opts = {"ignoreNullFields": "false"}
    visits, _ = split_topic(read_topic(spark, base, VISIT_TOPIC), VISIT_TOPIC)
    orders, _ = split_topic(read_topic(spark, base, ORDER_TOPIC), ORDER_TOPIC)
    changes, _ = split_topic(read_topic(spark, base, WATCHLIST_TOPIC), WATCHLIST_TOPIC)
    v = visits.select(
        F.lit(VISIT_TOPIC).alias("topic"), *RECORD_ID, "record_key",
        F.to_json(F.struct(F.col("person_id").alias("personId"),
                           F.col("location_id").alias("locationId"),
                           F.col("ts_ms").alias("timestamp")), opts).alias("record_value"))
    o = orders.select(
        F.lit(ORDER_TOPIC).alias("topic"), *RECORD_ID, "record_key",
        F.to_json(F.struct(F.col("order_id").alias("orderId"),
                           F.col("customer_id").alias("customerId"),
                           F.col("order_sum").alias("orderSum")), opts).alias("record_value"))
    w = changes.select(
        F.lit(WATCHLIST_TOPIC).alias("topic"), *RECORD_ID,
        F.col("location_key").alias("record_key"),
        F.when(~F.col("deleted"), F.to_json(F.struct(
            F.col("location_id").alias("locationId"), F.col("name").alias("name"),
            F.col("longitude").alias("longitude"), F.col("latitude").alias("latitude")),
            opts)).alias("record_value"))
    return v.unionByName(o).unionByName(w)


def republish_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid record in canonical form to a folder partitioned by topic.

    A failed write fails the job.
    """
    out_dir = out_dir or new_work_dir(spark, "republish_records")
    canonical_values(spark, base).write.mode("overwrite").partitionBy("topic").parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        "topic", "kafka_partition", "kafka_offset", "record_key", "record_value")


def retry_duplicates(spark: SparkSession, base: str,
                     max_gap_seconds: int = RESEND_SECONDS) -> DataFrame:
    """Records that repeat the key and value of a record shortly before them.

    Per topic, records with a value are grouped by ``(record_key, SHA-256 of
    record_value)`` (null keys equal) and each is compared with the one before
    it in arrival order; it is a re-send when it came at most
    ``max_gap_seconds`` later.  Since log time never decreases in arrival
    order, the previous equal record is the latest candidate original.

    Log time is cut into bins as wide as the gap, and every record also stands
    in the bin after its own.  An original is then always in its re-send's bin,
    so a key and value sent over and over spread over many tasks.  Grouping on
    the value's 256-bit digest keeps multi-kilobyte values out of the shuffle;
    distinct values sharing one are not a practical concern.
    """
    gap = F.unix_millis("log_time") - F.unix_millis("original_time")
    before = Window.partitionBy("record_key", "value_digest", "bin").orderBy(*ARRIVAL)
    parts = []
    for topic in TOPICS:
        recs = drop_copies(
            read_topic(spark, base, topic).where(F.col("record_value").isNotNull())
            .select(*ARRIVAL, "record_key", F.sha2("record_value", 256).alias("value_digest")))
        own = time_bucket(F.col("log_time"), max_gap_seconds)
        binned = recs.select("*", F.posexplode(F.array(own, own + 1)).alias("shift", "bin"))
        paired = binned.select(
            F.lit(topic).alias("topic"), *ARRIVAL, "shift",
            F.lag("log_time").over(before).alias("original_time"),
            F.lag("kafka_partition").over(before).alias("original_partition"),
            F.lag("kafka_offset").over(before).alias("original_offset"))
        parts.append(paired.where((F.col("shift") == 0) & (gap <= F.lit(max_gap_seconds * 1000)))
                     .select("topic", *RECORD_ID, "original_partition", "original_offset",
                             gap.alias("gap_ms")))
    return reduce(DataFrame.unionByName, parts)


def record_key_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Valid records whose key is null or differs from the id in their value.

    Expected keys: the visit's personId; the order's customerId as decimal
    text; the watchlist upsert's ``longitude:latitude``.  For visits and
    watchlist changes the key rule is relaxed (any key, null included) so
    that null keys are reported.
    """
    vis = decode.parse_visits(read_topic(spark, base, VISIT_TOPIC), require_key=False)
    vis = vis.where(F.col("reason").isNull()).select(
        F.lit(VISIT_TOPIC).alias("topic"), *RECORD_ID, "record_key",
        F.col("person_id").alias("expected_key"))
    ords = decode.parse_orders(read_topic(spark, base, ORDER_TOPIC)).where(
        F.col("reason").isNull()).select(
        F.lit(ORDER_TOPIC).alias("topic"), *RECORD_ID, "record_key",
        F.col("customer_id").cast("string").alias("expected_key"))
    wl = decode.parse_watchlist(read_topic(spark, base, WATCHLIST_TOPIC), require_key=False)
    wl = wl.where(F.col("reason").isNull() & ~F.col("deleted")).select(
        F.lit(WATCHLIST_TOPIC).alias("topic"), *RECORD_ID, "record_key",
        F.col("location_id").alias("expected_key"))
    rows = vis.unionByName(ords).unionByName(wl)
    mismatch = F.col("record_key").isNull() | (F.col("record_key") != F.col("expected_key"))
    return drop_copies(rows.where(mismatch))


# -- reference SQL (DuckDB) ---------------------------------------------------

DECODE_VISITS_SQL = "WITH " + sql_base.VISITS_CTES + """
SELECT * FROM visits"""

DECODE_ORDERS_SQL = "WITH " + sql_base.ORDERS_CTES + """
SELECT kafka_partition, kafka_offset, log_time, record_key, order_id, customer_id, order_sum
FROM orders"""

DECODE_WATCHLIST_CHANGES_SQL = "WITH " + sql_base.WATCHLIST_CTES + """
SELECT kafka_partition, kafka_offset, log_time, location_key, deleted, location_id, name,
       longitude, latitude
FROM changes"""

_REJECT_COLUMNS = "kafka_partition, kafka_offset, log_time, record_key, record_value, reason"

RECORD_REJECTS_SQL = ("WITH " + sql_base.VISITS_CTES + "," + sql_base.ORDERS_CTES + ","
                      + sql_base.WATCHLIST_CTES + f"""
SELECT 'visit_log' AS topic, {_REJECT_COLUMNS} FROM visit_parsed WHERE reason IS NOT NULL
UNION ALL
SELECT 'order_log', {_REJECT_COLUMNS} FROM order_parsed WHERE reason IS NOT NULL
UNION ALL
SELECT 'watchlist_log', {_REJECT_COLUMNS} FROM wl_parsed WHERE reason IS NOT NULL""")

LANDED_RECORD_DEDUP_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS topic, kafka_partition, kafka_offset,
       timezone('UTC', log_time) AS log_time, record_key, record_value FROM {t}"""
    for t in ("visit_log", "order_log", "watchlist_log"))

_RESENDS = """
SELECT '{topic}' AS topic, kafka_partition, kafka_offset, p_partition AS original_partition,
       p_offset AS original_offset, gap_ms
FROM (SELECT *,
             lag(kafka_partition) OVER w AS p_partition, lag(kafka_offset) OVER w AS p_offset,
             epoch_ms(log_time) - epoch_ms(lag(log_time) OVER w) AS gap_ms
      FROM (SELECT DISTINCT kafka_partition, kafka_offset,
                   timezone('UTC', log_time) AS log_time, record_key, record_value
            FROM {topic}) WHERE record_value IS NOT NULL
      WINDOW w AS (PARTITION BY record_key, record_value
                   ORDER BY log_time, kafka_partition, kafka_offset))
WHERE p_offset IS NOT NULL AND gap_ms <= 60000"""

RETRY_DUPLICATES_SQL = " UNION ALL ".join(
    _RESENDS.format(topic=t) for t in ("visit_log", "order_log", "watchlist_log"))

RECORD_KEY_MISMATCHES_SQL = ("WITH " + sql_base.VISITS_CTES + "," + sql_base.ORDERS_CTES + ","
                             + sql_base.WATCHLIST_CTES + """
SELECT 'visit_log' AS topic, kafka_partition, kafka_offset, record_key,
       person_id AS expected_key
FROM visit_parsed
WHERE (reason IS NULL OR reason = 'null_key')
  AND json_type(record_value) = 'OBJECT'
  AND json_type(record_value, '$.personId') = 'VARCHAR'
  AND json_type(record_value, '$.locationId') = 'VARCHAR'
  AND coalesce(json_type(record_value, '$.timestamp'), '') IN ('BIGINT', 'UBIGINT')
  AND ts_ms >= 0
  AND (record_key IS NULL OR record_key <> person_id)
UNION ALL
SELECT 'order_log', kafka_partition, kafka_offset, record_key, CAST(customer_id AS VARCHAR)
FROM order_parsed
WHERE reason IS NULL AND (record_key IS NULL OR record_key <> CAST(customer_id AS VARCHAR))
UNION ALL
SELECT 'watchlist_log', kafka_partition, kafka_offset, record_key,
       CAST(longitude AS VARCHAR) || ':' || CAST(latitude AS VARCHAR)
FROM wl_parsed
WHERE (reason IS NULL OR (reason = 'null_key' AND json_valid(record_value)
       AND json_type(record_value) = 'OBJECT'
       AND json_type(record_value, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       AND json_type(record_value, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
  AND NOT deleted
  AND (record_key IS NULL
       OR record_key <> CAST(longitude AS VARCHAR) || ':' || CAST(latitude AS VARCHAR))""")
