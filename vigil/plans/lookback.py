"""Second looks at past visits: what live alerting missed, and stays instead of single visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import joins, watchlist
from vigil.operators.scan import number_bucket
from vigil.operators.windows import window_lists
from vigil.plans import inputs, sql_base
from vigil.plans.alerts import ALERT_COLUMNS, CLOSED_CTES, THRESHOLD, WINDOW_SECONDS, closed_rules_applied

#: Longest time between two visits of one stay.
STAY_GAP_SECONDS = 600
#: Visits of a person to a place are first joined within a day, then across days.
STAY_BUCKET_MS = 86_400_000


def visits_before_listing(spark: SparkSession, base: str) -> DataFrame:
    """Visits to places that were listed only later, with the entry that came and when.

    At the visit's log time the place was not on the watchlist, or no longer.  Such
    visits are leads that no live job can give.
    """
    gaps = watchlist.unlisted_before(inputs.watchlist_changes(spark, base))
    table = joins.broadcast_if_small(gaps, row_bound=inputs.watchlist_row_bound(spark, base))
    visits = inputs.visits(spark, base, dedupe=False).withColumnRenamed("location_id", "visited")
    found = visits.join(table, (F.col("visited") == F.col("location_key"))
                        & (F.col("unlisted_from").isNull() | (F.col("unlisted_from") <= F.col("log_time")))
                        & (F.col("log_time") < F.col("listed_at")))
    # copies are removed after the lookup, which leaves few visits
    return found.select("kafka_partition", "kafka_offset", "person_id", "ts_ms", "location_key", "listed_at",
                        "location_id", "name", "longitude", "latitude").distinct()


def joined_stays(parts: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Join ``parts`` (``start_ms, end_ms, visit_count``) of each key that lie at most ``gap_ms`` apart."""
    order = Window.partitionBy(*keys).orderBy("start_ms")
    before = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_ms") - before > gap_ms, F.lit(True)).cast("int")
    numbered = parts.withColumn("_begins", begins).withColumn(
        "_stay", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_stay").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("visit_count").alias("visit_count")).drop("_stay")


def watchlist_stays(spark: SparkSession, base: str, gap_seconds: int = STAY_GAP_SECONDS) -> DataFrame:
    """Each person's stays at watched places: visits at most ``gap_seconds`` apart make one stay.

    Joined day by day first, so a very active person is spread over tasks; only the
    stays of the days are then joined with one another.
    """
    visits = inputs.matched_visits(spark, base).select(
        "person_id", "location_key", F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"),
        F.lit(1).cast("long").alias("visit_count"), number_bucket(F.col("ts_ms"), STAY_BUCKET_MS).alias("_day"))
    keys = ["person_id", "location_key"]
    daily = joined_stays(visits, [*keys, "_day"], gap_seconds * 1000).drop("_day")
    return joined_stays(daily, keys, gap_seconds * 1000).select(*keys, "start_ms", "end_ms", "visit_count")


def late_alert_corrections(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                           threshold: int = THRESHOLD) -> DataFrame:
    """Complete alerts of closed windows for which the live job sent none or an incomplete one.

    The close rules mark the visits that the live job dropped as late, so one grouping
    tells what it sent and what it should have sent.
    """
    closed = closed_rules_applied(spark, base, window_seconds).where("emitted")
    kept = F.sum(F.when(F.col("late"), 0).otherwise(1))
    complete = window_lists(closed, "person_id", window_seconds, min_count=threshold + 1, extra_aggs={"_kept": kept})
    sent = F.when(F.col("_kept") > threshold, F.col("_kept")).otherwise(0)
    return (complete.withColumn("emitted_count", sent.cast("long")).where("visit_count > emitted_count")
            .withColumn("kind", F.when(F.col("emitted_count") == 0, "missed").otherwise("incomplete"))
            .select(*ALERT_COLUMNS[:3], "kind", "emitted_count", *ALERT_COLUMNS[3:]))


VISITS_BEFORE_LISTING_SQL = "WITH " + sql_base.VISITS_CTES + "," + sql_base.WATCHLIST_CTES + """,
last_change AS (
  SELECT v.*, c.deleted FROM visits v ASOF LEFT JOIN changes c
    ON v.location_id = c.location_key AND v.log_time >= c.log_time)
SELECT v.kafka_partition, v.kafka_offset, v.person_id, v.ts_ms, c.location_key, c.log_time AS listed_at,
       c.location_id, c.name, c.longitude, c.latitude
FROM last_change v JOIN changes c
  ON v.location_id = c.location_key AND c.log_time > v.log_time AND NOT c.deleted
WHERE coalesce(v.deleted, true)
QUALIFY row_number() OVER (PARTITION BY v.kafka_partition, v.kafka_offset
                           ORDER BY c.log_time, c.kafka_partition, c.kafka_offset) = 1"""

WATCHLIST_STAYS_SQL = "WITH " + sql_base.MATCHED_CTES + f""",
begins AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY person_id, location_key ORDER BY ts_ms)
                     > {STAY_GAP_SECONDS * 1000}, true) AS b FROM matched),
numbered AS (
  SELECT *, sum(b::INT) OVER (PARTITION BY person_id, location_key ORDER BY ts_ms
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay FROM begins)
SELECT person_id, location_key, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS visit_count
FROM numbered GROUP BY person_id, location_key, stay"""

LATE_ALERT_CORRECTIONS_SQL = "WITH " + CLOSED_CTES + f""",
sent AS (SELECT person_id, ws, count(*) AS n FROM kept GROUP BY ALL HAVING count(*) > 2),
complete AS (
  SELECT person_id, ws, count(*) AS n, list({sql_base.VISIT_ELEMENT} ORDER BY {sql_base.ARRIVAL_ORDER}) AS visits
  FROM clocked WHERE ws + 60000 <= final_ms GROUP BY ALL HAVING count(*) > 2)
SELECT person_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       CASE WHEN sent.n IS NULL THEN 'missed' ELSE 'incomplete' END AS kind,
       coalesce(sent.n, 0) AS emitted_count, complete.n AS visit_count, visits
FROM complete LEFT JOIN sent USING (person_id, ws) WHERE complete.n > coalesce(sent.n, 0)"""
