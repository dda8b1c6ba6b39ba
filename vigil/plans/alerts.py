"""Location alerts: too many watchlist visits within an event-time window.

Visits are matched to the watchlist, grouped by a key (person, watched
location or record key) and tumbling window, and a group with more than
``threshold`` visits raises an alert carrying its visits, in arrival order,
as evidence.

Two families of rules:

* *all windows* (``location_alerts`` and friends): every matched visit
  counts, late or not, and every window is reported;
* *closed windows* (``location_alerts_closed``): one event-time clock runs
  over matched visits in arrival order; a visit whose window already ended
  by that clock is dropped as late (zero grace), and a window is reported
  only once the clock has passed its end (emit on close).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.keys import windowed_key
from vigil.functions.time import ms_to_timestamp, utc_day
from vigil.operators.audit import Taps
from vigil.operators.joins import lookup_join
from vigil.operators.scan import number_bucket
from vigil.operators.windows import close_rules, window_lists
from vigil.plans import inputs, sql_base
from vigil.session import materialize, new_work_dir
from vigil.sources.topics import VISIT_TOPIC, drop_copies, read_topic
from vigil.sources.decode import VISIT_COLUMNS, parse_visits

#: Window size (seconds) and threshold of the alert job.
WINDOW_SECONDS = 60
THRESHOLD = 2
#: Width of the offset buckets that a partition's clock is scanned in.
OFFSET_BUCKET = 100_000

ALERT_COLUMNS = ["person_id", "window_start", "window_end", "visit_count", "visits"]
KEYED_COLUMNS = ["window_start", "window_end", "person_id", "visit_count", "visits"]


def alerts_from_matched(matched: DataFrame, window_seconds: int = WINDOW_SECONDS,
                        threshold: int = THRESHOLD, group_col: str = "person_id") -> DataFrame:
    """Window lists of matched visits with more than ``threshold`` visits."""
    return window_lists(matched, group_col, window_seconds, min_count=threshold + 1)


def alerts_for(visits: DataFrame, watchlist: DataFrame, window_seconds: int = WINDOW_SECONDS,
               threshold: int = THRESHOLD, join_on: str = "location_id",
               group_by: str = "person_id", closed: bool = False) -> DataFrame:
    """Location alerts over DataFrames already decoded.

    ``visits`` has ``kafka_partition, kafka_offset, log_time, record_key,
    person_id, location_id, ts_ms`` (one row per record when ``closed``);
    ``watchlist`` has ``location_key, location_id, name, longitude,
    latitude``.  ``join_on`` is the visit column matched to the watchlist key
    and ``group_by`` the column alerts are grouped by (``person_id``,
    ``location_key`` or ``record_key``).  With ``closed`` the zero-grace and
    emit-on-close rules apply.  Output: ``group_by`` plus the window, the
    first visitor, the count and the visits in arrival order.
    """
    matched = lookup_join(visits, watchlist, on=join_on)
    if closed:
        found = alerts_from_closed(close_rules(drop_copies(matched), window_seconds),
                                   window_seconds, threshold, group_by)
    else:
        found = alerts_from_matched(matched, window_seconds, threshold, group_by)
    return found.select(group_by, "window_start", "window_end", "first_person_id",
                        "visit_count", "visits")


def _written_alerts(spark: SparkSession, alerts: DataFrame, out_dir: str,
                    key: str = "person_id") -> DataFrame:
    """Write alerts with their topic key, ``key`` and window start; return them as written."""
    alerts.withColumn("alert_key", windowed_key(F.col(key), F.unix_millis("window_start"))
                      ).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).drop("alert_key")


def location_alerts(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                    threshold: int = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """People with more than ``threshold`` watchlist visits in one window.

    The alerts are written to ``out_dir``, keyed by person and window.
    """
    out_dir = out_dir or new_work_dir(spark, "location_alerts")
    return _written_alerts(spark, person_alerts(spark, base, window_seconds, threshold), out_dir)


def person_alerts(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                  threshold: int = THRESHOLD) -> DataFrame:
    """The alerts of :func:`location_alerts`, not written.

    All windows and all matched visits (late ones included) count.  One
    shuffle: visits are matched by a broadcast lookup, then grouped by
    person and window; the grouping also drops re-landed copies.
    """
    matched = inputs.matched_visits(spark, base, dedupe=False)
    return alerts_from_matched(matched, window_seconds, threshold).select(*ALERT_COLUMNS)


def window_visit_lists(spark: SparkSession, base: str,
                       window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every person's matched visits per window, before any threshold."""
    matched = inputs.matched_visits(spark, base, dedupe=False)
    return window_lists(matched, "person_id", window_seconds).select(*ALERT_COLUMNS)


def location_alerts_by_location(spark: SparkSession, base: str,
                                window_seconds: int = WINDOW_SECONDS,
                                threshold: int = THRESHOLD) -> DataFrame:
    """Watched locations visited more than ``threshold`` times in one window.

    Names the group's first visitor in arrival order.
    """
    matched = inputs.matched_visits(spark, base, dedupe=False)
    return (alerts_from_matched(matched, window_seconds, threshold, "location_key")
            .select("location_key", *KEYED_COLUMNS[:2],
                    F.col("first_person_id").alias("person_id"), *KEYED_COLUMNS[3:]))


def location_alerts_by_record_key(spark: SparkSession, base: str,
                                  window_seconds: int = WINDOW_SECONDS,
                                  threshold: int = THRESHOLD) -> DataFrame:
    """The keyed job as written: visits match and group on their record key.

    The visit's ``locationId`` is not read for matching; with person-keyed
    visits this only matches records whose key is a watched location id.
    """
    matched = inputs.matched_visits(spark, base, dedupe=False, on="record_key")
    return (alerts_from_matched(matched, window_seconds, threshold, "record_key")
            .select(F.col("record_key").alias("group_key"), *KEYED_COLUMNS[:2],
                    F.col("first_person_id").alias("person_id"), *KEYED_COLUMNS[3:]))


def location_alerts_asof(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                         threshold: int = THRESHOLD) -> DataFrame:
    """Alerts where each visit sees the watchlist as it stood at its arrival."""
    matched = inputs.asof_matched_visits(spark, base, dedupe=False)
    return alerts_from_matched(matched, window_seconds, threshold).select(*ALERT_COLUMNS)


# -- closed windows ----------------------------------------------------------

def closed_rules_applied(spark: SparkSession, base: str,
                         window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Matched visits (one per record) with ``clock_ms``, ``late`` and ``emitted``.

    The matched visits feed both levels of the clock scan, so they are
    written once and read back rather than decoded twice.
    """
    matched = materialize(spark, inputs.matched_visits(spark, base, dedupe=True), "matched")
    return close_rules(matched, window_seconds)


def alerts_from_closed(closed: DataFrame, window_seconds: int = WINDOW_SECONDS,
                       threshold: int = THRESHOLD, group_col: str = "person_id") -> DataFrame:
    """Alerts of emitted windows over kept (not late) visits."""
    kept = closed.where(~F.col("late") & F.col("emitted"))
    return alerts_from_matched(kept, window_seconds, threshold, group_col)


def _split_late(spark: SparkSession, closed: DataFrame, out_dir: str) -> DataFrame:
    """Write visits with late ones apart (``late=true``, the side output); read them back."""
    closed.write.mode("overwrite").partitionBy("late").parquet(out_dir)
    return spark.read.schema(closed.schema).parquet(out_dir)


def location_alerts_closed(spark: SparkSession, base: str,
                           window_seconds: int = WINDOW_SECONDS,
                           threshold: int = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Alerts under zero-grace late drops and emit-on-close.

    Every row's window also appears in :func:`location_alerts`.  One run writes
    the alerts to ``out_dir/alerts`` and the visits to ``out_dir/visits``, where
    those dropped as late stand apart.
    """
    out_dir = out_dir or new_work_dir(spark, "location_alerts_closed")
    closed = _split_late(spark, closed_rules_applied(spark, base, window_seconds),
                         out_dir + "/visits")
    alerts = alerts_from_closed(closed, window_seconds, threshold).select(*ALERT_COLUMNS)
    return _written_alerts(spark, alerts, out_dir + "/alerts")


def location_alerts_by_record_key_closed(spark: SparkSession, base: str,
                                         window_seconds: int = WINDOW_SECONDS,
                                         threshold: int = THRESHOLD,
                                         out_dir: str | None = None) -> DataFrame:
    """The keyed job under the close rules, with one clock per topic partition.

    Visits match and group on their record key, so a group never leaves its
    partition, and that partition's matched visits alone, in offset order, decide
    what is late and which windows close.  Writes ``visits`` (late ones apart),
    ``alerts`` and their topic ``records`` below ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "location_alerts_by_record_key_closed")
    matched = materialize(spark, inputs.matched_visits(spark, base, on="record_key"), "matched")
    closed = close_rules(matched, window_seconds, partition_by=("kafka_partition",),
                         order_by=("kafka_offset",),
                         bucket=number_bucket(F.col("kafka_offset"), OFFSET_BUCKET))
    grouped = _split_late(spark, closed, out_dir + "/visits").withColumn(
        "group", F.struct("kafka_partition", F.col("record_key").alias("group_key")))
    alerts = alerts_from_closed(grouped, window_seconds, threshold, "group").select(
        "group.*", *KEYED_COLUMNS[:2], F.col("first_person_id").alias("person_id"),
        *KEYED_COLUMNS[3:])
    written = _written_alerts(spark, alerts, out_dir + "/alerts", "group_key")
    encode_alerts(written, "group_key").write.mode("overwrite").parquet(out_dir + "/records")
    return written


def late_visits(spark: SparkSession, base: str,
                window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Matched visits dropped as late: the side output of the closed-window job."""
    closed = closed_rules_applied(spark, base, window_seconds)
    return closed.where(F.col("late")).select(
        "kafka_partition", "kafka_offset", "person_id", "location_id", "ts_ms",
        ms_to_timestamp(F.col("window_start_ms")).alias("window_start"), "clock_ms")


def _visit_json_struct(v):
    return F.struct(
        v["person_id"].alias("personId"),
        F.struct(v["location"]["location_id"].alias("locationId"),
                 v["location"]["name"].alias("name"),
                 v["location"]["longitude"].alias("longitude"),
                 v["location"]["latitude"].alias("latitude")).alias("location"),
        v["ts_ms"].alias("timestamp"))


def encode_alerts(alerts: DataFrame, key: str = "person_id", others: tuple[str, ...] = ()) -> DataFrame:
    """Alerts as output-topic records: binary key of ``key`` and window, and JSON value.

    The value is ``{personId, personLocationDataList: [{personId, location:
    {locationId, name, longitude, latitude}, timestamp}]}``, nulls written.
    Columns ``others`` are passed on.
    """
    value = F.struct(F.col("person_id").alias("personId"),
                     F.transform("visits", _visit_json_struct).alias("personLocationDataList"))
    return alerts.select(
        *others, key, "window_start",
        windowed_key(F.col(key), F.unix_millis("window_start")).alias("record_key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("record_value"))


def alert_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Closed-window alerts as topic records, written to a topic-shaped folder."""
    records = encode_alerts(location_alerts_closed(spark, base))
    out_dir = out_dir or new_work_dir(spark, "alert_records")
    records.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


STAGES = ("records", "valid_visits", "matched", "kept", "groups", "emitted", "alerts")


def alert_stage_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                       window_seconds: int = WINDOW_SECONDS,
                       threshold: int = THRESHOLD) -> DataFrame:
    """Record counts at each stage of the closed-window job.

    The counts are observed (``DataFrame.observe``) while the same run
    writes the alerts, the way log taps between the stages would see them:
    records, valid_visits, matched, kept, groups, emitted, alerts.
    """
    taps = Taps()
    tap = taps.tap
    decoded = parse_visits(read_topic(spark, base, VISIT_TOPIC)).select(*VISIT_COLUMNS, "reason")
    records = tap(drop_copies(decoded), "records")
    valid = tap(records.where(F.col("reason").isNull()).drop("reason"), "valid_visits")
    matched = tap(lookup_join(valid, inputs.current_watchlist(spark, base),
                              row_bound=inputs.watchlist_row_bound(spark, base)), "matched")
    matched = materialize(spark, matched, "matched")
    kept = tap(close_rules(matched, window_seconds).where(~F.col("late")), "kept")
    groups = tap(window_lists(kept, "person_id", window_seconds,
                              extra_aggs={"emitted": F.max("emitted")}), "groups")
    emitted = tap(groups.where(F.col("emitted")), "emitted")
    alerts = tap(emitted.where(F.col("visit_count") > threshold), "alerts")
    out_dir = out_dir or new_work_dir(spark, "alert_stage_counts")
    alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(out_dir)
    counts = taps.counts()
    rows = [(name, counts[name]) for name in STAGES]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def alert_groups(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                 threshold: int = THRESHOLD) -> DataFrame:
    """Alerting (person, window) groups without their evidence lists.

    ``person_id, window_start, visit_count, keys`` (the distinct watchlist
    keys visited).  Summaries of alerts need only these, so no visit list
    is built or shuffled.
    """
    matched = inputs.matched_visits(spark, base, dedupe=True)
    ws = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(int(window_seconds) * 1000))
    groups = matched.groupBy("person_id", ws.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("visit_count"), F.collect_set("location_key").alias("keys"))
    return groups.where(F.col("visit_count") > threshold).select(
        "person_id", ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
        "visit_count", "keys")


def repeat_alert_persons(spark: SparkSession, base: str, min_windows: int = 3,
                         window_seconds: int = WINDOW_SECONDS,
                         threshold: int = THRESHOLD) -> DataFrame:
    """People with alerts in at least ``min_windows`` windows.

    ``places`` counts the distinct watchlist keys among their alert visits;
    keys are gathered per alert and counted after an explode, so no
    person's visits are collected into one row.
    """
    alerts = alert_groups(spark, base, window_seconds, threshold)
    per_person = alerts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.sum("visit_count").alias("alert_visits"))
    places = (alerts.select("person_id", F.explode("keys").alias("location_key"))
              .groupBy("person_id").agg(F.countDistinct("location_key").alias("places")))
    return (per_person.where(F.col("alert_windows") >= min_windows)
            .join(places, "person_id", "left")
            .select("person_id", "alert_windows", "first_window_start", "last_window_start",
                    "alert_visits", "places"))


def daily_alert_summary(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                        threshold: int = THRESHOLD) -> DataFrame:
    """Per UTC day of the window start: alerts, alerted people, visits in alerts."""
    alerts = alert_groups(spark, base, window_seconds, threshold)
    return alerts.groupBy(utc_day(F.col("window_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("person_id").alias("persons"),
        F.sum("visit_count").alias("visits"))


def alert_hotspots(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Per watched location and UTC day of the window: the alerts it appears in.

    ``location_key, day, alerts`` (person alerts whose evidence includes the
    location) and ``persons`` (distinct people among them), to rank the
    places that drive alerts.
    """
    groups = alert_groups(spark, base, window_seconds, threshold)
    return (groups.select("person_id", utc_day(F.col("window_start")).alias("day"),
                          F.explode("keys").alias("location_key"))
            .groupBy("location_key", "day").agg(
                F.count(F.lit(1)).alias("alerts"),
                F.countDistinct("person_id").alias("persons")))


def alert_threshold_sweep(spark: SparkSession, base: str,
                          window_sizes: tuple[int, ...] = (60, 300, 3600, 86400),
                          thresholds: tuple[int, ...] = (1, 2, 3, 5)) -> DataFrame:
    """Alert volumes for every window size and threshold, in one pass.

    Each matched visit is counted once per window size (an ``explode`` of
    the sizes), groups are counted once, and every group is checked against
    every threshold; nothing is re-read per parameter.
    """
    matched = inputs.matched_visits(spark, base, dedupe=True)
    sizes = F.array(*[F.lit(int(w)) for w in window_sizes])
    per_size = matched.select("person_id", "ts_ms", F.explode(sizes).alias("window_seconds"))
    w_ms = F.col("window_seconds").cast("long") * 1000
    groups = (per_size.withColumn("window_start_ms", F.col("ts_ms") - F.pmod("ts_ms", w_ms))
              .groupBy("window_seconds", "person_id", "window_start_ms")
              .agg(F.count(F.lit(1)).alias("visit_count")))
    checked = groups.select("*", F.explode(F.array(*[F.lit(int(n)) for n in thresholds]))
                            .alias("threshold"))
    hit = F.col("visit_count") > F.col("threshold")
    return checked.groupBy("window_seconds", "threshold").agg(
        F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("alerts"),
        F.countDistinct(F.when(hit, F.col("person_id"))).alias("persons"),
        F.sum(F.when(hit, F.col("visit_count")).otherwise(0)).cast("long").alias("alert_visits"))


def alert_evidence(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Alerts flattened to one row per visit, with its 1-based list position."""
    alerts = person_alerts(spark, base, window_seconds, threshold)
    return alerts.select("person_id", "window_start",
                         F.posexplode("visits").alias("pos", "v")).select(
        "person_id", "window_start", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("v.ts_ms").alias("ts_ms"),
        F.col("v.location.location_id").alias("location_id"),
        F.col("v.location.name").alias("name"),
        F.col("v.location.longitude").alias("longitude"),
        F.col("v.location.latitude").alias("latitude"))


# -- reference SQL (DuckDB) ---------------------------------------------------

def _alerts_sql(group: str, group_out: str, source: str = "matched", having: str = "> 2",
                window_ms: int = 60_000, first_person: bool = False) -> str:
    first = (", arg_min(person_id, struct_pack(a := log_time, b := kafka_partition, "
             "c := kafka_offset)) AS person_id" if first_person else "")
    return f"""
SELECT {group} AS {group_out}, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {window_ms}) * 1000) AS window_end{first},
       count(*) AS visit_count,
       list({sql_base.VISIT_ELEMENT} ORDER BY {sql_base.ARRIVAL_ORDER}) AS visits
FROM (SELECT *, ts_ms - ts_ms % {window_ms} AS ws FROM {source})
GROUP BY {group}, ws HAVING count(*) {having}"""


LOCATION_ALERTS_SQL = "WITH " + sql_base.MATCHED_CTES + _alerts_sql("person_id", "person_id")

WINDOW_VISIT_LISTS_SQL = "WITH " + sql_base.MATCHED_CTES + _alerts_sql(
    "person_id", "person_id", having=">= 1")

LOCATION_ALERTS_BY_LOCATION_SQL = "WITH " + sql_base.MATCHED_CTES + _alerts_sql(
    "location_key", "location_key", first_person=True)

LOCATION_ALERTS_BY_RECORD_KEY_SQL = "WITH " + sql_base.VISITS_CTES + "," + \
    sql_base.WATCHLIST_CTES + """,
matched AS (
  SELECT v.*, w.location_key, w.location_id AS entry_id, w.name, w.longitude, w.latitude
  FROM visits v JOIN watchlist w ON v.record_key = w.location_key)""" + _alerts_sql(
    "record_key", "group_key", first_person=True)

ASOF_MATCHED_CTES = sql_base.VISITS_CTES + "," + sql_base.WATCHLIST_CTES + """,
asof_matched AS (
  SELECT v.*, c.location_key, c.location_id AS entry_id, c.name, c.longitude, c.latitude,
         c.deleted
  FROM visits v ASOF JOIN (SELECT * FROM changes) c
    ON v.location_id = c.location_key AND v.log_time >= c.log_time),
matched AS (SELECT * FROM asof_matched WHERE NOT deleted)"""

LOCATION_ALERTS_ASOF_SQL = "WITH " + ASOF_MATCHED_CTES + _alerts_sql("person_id", "person_id")

CLOSED_CTES = sql_base.MATCHED_CTES + """,
clocked AS (
  SELECT *, ts_ms - ts_ms % 60000 AS ws,
         max(ts_ms) OVER (ORDER BY log_time, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
         max(ts_ms) OVER () AS final_ms
  FROM matched),
kept AS (
  SELECT * FROM clocked
  WHERE (clock_ms IS NULL OR ws + 60000 > clock_ms) AND ws + 60000 <= final_ms)"""

LOCATION_ALERTS_CLOSED_SQL = "WITH " + CLOSED_CTES + _alerts_sql("person_id", "person_id",
                                                                 source="kept")

LOCATION_ALERTS_BY_LOCATION_CLOSED_SQL = "WITH " + CLOSED_CTES + _alerts_sql(
    "location_key", "location_key", source="kept", first_person=True)

ASOF_CLOSED_CTES = ASOF_MATCHED_CTES + """,
clocked AS (
  SELECT *, ts_ms - ts_ms % 60000 AS ws,
         max(ts_ms) OVER (ORDER BY log_time, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
         max(ts_ms) OVER () AS final_ms
  FROM matched),
kept AS (
  SELECT * FROM clocked
  WHERE (clock_ms IS NULL OR ws + 60000 > clock_ms) AND ws + 60000 <= final_ms)"""

LOCATION_ALERTS_LIVE_SQL = "WITH " + ASOF_CLOSED_CTES + _alerts_sql("person_id", "person_id",
                                                                    source="kept")

LOCATION_ALERTS_BY_RECORD_KEY_CLOSED_SQL = "WITH " + sql_base.VISITS_CTES + "," + \
    sql_base.WATCHLIST_CTES + """,
matched AS (
  SELECT v.*, w.location_key, w.location_id AS entry_id, w.name, w.longitude, w.latitude
  FROM visits v JOIN watchlist w ON v.record_key = w.location_key),
clocked AS (
  SELECT *, ts_ms - ts_ms % 60000 + 60000 AS window_end_ms,
         max(ts_ms) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
         max(ts_ms) OVER (PARTITION BY kafka_partition) AS final_ms
  FROM matched),
kept AS (
  SELECT * FROM clocked
  WHERE (clock_ms IS NULL OR window_end_ms > clock_ms) AND window_end_ms <= final_ms)""" + _alerts_sql(
    "kafka_partition, record_key", "group_key", source="kept", first_person=True)

LATE_VISITS_SQL = "WITH " + CLOSED_CTES + """
SELECT kafka_partition, kafka_offset, person_id, location_id, ts_ms,
       make_timestamp(ws * 1000) AS window_start, clock_ms
FROM clocked WHERE ws + 60000 <= clock_ms"""

ALERT_EVIDENCE_SQL = "WITH " + sql_base.MATCHED_CTES + """,
grouped AS (
  SELECT *, ts_ms - ts_ms % 60000 AS ws,
         count(*) OVER (PARTITION BY person_id, ts_ms - ts_ms % 60000) AS n,
         row_number() OVER (PARTITION BY person_id, ts_ms - ts_ms % 60000
                            ORDER BY log_time, kafka_partition, kafka_offset) AS position
  FROM matched)
SELECT person_id, make_timestamp(ws * 1000) AS window_start, CAST(position AS INTEGER) AS position,
       ts_ms, entry_id AS location_id, name, longitude, latitude
FROM grouped WHERE n > 2"""

_ALERT_GROUPS = """,
alert_groups AS (
  SELECT person_id, ts_ms - ts_ms % 60000 AS ws, count(*) AS visit_count,
         list(DISTINCT location_key) AS keys
  FROM matched GROUP BY person_id, ts_ms - ts_ms % 60000 HAVING count(*) > 2)"""

REPEAT_ALERT_PERSONS_SQL = "WITH " + sql_base.MATCHED_CTES + _ALERT_GROUPS + """
SELECT person_id, count(*) AS alert_windows, make_timestamp(min(ws) * 1000) AS first_window_start,
       make_timestamp(max(ws) * 1000) AS last_window_start,
       CAST(sum(visit_count) AS BIGINT) AS alert_visits,
       CAST(length(list_distinct(flatten(list(keys)))) AS BIGINT) AS places
FROM alert_groups GROUP BY person_id HAVING count(*) >= 3"""

DAILY_ALERT_SUMMARY_SQL = "WITH " + sql_base.MATCHED_CTES + _ALERT_GROUPS + """
SELECT CAST(make_timestamp(ws * 1000) AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT person_id) AS persons, CAST(sum(visit_count) AS BIGINT) AS visits
FROM alert_groups GROUP BY 1"""

ALERT_HOTSPOTS_SQL = "WITH " + sql_base.MATCHED_CTES + _ALERT_GROUPS + """
SELECT location_key, CAST(make_timestamp(ws * 1000) AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT person_id) AS persons
FROM (SELECT person_id, ws, unnest(keys) AS location_key FROM alert_groups)
GROUP BY 1, 2"""

ALERT_THRESHOLD_SWEEP_SQL = "WITH " + sql_base.MATCHED_CTES + """,
sizes AS (SELECT unnest([60, 300, 3600, 86400]) AS window_seconds),
thresholds AS (SELECT unnest([1, 2, 3, 5]) AS threshold),
groups AS (
  SELECT window_seconds, person_id, ts_ms - ts_ms % (window_seconds * 1000) AS ws,
         count(*) AS visit_count
  FROM matched, sizes GROUP BY ALL)
SELECT CAST(s.window_seconds AS INTEGER) AS window_seconds, CAST(t.threshold AS INTEGER) AS threshold,
       count(g.person_id) AS alerts, count(DISTINCT g.person_id) AS persons,
       CAST(coalesce(sum(g.visit_count), 0) AS BIGINT) AS alert_visits
FROM sizes s CROSS JOIN thresholds t
LEFT JOIN groups g ON g.window_seconds = s.window_seconds AND g.visit_count > t.threshold
GROUP BY 1, 2"""

ALERT_STAGE_COUNTS_SQL = "WITH " + CLOSED_CTES + """,
groups AS (SELECT person_id, ws, max(CAST(ws + 60000 <= final_ms AS INTEGER)) AS emitted,
                  count(*) AS n
           FROM clocked WHERE clock_ms IS NULL OR ws + 60000 > clock_ms GROUP BY ALL)
SELECT 'records' AS stage, (SELECT count(*) FROM visit_rec) AS row_count
UNION ALL SELECT 'valid_visits', (SELECT count(*) FROM visits)
UNION ALL SELECT 'matched', (SELECT count(*) FROM matched)
UNION ALL SELECT 'kept', (SELECT count(*) FROM clocked
                          WHERE clock_ms IS NULL OR ws + 60000 > clock_ms)
UNION ALL SELECT 'groups', (SELECT count(*) FROM groups)
UNION ALL SELECT 'emitted', (SELECT count(*) FROM groups WHERE emitted = 1)
UNION ALL SELECT 'alerts', (SELECT count(*) FROM groups WHERE emitted = 1 AND n > 2)"""
