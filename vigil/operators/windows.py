"""Event-time tumbling windows over matched visits.

Matched visits carry ``kafka_partition, kafka_offset, log_time, person_id,
ts_ms, location`` (and the grouping column).  Windows are epoch-aligned
``[start, start + W)`` on event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import ms_to_timestamp, window_end_ms, window_start_ms
from vigil.operators.scan import running_aggregate, time_bucket

#: A visit in an alert's evidence list.
VISIT_FIELDS = ["person_id", "location", "ts_ms"]

#: Default width of the buckets the event-time clock is scanned in.
CLOCK_BUCKET_SECONDS = 60


def with_window(matched: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` for the visit's event time."""
    ts = F.col("ts_ms")
    return (matched.withColumn("window_start_ms", window_start_ms(ts, window_seconds))
            .withColumn("window_end_ms", window_end_ms(ts, window_seconds)))


def window_lists(matched: DataFrame, group_col: str, window_seconds: int,
                 min_count: int = 1, extra_aggs: dict | None = None,
                 order_by: tuple[str, ...] = ("log_time", "kafka_partition", "kafka_offset")) -> DataFrame:
    """One row per ``(group_col, window)`` with its visits in arrival order.

    Output: ``group_col, window_start, window_end, visit_count, visits,
    first_person_id`` (plus one column per ``extra_aggs`` entry, a name and
    an aggregate computed in the same grouping) for groups with at least
    ``min_count`` visits.

    The grouping shuffle also removes re-landed copies: copies are equal in
    every field, ``collect_set`` keeps one, and the arrival key ``order_by``,
    unique within a group, leads each element so that
    ``sort_array`` puts the list in arrival order.  Producer re-sends have
    new offsets and all count.  A group is bounded by its window, so even a
    hot person's visits spread over many groups.
    """
    extra_aggs = extra_aggs or {}
    # a field equal to the group key is not carried through the shuffle
    carried = [c for c in VISIT_FIELDS if c != group_col]
    element = F.struct(*order_by, *carried)
    lists = (with_window(matched, window_seconds)
             .groupBy(group_col, "window_start_ms")
             .agg(F.sort_array(F.collect_set(element)).alias("_elements"),
                  *[agg.alias(name) for name, agg in extra_aggs.items()]))
    lists = lists.withColumn("visit_count", F.size("_elements").cast("long"))
    if min_count > 1:
        lists = lists.where(F.col("visit_count") >= F.lit(min_count))

    def field(e, name):
        return e[name] if name in carried else F.col(group_col)

    visits = F.transform("_elements", lambda e: F.struct(
        *[field(e, c).alias(c) for c in VISIT_FIELDS]))
    return lists.select(
        F.col(group_col),
        F.col("window_start_ms"),
        ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + F.lit(int(window_seconds) * 1000))
        .alias("window_end"),
        F.col("visit_count"),
        visits.alias("visits"),
        field(F.col("_elements")[0], "person_id").alias("first_person_id"),
        *extra_aggs.keys(),
    )


def event_clock(matched: DataFrame, partition_by: tuple[str, ...] = (),
                bucket_seconds: int = CLOCK_BUCKET_SECONDS,
                order_by: tuple[str, ...] = ("log_time", "kafka_partition", "kafka_offset"),
                bucket: Column | None = None, final_out: str | None = None) -> DataFrame:
    """Add ``clock_ms``: the largest event time of earlier matched visits.

    "Earlier" is arrival order, within ``partition_by`` when given (one
    clock per partition) or over the whole input.  Null before the first
    visit.  With ``final_out``, also add the clock after the last visit.
    Input must hold one row per record.
    """
    if bucket is None:
        bucket = time_bucket(F.col("log_time"), bucket_seconds)
    return running_aggregate(matched, "ts_ms", "clock_ms", list(order_by), bucket,
                             partition_by=partition_by, how="max", inclusive=False,
                             total_out=final_out)


def close_rules(matched: DataFrame, window_seconds: int, partition_by: tuple[str, ...] = (),
                bucket_seconds: int = CLOCK_BUCKET_SECONDS,
                order_by: tuple[str, ...] = ("log_time", "kafka_partition", "kafka_offset"),
                bucket: Column | None = None) -> DataFrame:
    """Apply zero-grace late drops and emit-on-close to matched visits.

    Adds ``clock_ms``, ``late`` (window end <= clock) and ``emitted`` (window
    end <= the largest event time of all matched visits of the same clock).
    Input must hold one row per record.
    """
    clocked = event_clock(with_window(matched, window_seconds), partition_by, bucket_seconds,
                          order_by, bucket, final_out="_final_clock")
    return (clocked
            .withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("clock_ms"),
                                           F.lit(False)))
            .withColumn("emitted", F.col("window_end_ms") <= F.col("_final_clock"))
            .drop("_final_clock"))
