"""Ordered scans that stay parallel under skew.

A running total per customer, the event-time clock of a whole stream, or
"the next visit of this person" are ordered scans.  Written as one window
``partitionBy(key).orderBy(...)`` they put a whole key - or, for a global
clock, the whole table - into one task.  Here every scan runs in two levels:

1. rows are cut into *buckets* of consecutive order values (for example a
   minute of log time) and summed up per ``(key, bucket)``, which shuffles
   one partial row per task and group;
2. the summaries are scanned across buckets, and what a bucket starts from
   (or is followed by) becomes a *border row* of that bucket;
3. one window per ``(key, bucket)`` runs over rows and border rows together,
   so a hot key spreads over many tasks, the rows themselves are shuffled
   once and nothing is joined back.

The input is read twice: give a written table where decoding it is costly.
The bucket must be non-decreasing in the order; :func:`time_bucket` and
:func:`number_bucket` derive it from the leading order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_scan_bucket"
#: Where a row stands in its bucket: border row before it, row, border row after it.
_SIDE = "_scan_side"
_BEFORE, _INSIDE, _AFTER = -1, 0, 1


def _sum_type(value_type: T.DataType) -> T.DataType:
    """A type wide enough for running sums of ``value_type``."""
    if isinstance(value_type, T.DecimalType):
        return T.DecimalType(38, value_type.scale)
    if isinstance(value_type, T.IntegralType):
        return T.LongType()
    return T.DoubleType()


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket of a timestamp column: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000))


def number_bucket(value: Column, width: int) -> Column:
    """Bucket of a non-negative integer column (offsets, epoch ms)."""
    return F.floor(value / F.lit(int(width)))


def _with_borders(rows: DataFrame, borders: DataFrame, side: int) -> DataFrame:
    """Rows and border rows in one table; :data:`_SIDE` tells them apart."""
    return rows.withColumn(_SIDE, F.lit(_INSIDE)).unionByName(
        borders.withColumn(_SIDE, F.lit(side)), allowMissingColumns=True)


def running_aggregate(df: DataFrame, value: str, out: str, order_by: Sequence[str],
                      bucket: Column, partition_by: Sequence[str] = (), how: str = "sum",
                      inclusive: bool = True, total_out: str | None = None) -> DataFrame:
    """Add ``out`` = running ``sum`` or ``max`` of ``value`` in ``order_by`` order.

    The aggregate covers earlier rows of the same ``partition_by`` key, plus
    the row itself when ``inclusive``.  ``order_by`` must be unique within a
    key.  Nulls are skipped; an aggregate over no value, such as an exclusive
    one of a key's first row, is null.  With ``total_out``, also add the
    aggregate over all rows of the key, taken from the same summaries.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    value_type = df.schema[value].dataType
    out_type = _sum_type(value_type) if how == "sum" else value_type
    keys = [*partition_by, _BUCKET]
    rows = df.withColumn(_BUCKET, bucket)
    summaries = rows.groupBy(*keys).agg(agg(value).alias("_scan_total"))
    earlier = (Window.partitionBy(*partition_by).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = [agg("_scan_total").over(earlier).cast(out_type).alias("_scan_value")]
    if total_out:
        carried.append(agg("_scan_total").over(Window.partitionBy(*partition_by))
                       .cast(out_type).alias("_scan_all"))
    both = _with_borders(rows.withColumn("_scan_value", F.col(value).cast(out_type)),
                         summaries.select(*keys, *carried), _BEFORE)
    so_far = (Window.partitionBy(*keys).orderBy(_SIDE, *order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    scanned = both.withColumn(out, agg("_scan_value").over(so_far).cast(out_type))
    if total_out:
        scanned = scanned.withColumn(total_out, F.first("_scan_all").over(so_far))
    return scanned.where(F.col(_SIDE) == _INSIDE).drop(_BUCKET, _SIDE, "_scan_value", "_scan_all")


def last_value(df: DataFrame, value: str, out: str, order_by: Sequence[str], bucket: Column,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = the last ``value`` that isn't null, up to and including the row.

    Rows with a value must have an order of their own within a key; it is null
    before the first of them.
    """
    keys = [*partition_by, _BUCKET]
    rows = df.withColumn(_BUCKET, bucket)
    place = F.when(F.col(value).isNotNull(), F.struct(*order_by))
    summaries = rows.groupBy(*keys).agg(F.max_by(value, place).alias("_scan_last"))
    earlier = (Window.partitionBy(*partition_by).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    borders = (summaries.select(*keys, F.last("_scan_last", ignorenulls=True).over(earlier).alias(value))
               .where(F.col(value).isNotNull()))
    so_far = (Window.partitionBy(*keys).orderBy(_SIDE, *order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_with_borders(rows, borders, _BEFORE)
            .withColumn(out, F.last(value, ignorenulls=True).over(so_far))
            .where(F.col(_SIDE) == _INSIDE).drop(_BUCKET, _SIDE))


def _adjacent_row(df: DataFrame, fields: Sequence[str], order_by: Sequence[str], bucket: Column,
                  partition_by: Sequence[str], prefix: str, side: int) -> DataFrame:
    """Add the fields of the row before or after, as ``side`` says.

    A bucket's border row holds the nearest row of the key's nearest other
    bucket on that side; a key's outermost bucket has none.
    """
    nearest, shifted = (F.min_by, F.lead) if side == _AFTER else (F.max_by, F.lag)
    keys = [*partition_by, _BUCKET]
    rows = df.withColumn(_BUCKET, bucket)
    ends = rows.groupBy(*keys).agg(
        nearest(F.struct(*fields), F.struct(*order_by)).alias("_scan_end"))
    across = Window.partitionBy(*partition_by).orderBy(_BUCKET)
    borders = (ends.select(*keys, shifted("_scan_end").over(across).alias("_scan_end"))
               .where(F.col("_scan_end").isNotNull())
               .select(*keys, *[F.col("_scan_end")[c].alias(c) for c in fields if c not in keys]))
    within = Window.partitionBy(*keys).orderBy(_SIDE, *order_by)
    return (_with_borders(rows, borders, side)
            .select("*", *[shifted(c).over(within).alias(prefix + c) for c in fields])
            .where(F.col(_SIDE) == _INSIDE).drop(_BUCKET, _SIDE))


def next_row(df: DataFrame, fields: Sequence[str], order_by: Sequence[str], bucket: Column,
             partition_by: Sequence[str] = (), prefix: str = "next_") -> DataFrame:
    """Add ``prefix + field`` columns holding the next row's fields in order.

    A key's very last row gets nulls.
    """
    return _adjacent_row(df, fields, order_by, bucket, partition_by, prefix, _AFTER)


def prev_row(df: DataFrame, fields: Sequence[str], order_by: Sequence[str], bucket: Column,
             partition_by: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + field`` columns holding the previous row's fields in order.

    A key's very first row gets nulls.
    """
    return _adjacent_row(df, fields, order_by, bucket, partition_by, prefix, _BEFORE)
