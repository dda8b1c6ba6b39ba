"""Distance jobs over watched locations and visits.

Pairs within a radius are found with a spatial grid join, never by
comparing every pair: each point becomes a unit vector on the sphere (so
any coordinates, off-globe latitudes included, have one place), vectors are
bucketed into cubes at least as wide as the chord of the radius, and a
point is joined only with points of its own and the 26 adjacent cubes.
The exact distance then filters the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.geo import MILES_PER_NAUTICAL_MILE, distance_miles, unit_vector
from vigil.operators import joins
from vigil.operators.scan import next_row, number_bucket
from vigil.plans import inputs, sql_base
from vigil.session import materialize

#: Default radius (miles) for watchlist neighbours.
NEIGHBOR_MILES = 1.0
#: Default radius (miles) for near-miss visits.
NEAR_MILES = 0.1
#: Default speed (miles per hour) above which travel is impossible.
MAX_MPH = 600.0
#: Distances below this many miles count as the same place.
SAME_PLACE_MILES = 0.001
#: Width (ms) of the event-time buckets the per-person ordering runs in.
TRAVEL_BUCKET_MS = 3_600_000


def _offsets() -> Column:
    return F.array(*[F.lit(d) for d in (-1, 0, 1)])


def _cell_size(radius_miles: float) -> float:
    """Cube width on the unit sphere that any pair within the radius spans at most."""
    angle = math.radians(radius_miles / (MILES_PER_NAUTICAL_MILE * 60.0))
    chord = 2.0 * math.sin(min(angle, math.pi) / 2.0)
    # a little slack for rounding; wider cubes only add candidates
    return max(chord * 1.001, 1e-9)


def with_cell(df: DataFrame, lat: str, lon: str, radius_miles: float) -> DataFrame:
    """Add ``cx, cy, cz``: the grid cube of the point's unit vector."""
    size = _cell_size(radius_miles)
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return (df.withColumn("cx", F.floor(x / F.lit(size)))
            .withColumn("cy", F.floor(y / F.lit(size)))
            .withColumn("cz", F.floor(z / F.lit(size))))


def _neighbor_cells(df: DataFrame) -> DataFrame:
    """One row per point and each of the 27 cubes around its own."""
    return (df.withColumn("dx", F.explode(_offsets())).withColumn("dy", F.explode(_offsets()))
            .withColumn("dz", F.explode(_offsets()))
            .withColumn("cx", F.col("cx") + F.col("dx"))
            .withColumn("cy", F.col("cy") + F.col("dy"))
            .withColumn("cz", F.col("cz") + F.col("dz"))
            .drop("dx", "dy", "dz"))


def within_radius(left: DataFrame, right: DataFrame, radius_miles: float,
                  max_broadcast_rows: int = joins.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Candidate pairs of ``left`` and ``right`` points within ``radius_miles``.

    Both sides have ``lat`` and ``lon`` columns (plus any payload, which must
    not clash).  ``right`` is expanded to its 27 surrounding cubes and joined
    on the cube, broadcast when its row count allows.  Adds ``miles``.
    """
    lcell = with_cell(left, "lat", "lon", radius_miles)
    rcell = _neighbor_cells(with_cell(
        right.withColumnRenamed("lat", "r_lat").withColumnRenamed("lon", "r_lon"),
        "r_lat", "r_lon", radius_miles))
    rcell = joins.broadcast_if_small(rcell, max_broadcast_rows)
    pairs = lcell.join(rcell, ["cx", "cy", "cz"], "inner").drop("cx", "cy", "cz")
    miles = distance_miles(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon"))
    return pairs.withColumn("miles", miles).where(F.col("miles") <= F.lit(radius_miles))


def watchlist_neighbors(spark: SparkSession, base: str,
                        radius_miles: float = NEIGHBOR_MILES) -> DataFrame:
    """For each watched location, the other watched locations within a radius.

    Both directions of a pair appear; keys without neighbours give no row.
    """
    current = inputs.current_watchlist(spark, base).select(
        "location_key", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    other = current.select(F.col("location_key").alias("neighbor_key"), "lat", "lon")
    pairs = within_radius(current, other, radius_miles)
    return pairs.where(F.col("location_key") != F.col("neighbor_key")).select(
        F.col("location_key").alias("key"), "neighbor_key", "miles")


def _parsed_location(location_id: Column) -> tuple[Column, Column]:
    """``(longitude, latitude)`` of an id of two decimal numbers joined by ':'."""
    pattern = r"^(-?[0-9]+(?:\.[0-9]+)?):(-?[0-9]+(?:\.[0-9]+)?)$"
    ok = location_id.rlike(pattern)
    lon = F.when(ok, F.regexp_extract(location_id, pattern, 1).cast("double"))
    lat = F.when(ok, F.regexp_extract(location_id, pattern, 2).cast("double"))
    return lon, lat


def near_watchlist_visits(spark: SparkSession, base: str,
                          radius_miles: float = NEAR_MILES) -> DataFrame:
    """Visits that match no watchlist key by text but lie within a radius of one.

    Only location ids of two plain decimal numbers ``lon:lat`` are read.
    Each such visit gets its nearest entry (ties by the smaller key).
    """
    current = inputs.current_watchlist(spark, base)
    bound = inputs.watchlist_row_bound(spark, base)
    keys = joins.broadcast_if_small(current.select("location_key"), row_bound=bound)
    visits = inputs.visits(spark, base)
    unmatched = visits.join(keys, visits["location_id"] == keys["location_key"], "left_anti")
    lon, lat = _parsed_location(F.col("location_id"))
    points = (unmatched.select("kafka_partition", "kafka_offset", "person_id", "location_id",
                               lon.alias("lon"), lat.alias("lat"))
              .where(F.col("lon").isNotNull()))
    entries = current.select(F.col("location_key").alias("entry_key"),
                             F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    pairs = within_radius(points, entries, radius_miles)
    nearest = F.min_by(F.struct("entry_key", "miles"), F.struct("miles", "entry_key"))
    return (pairs.groupBy("kafka_partition", "kafka_offset", "person_id", "location_id")
            .agg(nearest.alias("n"))
            .select("kafka_partition", "kafka_offset", "person_id", "location_id",
                    F.col("n.entry_key").alias("nearest_key"), F.col("n.miles").alias("miles")))


def impossible_travel(spark: SparkSession, base: str, max_mph: float = MAX_MPH,
                      bucket_ms: int = TRAVEL_BUCKET_MS) -> DataFrame:
    """Consecutive watchlist visits of a person implying more than ``max_mph``.

    A person's matched visits are ordered by event time, ties by arrival
    order, and each is paired with the next one.  The pairing runs per
    person and event-time bucket with a carry across buckets, so a very
    active person does not end up in one task.
    """
    matched = materialize(spark, inputs.matched_visits(spark, base).select(
        "person_id", "ts_ms", "log_time", "kafka_partition", "kafka_offset", "location_key",
        F.col("location.latitude").alias("lat"), F.col("location.longitude").alias("lon")),
        "matched")
    paired = next_row(matched, ["kafka_partition", "kafka_offset", "location_key", "ts_ms",
                                "lat", "lon"],
                      ["ts_ms", "log_time", "kafka_partition", "kafka_offset"],
                      number_bucket(F.col("ts_ms"), bucket_ms), partition_by=["person_id"])
    miles = distance_miles(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"))
    hours = (F.col("next_ts_ms") - F.col("ts_ms")) / F.lit(3_600_000.0)
    mph = F.when(hours != 0, miles / hours)
    return (paired.where(F.col("next_kafka_offset").isNotNull())
            .withColumn("miles", miles).withColumn("hours", hours)
            .where((F.col("miles") > F.lit(SAME_PLACE_MILES))
                   & ((F.col("hours") == 0) | (F.col("miles") / F.col("hours") > F.lit(max_mph))))
            .select("person_id",
                    F.col("kafka_partition").alias("from_partition"),
                    F.col("kafka_offset").alias("from_offset"),
                    F.col("next_kafka_partition").alias("to_partition"),
                    F.col("next_kafka_offset").alias("to_offset"),
                    F.col("location_key").alias("from_key"),
                    F.col("next_location_key").alias("to_key"),
                    "miles", mph.alias("mph")))


# -- reference SQL (DuckDB) ---------------------------------------------------

def _miles_sql(a: str, b: str) -> str:
    x = (f"sin(radians({a}.latitude)) * sin(radians({b}.latitude)) + "
         f"cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
         f"cos(radians({a}.longitude) - radians({b}.longitude))")
    return f"1.15077945 * 60 * degrees(acos(greatest(-1.0, least(1.0, {x}))))"


WATCHLIST_NEIGHBORS_SQL = "WITH " + sql_base.WATCHLIST_CTES + f"""
SELECT a.location_key AS key, b.location_key AS neighbor_key, {_miles_sql('a', 'b')} AS miles
FROM watchlist a JOIN watchlist b ON a.location_key <> b.location_key
WHERE {_miles_sql('a', 'b')} <= 1.0"""

NEAR_WATCHLIST_VISITS_SQL = "WITH " + sql_base.VISITS_CTES + "," + sql_base.WATCHLIST_CTES + f""",
pts AS (
  SELECT kafka_partition, kafka_offset, person_id, location_id,
         CAST(regexp_extract(location_id, '^(-?[0-9]+(\\.[0-9]+)?):(-?[0-9]+(\\.[0-9]+)?)$', 1)
              AS DOUBLE) AS longitude,
         CAST(regexp_extract(location_id, '^(-?[0-9]+(\\.[0-9]+)?):(-?[0-9]+(\\.[0-9]+)?)$', 3)
              AS DOUBLE) AS latitude
  FROM visits
  WHERE regexp_matches(location_id, '^(-?[0-9]+(\\.[0-9]+)?):(-?[0-9]+(\\.[0-9]+)?)$')
    AND location_id NOT IN (SELECT location_key FROM watchlist)),
cand AS (
  SELECT p.kafka_partition, p.kafka_offset, p.person_id, p.location_id,
         w.location_key AS nearest_key, {_miles_sql('p', 'w')} AS miles
  FROM pts p, watchlist w)
SELECT kafka_partition, kafka_offset, person_id, location_id, nearest_key, miles
FROM cand WHERE miles <= 0.1
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset
                           ORDER BY miles, nearest_key) = 1"""

IMPOSSIBLE_TRAVEL_SQL = "WITH " + sql_base.MATCHED_CTES + """,
seq AS (
  SELECT person_id, kafka_partition, kafka_offset, location_key, ts_ms, latitude, longitude,
         lead(kafka_partition) OVER w AS to_partition, lead(kafka_offset) OVER w AS to_offset,
         lead(location_key) OVER w AS to_key, lead(ts_ms) OVER w AS to_ts,
         lead(latitude) OVER w AS to_lat, lead(longitude) OVER w AS to_lon
  FROM matched
  WINDOW w AS (PARTITION BY person_id ORDER BY ts_ms, log_time, kafka_partition, kafka_offset)),
m AS (
  SELECT *, 1.15077945 * 60 * degrees(acos(greatest(-1.0, least(1.0,
           sin(radians(latitude)) * sin(radians(to_lat))
           + cos(radians(latitude)) * cos(radians(to_lat))
             * cos(radians(longitude) - radians(to_lon)))))) AS miles,
         (to_ts - ts_ms) / 3600000.0 AS hours
  FROM seq WHERE to_offset IS NOT NULL)
SELECT person_id, kafka_partition AS from_partition, kafka_offset AS from_offset, to_partition,
       to_offset, location_key AS from_key, to_key, miles,
       CASE WHEN hours <> 0 THEN miles / hours END AS mph
FROM m WHERE miles > 0.001 AND (hours = 0 OR miles / hours > 600)"""
