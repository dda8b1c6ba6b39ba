"""Location ids and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Statute miles per nautical mile; a nautical mile is one minute of arc.
MILES_PER_NAUTICAL_MILE = 1.15077945


def location_id(longitude: Column, latitude: Column) -> Column:
    """``longitude:latitude`` with each number in Java's double text.

    ``(1, 0)`` gives ``1.0:0.0``, ``(0.0, -0.0)`` gives ``0.0:-0.0``.  Null
    when either coordinate is null.
    """
    return F.concat(longitude.cast("double").cast("string"), F.lit(":"),
                    latitude.cast("double").cast("string"))


def _acos_clamped(x: Column) -> Column:
    # least/greatest would turn null and NaN into a bound; `when` keeps them.
    return F.acos(F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x))


def distance_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in statute miles by the spherical law of cosines.

    Coordinates are degrees and are used as given, even off the globe.  The
    cosine is clamped to [-1, 1] so that a point's distance to itself is
    about 0, never NaN.  Null if any coordinate is null.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon1) - F.radians(lon2)
    x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    return F.lit(MILES_PER_NAUTICAL_MILE) * F.lit(60.0) * F.degrees(_acos_clamped(x))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point as a 3-D unit vector.

    The law of cosines above is the arc between two such vectors, so any
    coordinates, off-globe latitudes included, have a well defined place on
    the sphere; spatial grids are built on these vectors.
    """
    p, lam = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)
