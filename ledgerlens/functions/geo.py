"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    The inner term is clamped to [0, 1] so rounding never feeds ``asin`` a
    value above 1 (which would give NaN).
    """
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlng = F.radians(lng2.cast("double")) - F.radians(lng1.cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))
