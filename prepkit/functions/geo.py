"""Great-circle distance as a native column expression (haversine formula)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres and metres per statute mile (0.3048 m per foot x 5280 feet).
EARTH_RADIUS_M = 6371000.0
METRES_PER_MILE = 1609.344


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _central_angle(lat1, lon1, lat2, lon2) -> Column:
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push `a` just outside [0, 1] for antipodal points, which makes sqrt(1 - a)
    # NaN. `when` keeps NULL as NULL, unlike least/greatest which skip NULL arguments.
    a = F.when(a < 0.0, F.lit(0.0)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.atan2(F.sqrt(a), F.sqrt(1.0 - a)) * 2.0


def haversine_metres(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL, never NaN."""
    return _central_angle(lat1, lon1, lat2, lon2) * EARTH_RADIUS_M


def haversine_miles(lat1, lon1, lat2, lon2, decimals: int | None = None) -> Column:
    """Haversine distance in statute miles, optionally rounded half up to ``decimals``."""
    miles = haversine_metres(lat1, lon1, lat2, lon2) / METRES_PER_MILE
    return miles if decimals is None else F.round(miles, decimals)
