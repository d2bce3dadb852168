"""Great-circle geometry as native Column expressions.

Everything here stays inside Catalyst, so it is code-generated and runs in the
JVM next to the scan; no Python is evaluated per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hinterland.params import DECAY, EARTH_RADIUS_KM, POPULATION_SCALE

# Half the circumference: no two points on the sphere are farther apart.
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_point(lat, lon) -> Column:
    """True when both coordinates are present and finite.

    NULL, NaN and infinite coordinates cannot be placed on the sphere; every
    distance involving them is treated as unknown.
    """
    return _finite(_col(lat)) & _finite(_col(lon))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), clipped to [0, 1],
    d = 2 R atan2(sqrt(a), sqrt(1 - a)). The clip uses CASE so a NULL input
    stays NULL instead of being clipped to 0.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    l1, l2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin((l2 - l1) / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lon * s_lon
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def haversine_from_parts(p1, l1, c1, p2, l2, c2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """haversine_km from precomputed radians (p, l) and cos(p) of two usable points.

    Gives the same double as haversine_km. For join conditions, where Spark
    does not share repeated subexpressions, the per-point terms are computed
    once per point instead of once per pair, and the clip to [0, 1] uses
    least/greatest (safe because neither point is NULL or NaN).
    """
    p1, l1, c1, p2, l2, c2 = (_col(c) for c in (p1, l1, c1, p2, l2, c2))
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin((l2 - l1) / 2)
    a = s_lat * s_lat + c1 * c2 * s_lon * s_lon
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def influence_radius_km(population, min_r, max_r) -> Column:
    """Reach of a metro: min_r + (max_r - min_r) * (1 - exp(-population / 1,443,000)).

    Rises with population from min_r towards max_r, never reaching it.
    min_r and max_r may be numbers or columns (one parameter set per row).
    """
    lo = min_r if isinstance(min_r, Column) else F.lit(float(min_r))
    hi = max_r if isinstance(max_r, Column) else F.lit(float(max_r))
    growth = F.lit(1.0) - F.exp(-_col(population).cast("double") / F.lit(POPULATION_SCALE))
    return lo + (hi - lo) * growth


def impact(distance_km, radius_km) -> Column:
    """Distance-decay pull exp(-1.4 * d / R) within reach (d <= R), else 0.

    Population enters only through R, so the winner of a town is the metro with
    the smallest d / R, not necessarily the nearest or the largest.
    """
    d, r = _col(distance_km), _col(radius_km)
    return F.when(d <= r, F.exp(F.lit(DECAY) * d / r)).otherwise(F.lit(0.0))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates (km) of a point on the sphere of radius 6,371 km."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
