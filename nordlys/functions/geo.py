"""Great-circle distance and spatial bucketing as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by the distance formula.
EARTH_RADIUS_KM = 6378.1

SMALL_ANGLE = "small_angle"
HAVERSINE = "haversine"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def distance_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM, formula: str = SMALL_ANGLE) -> Column:
    """Distance in kilometres between two positions given in degrees.

    ``small_angle`` (the default) is the form the clustering reports are defined with:
    ``a = sin(dphi^2 / 4) + cos(phi1) cos(phi2) sin(dlambda^2 / 4)``. It matches the true
    haversine to the millimetre at city scale. ``haversine`` uses ``sin^2(d / 2)``.
    Either way ``a`` is clamped to [0, 1] and the distance is ``2 R atan2(sqrt(a), sqrt(1 - a))``.
    """
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = phi2 - phi1
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    if formula == SMALL_ANGLE:
        a = F.sin(dphi * dphi / 4) + F.cos(phi1) * F.cos(phi2) * F.sin(dlam * dlam / 4)
    elif formula == HAVERSINE:
        a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    else:
        raise ValueError(f"unknown distance formula {formula!r}")
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def grid_cell(lat, lon, lat_cells_per_degree: int = 4, lon_cells_per_degree: int = 2) -> Column:
    """A bigint label of the grid cell holding a position: ``1000 * row + column``."""
    row = F.floor(_c(lat) * lat_cells_per_degree)
    col = F.floor(_c(lon) * lon_cells_per_degree)
    return (row * F.lit(1000) + col).cast("bigint")


def space_km(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> list[Column]:
    """x, y and z of a position on the globe, in kilometres from its centre.

    Straight lines through the globe are never longer than :func:`distance_km` (for
    positions less than 130 degrees apart), so a cube holds all positions within half its
    side of its centre, at every latitude.
    """
    phi, lam = F.radians(_c(lat)), F.radians(_c(lon))
    r = F.lit(float(radius_km))
    return [r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi)]
