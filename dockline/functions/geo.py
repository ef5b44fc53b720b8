"""Great-circle geometry on a spherical earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8  # mean earth radius in metres


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a point on the sphere."""
    p, lmb = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(lmb), r * F.cos(p) * F.sin(lmb), r * F.sin(p)


def chord_for_arc(metres: float) -> float:
    """Straight-line length of a great-circle arc; never longer than the arc."""
    return 2 * EARTH_RADIUS_M * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2))


def morton_key(lat: Column, lon: Column, bits: int = 16) -> Column:
    """Z-order key interleaving quantized latitude and longitude bits.

    Sorting by it keeps nearby places mostly close in the order.
    """
    scale = (1 << bits) - 1
    qy = F.floor((lat.cast("double") + 90.0) / 180.0 * scale).cast("long")
    qx = F.floor((lon.cast("double") + 180.0) / 360.0 * scale).cast("long")
    key = F.lit(0).cast("long")
    for b in range(bits):
        key = key.bitwiseOR(F.shiftleft(F.shiftright(qx, b).bitwiseAND(F.lit(1)), 2 * b))
        key = key.bitwiseOR(F.shiftleft(F.shiftright(qy, b).bitwiseAND(F.lit(1)), 2 * b + 1))
    return key
