"""Sky geometry as Spark column expressions.

Positions are (RA, Dec) in degrees. Separations are great-circle angles in arcsec, computed
with the Vincenty form of the great-circle formula, which stays accurate from milliarcseconds
to antipodal points (unlike ``acos`` of a dot product, which loses precision below an arcsec).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_PER_DEGREE = 3600.0
ARCSEC_PER_RADIAN = 180.0 / math.pi * 3600.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_position(ra, dec) -> Column:
    """True when both angles are non-null, RA in [0, 360] and Dec in [-90, 90], ends included."""
    ra, dec = _c(ra), _c(dec)
    return (
        ra.isNotNull() & dec.isNotNull() & ~F.isnan(ra) & ~F.isnan(dec)
        & ra.between(0.0, 360.0) & dec.between(-90.0, 90.0)
    )


def unit_vector(ra, dec) -> tuple[Column, Column, Column]:
    """Cartesian unit vector (x, y, z) of a position; RA wrap and poles need no special case."""
    ra_r, dec_r = F.radians(_c(ra)), F.radians(_c(dec))
    cos_dec = F.cos(dec_r)
    return cos_dec * F.cos(ra_r), cos_dec * F.sin(ra_r), F.sin(dec_r)


def angular_separation_arcsec(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle distance in arcsec between two positions given in degrees (Vincenty)."""
    l1, l2 = F.radians(_c(ra1)), F.radians(_c(ra2))
    b1, b2 = F.radians(_c(dec1)), F.radians(_c(dec2))
    dl = l2 - l1
    sdl, cdl = F.sin(dl), F.cos(dl)
    sb1, cb1, sb2, cb2 = F.sin(b1), F.cos(b1), F.sin(b2), F.cos(b2)
    num1 = cb2 * sdl
    num2 = cb1 * sb2 - sb1 * cb2 * cdl
    denom = sb1 * sb2 + cb1 * cb2 * cdl
    return F.atan2(F.sqrt(num1 * num1 + num2 * num2), denom) * F.lit(ARCSEC_PER_RADIAN)


def offset_arcsec(ra1, dec1, ra2, dec2) -> tuple[Column, Column]:
    """How far east and north of the first position the second lies: the great-circle distance in arcsec, along its bearing there."""
    l1, b1, l2, b2 = (F.radians(_c(c)) for c in (ra1, dec1, ra2, dec2))
    east = F.cos(b2) * F.sin(l2 - l1)
    north = F.cos(b1) * F.sin(b2) - F.sin(b1) * F.cos(b2) * F.cos(l2 - l1)
    length = F.sqrt(east * east + north * north)
    scale = F.when(length > 0, angular_separation_arcsec(ra1, dec1, ra2, dec2) / length).otherwise(0.0)
    return east * scale, north * scale


def moved_position(ra, dec, east_arcsec, north_arcsec) -> tuple[Column, Column]:
    """(RA, Dec) of a position moved along the great circle that leaves it in the direction given by both shifts."""
    b, east, north = F.radians(_c(dec)), _c(east_arcsec) / ARCSEC_PER_RADIAN, _c(north_arcsec) / ARCSEC_PER_RADIAN
    length = F.sqrt(east * east + north * north)
    step = F.when(length > 0, F.sin(length) / length).otherwise(1.0)
    # Axes: towards the old position's meridian on the equator, east of it, and the pole.
    x = F.cos(b) * F.cos(length) - F.sin(b) * north * step
    y = east * step
    z = F.sin(b) * F.cos(length) + F.cos(b) * north * step
    return F.pmod(_c(ra) + F.degrees(F.atan2(y, x)), F.lit(360.0)), F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))


def chord_for_arcsec(arcsec: float) -> float:
    """Straight-line distance between two unit vectors that are ``arcsec`` apart on the sky."""
    return 2.0 * math.sin(min(arcsec / ARCSEC_PER_RADIAN, math.pi) / 2.0)
