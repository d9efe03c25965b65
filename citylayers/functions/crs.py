"""Coordinate reference systems as Spark column expressions.

Projections are closed-form formulas (Snyder, *Map Projections: A Working
Manual*, USGS Professional Paper 1395) written with built-in trigonometry, so
they run inside whole-stage codegen with no Python on the executors.

The CRS of a layer travels in the ``crs`` metadata key of its ``geom`` column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the coordinate systems the analyses use.
WGS84 = "EPSG:4326"  # degrees, x is longitude
NAD83 = "EPSG:4269"  # census boundaries; treated as equal to WGS 84
STATE_PLANE_PA_SOUTH = "EPSG:2272"  # Lambert conformal conic, US survey feet
US_NATIONAL_ATLAS = "EPSG:2163"  # Lambert azimuthal equal-area on a sphere

GEOGRAPHIC = {WGS84, NAD83}

US_SURVEY_FOOT_M = 1200.0 / 3937.0  # metres per US survey foot


@dataclass(frozen=True)
class ConformalConic:
    """Lambert conformal conic with two standard parallels on an ellipsoid."""

    a: float  # semi-major axis, metres
    inv_f: float  # inverse flattening
    lat1: float  # standard parallels, degrees
    lat2: float
    lat0: float  # latitude of origin, degrees
    lon0: float  # central meridian, degrees
    false_easting: float  # in output units
    false_northing: float
    unit_m: float  # metres per output unit

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, a*F in output units, rho0 in output units)."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        a_f = self.a * big_f / self.unit_m
        return n, a_f, a_f * t0**n


# Pennsylvania South state plane: GRS80, parallels 40d58' and 39d56',
# origin 39d20' N 77d45' W, false easting 1,968,500 US survey feet.
PA_SOUTH_FEET = ConformalConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=40 + 58 / 60,
    lat2=39 + 56 / 60,
    lat0=39 + 20 / 60,
    lon0=-77.75,
    false_easting=1968500.0,
    false_northing=0.0,
    unit_m=US_SURVEY_FOOT_M,
)

# US National Atlas equal-area: sphere of radius 6,370,997 m centred on (-100, 45).
ATLAS_RADIUS_M = 6370997.0
ATLAS_LON0 = -100.0
ATLAS_LAT0 = 45.0


def lcc_forward(lon: Column, lat: Column, p: ConformalConic = PA_SOUTH_FEET):
    """(x, y) in the conic's units from degrees."""
    n, a_f, rho0 = p.constants
    e = p.e
    phi = F.radians(lat)
    es = F.sin(phi) * e
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), e / 2)
    rho = F.pow(t, n) * a_f
    theta = (F.radians(lon) - math.radians(p.lon0)) * n
    x = rho * F.sin(theta) + p.false_easting
    y = F.lit(rho0) - rho * F.cos(theta) + p.false_northing
    return x, y


def lcc_inverse(x: Column, y: Column, p: ConformalConic = PA_SOUTH_FEET):
    """(lon, lat) in degrees from conic coordinates.

    Latitude uses the series in the conformal latitude (Snyder eq. 3-5), which
    is accurate to well under a millimetre and needs no iteration.
    """
    n, a_f, rho0 = p.constants
    e2 = p.e**2
    e4, e6, e8 = e2 * e2, e2**3, e2**4
    sgn = 1.0 if n > 0 else -1.0
    dx = x - p.false_easting
    dy = F.lit(rho0) - (y - p.false_northing)
    rho = F.sqrt(dx * dx + dy * dy) * sgn
    t = F.pow(rho / a_f, 1.0 / n)
    theta = F.atan2(dx * sgn, dy * sgn)
    lon = F.degrees(theta / n) + p.lon0
    chi = F.lit(math.pi / 2) - F.atan(t) * 2
    phi = (
        chi
        + F.sin(chi * 2) * (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360)
        + F.sin(chi * 4) * (7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520)
        + F.sin(chi * 6) * (7 * e6 / 120 + 81 * e8 / 1120)
        + F.sin(chi * 8) * (4279 * e8 / 161280)
    )
    return lon, F.degrees(phi)


def laea_forward(lon: Column, lat: Column):
    """(x, y) metres in the US National Atlas equal-area projection."""
    phi1 = math.radians(ATLAS_LAT0)
    phi = F.radians(lat)
    dlam = F.radians(lon) - math.radians(ATLAS_LON0)
    denom = F.sin(phi) * math.sin(phi1) + F.cos(phi) * F.cos(dlam) * math.cos(phi1) + 1
    k = F.sqrt(F.lit(2.0) / denom)
    x = k * F.cos(phi) * F.sin(dlam) * ATLAS_RADIUS_M
    y = k * (F.sin(phi) * math.cos(phi1) - F.cos(phi) * F.cos(dlam) * math.sin(phi1)) * ATLAS_RADIUS_M
    return x, y


def laea_inverse(x: Column, y: Column):
    """(lon, lat) degrees from US National Atlas metres."""
    phi1 = math.radians(ATLAS_LAT0)
    rho = F.sqrt(x * x + y * y)
    c = F.asin(rho / (2 * ATLAS_RADIUS_M)) * 2
    safe = F.when(rho == 0, F.lit(1.0)).otherwise(rho)
    lat = F.when(rho == 0, F.lit(math.radians(ATLAS_LAT0))).otherwise(
        F.asin(F.cos(c) * math.sin(phi1) + y * F.sin(c) * math.cos(phi1) / safe)
    )
    lon = F.when(rho == 0, F.lit(0.0)).otherwise(
        F.atan2(x * F.sin(c), rho * F.cos(c) * math.cos(phi1) - y * F.sin(c) * math.sin(phi1))
    )
    return F.degrees(lon) + ATLAS_LON0, F.degrees(lat)


def _geographic(crs: str) -> bool:
    return crs in GEOGRAPHIC


def transform_fn(src: str, dst: str):
    """A function (x, y) -> (x, y) of Columns taking ``src`` coordinates to ``dst``."""
    if src == dst or (_geographic(src) and _geographic(dst)):
        return lambda x, y: (x, y)
    if _geographic(src):
        if dst == STATE_PLANE_PA_SOUTH:
            return lcc_forward
        if dst == US_NATIONAL_ATLAS:
            return laea_forward
    if _geographic(dst):
        if src == STATE_PLANE_PA_SOUTH:
            return lcc_inverse
        if src == US_NATIONAL_ATLAS:
            return laea_inverse
    fwd_to_deg = transform_fn(src, WGS84)
    deg_to_dst = transform_fn(WGS84, dst)

    def chained(x, y):
        lon, lat = fwd_to_deg(x, y)
        return deg_to_dst(lon, lat)

    return chained


def crs_of(df: DataFrame, col: str = "geom") -> str | None:
    """The CRS stamped on a geometry column, or None."""
    return df.schema[col].metadata.get("crs")


def with_crs(df: DataFrame, crs: str, col: str = "geom") -> DataFrame:
    """Stamp ``crs`` on a geometry column (metadata survives writes)."""
    return df.withMetadata(col, {**df.schema[col].metadata, "crs": crs})


def require_crs(df: DataFrame, col: str = "geom") -> str:
    crs = crs_of(df, col)
    if not crs:
        raise ValueError(f"column {col!r} carries no coordinate system")
    return crs


def require_same_crs(a: DataFrame, b: DataFrame, col_a: str = "geom", col_b: str = "geom") -> str:
    ca, cb = require_crs(a, col_a), require_crs(b, col_b)
    if ca != cb and not (_geographic(ca) and _geographic(cb)):
        raise ValueError(f"coordinate systems differ: {ca} and {cb}; reproject first")
    return ca
