"""Geographic to UTM zone 30N (EPSG:25830) projection as Spark column math.

Spark has no coordinate transform, so the transverse Mercator projection is
written out with the Krüger series in the third flattening ``n`` (Karney,
2011, "Transverse Mercator with an accuracy of a few nanometers"), to fourth
order, which is far below a millimetre inside a UTM zone.  Only built-in
trigonometric and hyperbolic functions are used, so the projection runs in
generated code with no Python on the executors.

WGS84 coordinates are treated as ETRS89 (the two datums differ by well under
a metre, which is the usual convention for EPSG:25830).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM zone 30N parameters of EPSG:25830.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
SCALE_FACTOR = 0.9996
CENTRAL_MERIDIAN_DEG = -3.0
FALSE_EASTING = 500000.0
FALSE_NORTHING = 0.0

_f = 1.0 / INVERSE_FLATTENING
_n = _f / (2.0 - _f)
# Rectifying radius A and the forward Krüger coefficients alpha_1..alpha_4.
_A = SEMI_MAJOR_AXIS / (1.0 + _n) * (1.0 + _n**2 / 4.0 + _n**4 / 64.0)
_ALPHA = (
    _n / 2.0 - 2.0 * _n**2 / 3.0 + 5.0 * _n**3 / 16.0 + 41.0 * _n**4 / 180.0,
    13.0 * _n**2 / 48.0 - 3.0 * _n**3 / 5.0 + 557.0 * _n**4 / 1440.0,
    61.0 * _n**3 / 240.0 - 103.0 * _n**4 / 140.0,
    49561.0 * _n**4 / 161280.0,
)
# First eccentricity, 2*sqrt(n)/(1+n).
_E = 2.0 * math.sqrt(_n) / (1.0 + _n)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _conformal_terms(lon: Column, lat: Column) -> tuple[Column, Column]:
    phi = F.radians(lat)
    dlam = F.radians(lon) - math.radians(CENTRAL_MERIDIAN_DEG)
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - _E * F.atanh(_E * sin_phi))
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(1.0 + t * t))
    return xi, eta


def utm30_easting_northing(lon: str | Column, lat: str | Column) -> tuple[Column, Column]:
    """Column expressions for the EPSG:25830 easting and northing in metres.

    Null when either input is null.
    """
    xi, eta = _conformal_terms(_col(lon), _col(lat))
    east = eta
    north = xi
    for j, a in enumerate(_ALPHA, start=1):
        east = east + a * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        north = north + a * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
    k = SCALE_FACTOR * _A
    return FALSE_EASTING + k * east, FALSE_NORTHING + k * north


def project_coordinates(
    df: DataFrame,
    lon_col: str = "longitud",
    lat_col: str = "latitud",
    x_col: str = "st_x",
    y_col: str = "st_y",
) -> DataFrame:
    """Add projected metre coordinates for numeric longitude/latitude columns.

    The conformal latitude and longitude are staged as helper columns so that
    each term is computed once per row.
    """
    xi_c, eta_c = "__tm_xi", "__tm_eta"
    xi, eta = _conformal_terms(F.col(lon_col), F.col(lat_col))
    staged = df.withColumns({xi_c: xi, eta_c: eta})
    east, north = F.col(eta_c), F.col(xi_c)
    for j, a in enumerate(_ALPHA, start=1):
        east = east + a * F.cos(2 * j * F.col(xi_c)) * F.sinh(2 * j * F.col(eta_c))
        north = north + a * F.sin(2 * j * F.col(xi_c)) * F.cosh(2 * j * F.col(eta_c))
    k = SCALE_FACTOR * _A
    return staged.withColumns(
        {x_col: FALSE_EASTING + k * east, y_col: FALSE_NORTHING + k * north}
    ).drop(xi_c, eta_c)


def project_point(lon: float, lat: float) -> tuple[float, float]:
    """The same projection for one point in plain Python (used to check the column form)."""
    phi = math.radians(lat)
    dlam = math.radians(lon) - math.radians(CENTRAL_MERIDIAN_DEG)
    t = math.sinh(math.atanh(math.sin(phi)) - _E * math.atanh(_E * math.sin(phi)))
    xi = math.atan2(t, math.cos(dlam))
    eta = math.atanh(math.sin(dlam) / math.sqrt(1.0 + t * t))
    east, north = eta, xi
    for j, a in enumerate(_ALPHA, start=1):
        east += a * math.cos(2 * j * xi) * math.sinh(2 * j * eta)
        north += a * math.sin(2 * j * xi) * math.cosh(2 * j * eta)
    k = SCALE_FACTOR * _A
    return FALSE_EASTING + k * east, FALSE_NORTHING + k * north
