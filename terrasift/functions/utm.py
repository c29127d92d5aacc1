"""WGS84 <-> UTM as native column expressions (transverse Mercator, Krüger series).

The series is the third-order form in the third flattening ``n`` (Karney, J. Geodesy
2011); its truncation error is below 0.1 mm inside a zone. The projection runs in the
JVM inside whole-stage code generation; intermediate terms are staged through named
columns so shared terms are computed once.

EPSG 326zz is zone zz north, 327zz zone zz south: central meridian ``6*zz - 183``
degrees, scale 0.9996, false easting 500 000 m, false northing 10 000 000 m south.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
K0 = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING_SOUTH = 10000000.0

_N = FLATTENING / (2 - FLATTENING)
_E = 2 * math.sqrt(_N) / (1 + _N)
_K = K0 * A_AXIS / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_ALPHA = [_N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16,
          13 * _N ** 2 / 48 - 3 * _N ** 3 / 5,
          61 * _N ** 3 / 240]
_BETA = [_N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96,
         _N ** 2 / 48 + _N ** 3 / 15,
         17 * _N ** 3 / 480]
_DELTA = [2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3,
          7 * _N ** 2 / 3 - 8 * _N ** 3 / 5,
          56 * _N ** 3 / 15]


def south_zone_epsg(lon: Column) -> Column:
    """EPSG code of the southern UTM zone holding longitude ``lon``."""
    return (F.lit(32700) + F.floor((lon + F.lit(180.0)) / F.lit(6.0)) + F.lit(1)).cast("int")


def aoi_metric_epsg() -> Column:
    """The AOI's metric CRS: ``metric_epsg`` when given, else the south zone of its centre."""
    centre = (F.col("lon_min") + F.col("lon_max")) / F.lit(2.0)
    return F.coalesce(F.col("metric_epsg"), south_zone_epsg(centre))


def _central_meridian(epsg: Column) -> Column:
    return F.radians(F.lit(6.0) * (epsg % F.lit(100)) - F.lit(183.0))


def _false_northing(epsg: Column) -> Column:
    return F.when(epsg >= F.lit(32700), F.lit(FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))


def with_utm(df: DataFrame, lon: str, lat: str, epsg: str, x_out: str, y_out: str) -> DataFrame:
    """Add projected ``x_out, y_out`` (metres) for ``lon, lat`` (degrees) in zone ``epsg``."""
    e = F.lit(_E)
    staged = (df
              .withColumn("_phi", F.radians(F.col(lat)))
              .withColumn("_dl", F.radians(F.col(lon)) - _central_meridian(F.col(epsg)))
              .withColumn("_sphi", F.sin("_phi"))
              .withColumn("_t", F.sinh(F.atanh("_sphi") - e * F.atanh(e * F.col("_sphi"))))
              .withColumn("_xi", F.atan2(F.col("_t"), F.cos("_dl")))
              .withColumn("_eta", F.atanh(F.sin("_dl") / F.sqrt(F.lit(1.0) + F.col("_t") ** 2))))
    xs = F.col("_eta")
    ys = F.col("_xi")
    for j, a in enumerate(_ALPHA, start=1):
        k = F.lit(2.0 * j)
        xs = xs + F.lit(a) * F.cos(k * F.col("_xi")) * F.sinh(k * F.col("_eta"))
        ys = ys + F.lit(a) * F.sin(k * F.col("_xi")) * F.cosh(k * F.col("_eta"))
    return (staged
            .withColumn(x_out, F.lit(FALSE_EASTING) + F.lit(_K) * xs)
            .withColumn(y_out, _false_northing(F.col(epsg)) + F.lit(_K) * ys)
            .drop("_phi", "_dl", "_sphi", "_t", "_xi", "_eta"))


def with_lonlat(df: DataFrame, x: str, y: str, epsg: str, lon_out: str, lat_out: str) -> DataFrame:
    """Add ``lon_out, lat_out`` (degrees) for UTM ``x, y`` (metres) in zone ``epsg``."""
    staged = (df
              .withColumn("_xi", (F.col(y) - _false_northing(F.col(epsg))) / F.lit(_K))
              .withColumn("_eta", (F.col(x) - F.lit(FALSE_EASTING)) / F.lit(_K)))
    xi = F.col("_xi")
    eta = F.col("_eta")
    for j, b in enumerate(_BETA, start=1):
        k = F.lit(2.0 * j)
        xi = xi - F.lit(b) * F.sin(k * F.col("_xi")) * F.cosh(k * F.col("_eta"))
        eta = eta - F.lit(b) * F.cos(k * F.col("_xi")) * F.sinh(k * F.col("_eta"))
    staged = (staged.withColumn("_xi1", xi).withColumn("_eta1", eta)
              .withColumn("_chi", F.asin(F.sin("_xi1") / F.cosh("_eta1"))))
    phi = F.col("_chi")
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * F.col("_chi"))
    lam = _central_meridian(F.col(epsg)) + F.atan2(F.sinh("_eta1"), F.cos("_xi1"))
    return (staged
            .withColumn(lon_out, F.degrees(lam))
            .withColumn(lat_out, F.degrees(phi))
            .drop("_xi", "_eta", "_xi1", "_eta1", "_chi"))


def project_points(lon: np.ndarray, lat: np.ndarray, epsg: int) -> tuple[np.ndarray, np.ndarray]:
    """The same projection for arrays of points, for use within tasks."""
    phi = np.radians(lat)
    dl = np.radians(lon) - math.radians(6.0 * (epsg % 100) - 183.0)
    t = np.sinh(np.arctanh(np.sin(phi)) - _E * np.arctanh(_E * np.sin(phi)))
    xi = np.arctan2(t, np.cos(dl))
    eta = np.arctanh(np.sin(dl) / np.sqrt(1 + t * t))
    x = eta + sum(a * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, a in enumerate(_ALPHA, start=1))
    y = xi + sum(a * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, a in enumerate(_ALPHA, start=1))
    north0 = FALSE_NORTHING_SOUTH if epsg >= 32700 else 0.0
    return FALSE_EASTING + _K * x, north0 + _K * y


def project_point(lon: float, lat: float, epsg: int) -> tuple[float, float]:
    """The same projection for one point."""
    x, y = project_points(lon, lat, epsg)
    return float(x), float(y)
