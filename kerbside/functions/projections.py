"""Reprojection of boundary file coordinates to longitude and latitude.

The supported datums (WGS 84, GDA94, GDA2020) agree to within two metres and are treated as equal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan,
    atan2,
    cos,
    cosh,
    degrees,
    regexp_extract,
    sin,
    sinh,
    struct,
    when,
)

_SEMI_MAJOR_M = 6_378_137.0
_N = 1 / (2 * 298.257223563 - 1)

# UTM scale factor and false origin.
_UTM_SCALE = 0.9996
_FALSE_EASTING_M = 500_000
_FALSE_NORTHING_M = 10_000_000

# Krueger series to third order in the third flattening, accurate to about a millimetre.
_RECTIFYING_RADIUS_M = _SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)

# EPSG codes. The last two digits of a UTM or MGA code are the zone number.
_GEOGRAPHIC_CODES = (4326, 4283, 7844)
_WEB_MERCATOR = 3857
_UTM_NORTH = (32601, 32660)
_UTM_SOUTH = (32701, 32760)
_MGA_94 = (28348, 28358)
_MGA_2020 = (7846, 7859)


def parse_epsg_code(crs_name: Column) -> Column:
    """Extract the EPSG code from a GeoJSON ``crs`` name. A null name defaults to 4326 (WGS 84)."""
    epsg = regexp_extract(crs_name, r"EPSG\b.*?([0-9]+)$", 1).try_cast("int")
    return when(crs_name.isNull() | crs_name.endswith("CRS84"), 4326).otherwise(epsg)


def _position(lon: Column, lat: Column) -> Column:
    return struct(lon.alias("lon"), lat.alias("lat"))


def _from_web_mercator(x: Column, y: Column) -> Column:
    return _position(degrees(x / _SEMI_MAJOR_M), degrees(atan(sinh(y / _SEMI_MAJOR_M))))


def _from_utm(easting: Column, northing: Column, zone: Column) -> Column:
    radius = _UTM_SCALE * _RECTIFYING_RADIUS_M
    north = northing / radius
    east = (easting - _FALSE_EASTING_M) / radius
    terms = [(beta, 2 * j * north, 2 * j * east) for j, beta in enumerate(_BETA, 1)]
    xi = north - sum(beta * sin(a) * cosh(b) for beta, a, b in terms)
    eta = east - sum(beta * cos(a) * sinh(b) for beta, a, b in terms)
    conformal_lat = asin(sin(xi) / cosh(eta))
    lat = conformal_lat + sum(
        delta * sin(2 * j * conformal_lat) for j, delta in enumerate(_DELTA, 1)
    )
    return _position(zone * 6 - 183 + degrees(atan2(sinh(eta), cos(xi))), degrees(lat))


def to_lon_lat(x: Column, y: Column, epsg: Column) -> Column:
    """Reproject coordinates to ``struct<lon, lat>``; null if the EPSG code is unsupported."""
    is_southern = (
        epsg.between(*_UTM_SOUTH) | epsg.between(*_MGA_94) | epsg.between(*_MGA_2020)
    )
    northing = when(is_southern, y - _FALSE_NORTHING_M).otherwise(y)
    return (
        when(epsg.isin(*_GEOGRAPHIC_CODES), _position(x, y))
        .when(epsg == _WEB_MERCATOR, _from_web_mercator(x, y))
        .when(
            is_southern | epsg.between(*_UTM_NORTH), _from_utm(x, northing, epsg % 100)
        )
    )
