"""Great-circle geometry on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_008.8


def _sin(degrees: Column) -> Column:
    return sin(radians(degrees))


def _cos(degrees: Column) -> Column:
    return cos(radians(degrees))


def haversine_distance_m(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(_sin((lat2 - lat1) / 2), 2)
    lon_term = _cos(lat1) * _cos(lat2) * F.pow(_sin((lon2 - lon1) / 2), 2)
    half_chord = sqrt(F.abs(lat_term + lon_term))
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector, which is continuous at the poles and antimeridian."""
    return _cos(lat) * _cos(lon), _cos(lat) * _sin(lon), _sin(lat)
