"""SQL expressions on geometries.

Geometry expressions read the ``polygons`` column: an array of polygons, each an array of rings,
each an array of ``struct<lon, lat>``. Single-ring expressions read the ``ring`` column.
"""

POSITIONS_SQL = "flatten(flatten(polygons))"

# The longer side of the bounding box.
EXTENT_SQL = f"""greatest(
    array_max({POSITIONS_SQL}.lon) - array_min({POSITIONS_SQL}.lon),
    array_max({POSITIONS_SQL}.lat) - array_min({POSITIONS_SQL}.lat)
)"""

# A ring's edges, including a closing edge in case the ring is open.
_NEXT_VERTICES_SQL = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
RING_EDGES_SQL = f"""cast(
    arrays_zip(ring.lon, ring.lat, {_NEXT_VERTICES_SQL}.lon, {_NEXT_VERTICES_SQL}.lat)
    AS array<struct<lon1: double, lat1: double, lon2: double, lat2: double>>
)"""


def transform_positions(expression: str) -> str:
    """Build SQL that applies ``expression`` to every position ``p`` in the geometry."""
    ring_sql = f"transform(ring, p -> {expression})"
    return f"transform(polygons, rings -> transform(rings, ring -> {ring_sql}))"


GEOJSON_SQL = f"""if(polygons IS NULL, NULL, to_json(named_struct(
    'type', 'MultiPolygon', 'coordinates', {transform_positions("array(p.lon, p.lat)")}
)))"""
