"""Spherical point-in-polygon join, implemented as an equi-join on grid cells.

Containment uses ray casting: a point is inside an area if a ray going north from it crosses the
area's rings an odd number of times. Only edges at the point's longitude can cross that ray, so
areas are split into narrow north-south strips and a point is tested only against its strip's edges.

Each area is indexed on the finest of six grids on which it spans about one cell. This bounds the
number of rows per area, whether it is a state or a city block, and neither side of the join has to
be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.polygons import EXTENT_SQL, RING_EDGES_SQL

# Cell sizes in degrees increase by a factor of 8. The largest spans the globe.
_CELL_SIZES_SQL = "array(1 / 64, 1 / 8, 1, 8, 64, 512)"
_BEST_CELL_SIZE_SQL = f"get({_CELL_SIZES_SQL}, try_cast(ceil(log(8, greatest({EXTENT_SQL} * 64, 1))) AS int))"
_STRIP_INDEX_SQL = "floor({} / cell * 128)"
_BAND_INDEX_SQL = "floor({} / cell)"

# About 0.01 mm, which is well above floating-point rounding error.
_EDGE_TOLERANCE_DEGREES = 1e-10

# A great-circle arc curves towards the nearer pole, but is bounded by these latitudes.
_ARC_PEAK_LAT_SQL = (
    "degrees(atan(tan(radians({})) / cos(radians(e.lon2 - e.lon1) / 2)))"
)
_ARC_BOUNDS_SQL = f"e.lat1, e.lat2, {_ARC_PEAK_LAT_SQL.format('e.lat1')}, {_ARC_PEAK_LAT_SQL.format('e.lat2')}"

# The latitude of edge e at the point's longitude; null if the edge runs along a meridian.
GREAT_CIRCLE_EDGES = """degrees(atan(try_divide(
    tan(radians(e.lat1)) * sin(radians(e.lon2 - lon))
        + tan(radians(e.lat2)) * sin(radians(lon - e.lon1)),
    sin(radians(e.lon2 - e.lon1))
)))"""
STRAIGHT_EDGES = (
    "e.lat1 + (e.lat2 - e.lat1) * try_divide(lon - e.lon1, e.lon2 - e.lon1)"
)


def _point_in_polygon_sql(edge_lat_sql: str) -> str:
    crosses = f"(e.lon1 > lon) != (e.lon2 > lon) AND {edge_lat_sql} > lat"
    touches = f"""(e.lon1 - lon) * (e.lon2 - lon) <= 0 AND coalesce(
        abs({edge_lat_sql} - lat) <= {_EDGE_TOLERANCE_DEGREES}, (e.lat1 - lat) * (e.lat2 - lat) <= 0
    )"""
    return f"""lat >= south AND lat <= north
        AND size(filter(edges, e -> {crosses})) % 2 = 1
        AND NOT exists(edges, e -> {touches})"""


def _explode_range_sql(index_template: str, start: str, end: str) -> str:
    return f"explode(sequence({index_template.format(start)}, {index_template.format(end)}))"


def _build_strip_index(areas: DataFrame, area_columns: Sequence[str]) -> DataFrame:
    return (
        areas.selectExpr(*area_columns, "polygons", f"{_BEST_CELL_SIZE_SQL} AS cell")
        .selectExpr(*area_columns, "cell", "explode(flatten(polygons)) AS ring")
        .selectExpr(*area_columns, "cell", f"explode({RING_EDGES_SQL}) AS e")
        .selectExpr(
            "*", f"{_explode_range_sql(_STRIP_INDEX_SQL, 'e.lon1', 'e.lon2')} AS strip"
        )
        .groupBy(*area_columns, "cell", "strip")
        .agg(
            # Each list holds edges of a single geometry, so its size is bounded by the source row.
            expr("collect_list(e) AS edges"),
            expr(f"min(least({_ARC_BOUNDS_SQL})) - {_EDGE_TOLERANCE_DEGREES} AS south"),
            expr(
                f"max(greatest({_ARC_BOUNDS_SQL})) + {_EDGE_TOLERANCE_DEGREES} AS north"
            ),
        )
        .selectExpr(
            "*", f"{_explode_range_sql(_BAND_INDEX_SQL, 'south', 'north')} AS band"
        )
    )


def join_points_to_areas(
    points: DataFrame,
    areas: DataFrame,
    area_columns: Sequence[str],
    edge_lat_sql: str = GREAT_CIRCLE_EDGES,
    same: Sequence[str] = (),
) -> DataFrame:
    """Inner join each row of ``points`` to every area that contains its ``lon`` and ``lat``.

    ``same`` lists additional equi-join keys. ``area_columns`` are added to the output and, together
    with those keys, must uniquely identify an area. Ring orientation doesn't matter, and a point
    on the boundary is treated as outside. Areas must be in degrees, and must not cover a pole or
    cross the antimeridian.
    """
    return (
        points.selectExpr("*", f"explode({_CELL_SIZES_SQL}) AS cell")
        .selectExpr(
            "*",
            f"{_STRIP_INDEX_SQL.format('lon')} AS strip",
            f"{_BAND_INDEX_SQL.format('lat')} AS band",
        )
        .join(
            _build_strip_index(areas, [*same, *area_columns]),
            [*same, "cell", "strip", "band"],
        )
        .filter(_point_in_polygon_sql(edge_lat_sql))
        .selectExpr(*points.columns, *area_columns)
    )
