"""Repair council boundaries for tools that require valid geometry.

The output is in longitude and latitude, no ring crosses itself or another, exterior rings are
anticlockwise and holes are clockwise (RFC 7946). Each area's interior under the even-odd rule is
preserved. As in GeoJSON, all edges are straight lines in longitude and latitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from kerbside.functions.documents import evaluate_once
from kerbside.functions.loops import retraced
from kerbside.functions.polygons import EXTENT_SQL, POSITIONS_SQL, RING_EDGES_SQL
from kerbside.functions.projections import parse_epsg_code, to_lon_lat
from kerbside.operators.containment import STRAIGHT_EDGES, join_points_to_areas
from kerbside.sources.storage import pin

_EDGE_KEY = ["feature_id", "ring_no", "edge_no"]
_CELL_KEY = ["feature_id", "x", "y"]
_EDGES_PER_SHARD = 500


def reproject_areas(areas: DataFrame) -> DataFrame:
    """Reproject ``polygons`` to longitude and latitude; null if the CRS is unsupported."""

    def reproject_ring(ring: Column) -> Column:
        return transform(ring, lambda p: to_lon_lat(p.lon, p.lat, col("code")))

    reprojected = transform("polygons", lambda rings: transform(rings, reproject_ring))
    in_bounds = expr(
        f"forall({POSITIONS_SQL}, p -> abs(p.lon) <= 180 AND abs(p.lat) <= 90)"
    )
    return (
        areas.withColumn("code", parse_epsg_code(col("crs")))
        .withColumn("polygons", evaluate_once(reprojected))
        .withColumn("polygons", evaluate_once(when(in_bounds, col("polygons"))))
        .drop("code")
    )


def _explode_rings(areas: DataFrame) -> DataFrame:
    """Explode areas into one row per ring, with a grid cell size scaled to each area.

    Each ring is closed and its consecutive duplicate points are removed.
    """
    clean_ring_sql = (
        "filter(concat(ring, slice(ring, 1, 1)), (p, i) -> NOT p <=> get(ring, i - 1))"
    )
    return (
        areas.selectExpr(
            "*", f"{EXTENT_SQL} / pow(size({POSITIONS_SQL}), 2 / 3) AS cell"
        )
        .selectExpr(
            "feature_id", "cell", "posexplode(flatten(polygons)) AS (ring_no, ring)"
        )
        .withColumn("ring", expr(clean_ring_sql))
        .filter("size(ring) > 3")
    )


def _explode_edges(rings: DataFrame) -> DataFrame:
    """Explode rings into one row per edge, from point ``p`` to point ``q``."""
    edges_sql = "transform(slice(ring, 2, size(ring)), (q, i) -> named_struct('p', ring[i], 'q', q))"
    return (
        rings.selectExpr("*", "size(ring) - 2 AS last_no")
        .selectExpr("*", f"posexplode({edges_sql}) AS (edge_no, ends)")
        .selectExpr(*_EDGE_KEY, "last_no", "cell", "ends.*")
    )


def _orientation_sql(edge: str, point: str) -> str:
    """Build cross product SQL: positive left of the edge, negative right of it, 0 if collinear."""
    first_term = f"({edge}.q.lon - {edge}.p.lon) * ({point}.lat - {edge}.p.lat)"
    return (
        f"{first_term} - ({edge}.q.lat - {edge}.p.lat) * ({point}.lon - {edge}.p.lon)"
    )


def _candidate_edge_pairs(rings: DataFrame) -> DataFrame:
    """Return pairs of edges ``a`` and ``b`` from the same area that share a grid cell.

    Dense cells are sharded across tasks to limit skew.
    """
    explode_cells_sql = (
        "explode(sequence(floor(p.{0} / cell), floor(q.{0} / cell)))".format
    )
    binned = (
        _explode_edges(rings)
        .selectExpr("*", f"{explode_cells_sql('lon')} AS x")
        .selectExpr("*", f"{explode_cells_sql('lat')} AS y")
        .selectExpr(*_CELL_KEY, "struct(ring_no, edge_no, last_no, p, q) AS edge")
    )
    shared_cells = binned.groupBy(_CELL_KEY).count().filter("count > 1")
    shard_counts = pin(
        shared_cells.selectExpr(
            *_CELL_KEY, f"ceil(count / {_EDGES_PER_SHARD}) AS shards"
        )
    )
    edges = binned.join(shard_counts, _CELL_KEY)
    salted = edges.selectExpr(
        *_CELL_KEY, "pmod(xxhash64(edge), shards) AS shard", "edge AS a"
    )
    replicated = edges.selectExpr(
        *_CELL_KEY, "explode(sequence(0, shards - 1)) AS shard", "edge AS b"
    )
    # Use a fixed partition count: the pairs can far outnumber the input rows that AQE sees.
    join_keys = [*_CELL_KEY, "shard"]
    num_partitions = int(rings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys), join_keys
    )


def _find_intersections(rings: DataFrame) -> DataFrame:
    """Find intersections between edges of the same area, excluding adjacent edges of a ring."""
    # An endpoint that touches the other edge is used unchanged, so both edges get the same point.
    intersection_sql = """CASE
        WHEN ap = 0 THEN a.p WHEN aq = 0 THEN a.q WHEN bp = 0 THEN b.p WHEN bq = 0 THEN b.q
        ELSE named_struct(
            'lon', a.p.lon + ap / (ap - aq) * (a.q.lon - a.p.lon),
            'lat', a.p.lat + ap / (ap - aq) * (a.q.lat - a.p.lat)
        )
    END"""
    return (
        _candidate_edge_pairs(rings)
        .filter(
            "a < b AND NOT (a.ring_no = b.ring_no AND b.edge_no - a.edge_no IN (1, a.last_no))"
        )
        .selectExpr(
            "*",
            f"{_orientation_sql('b', 'a.p')} AS ap",
            f"{_orientation_sql('b', 'a.q')} AS aq",
            f"{_orientation_sql('a', 'b.p')} AS bp",
            f"{_orientation_sql('a', 'b.q')} AS bq",
        )
        .filter("sign(ap) != sign(aq) AND sign(bp) != sign(bq)")
        .selectExpr("feature_id", f"{intersection_sql} AS point", "inline(array(a, b))")
        .select(*_EDGE_KEY, "point")
        .distinct()
    )


def _collect_sorted(value: str, order: str) -> Column:
    """Collect one geometry's parts into a sorted array, bounded by the size of its input row."""
    return expr(f"sort_array(collect_list(struct({order}, {value} AS value))).value")


def _build_simple_rings(rings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Retrace areas with intersections into non-crossing rings, leaving other areas unchanged."""
    unchanged_rings = rings.join(intersections, "feature_id", "left_anti").drop("cell")
    rebuilt_rings = (
        _explode_edges(rings.join(intersections, "feature_id", "left_semi"))
        .join(intersections, _EDGE_KEY, "left")
        .groupBy(*_EDGE_KEY, "p", "q")
        .agg(
            _collect_sorted(
                "point", "hypot(point.lon - p.lon, point.lat - p.lat)"
            ).alias("cuts")
        )
        .groupBy("feature_id")
        .agg(
            expr(
                "collect_list(concat(array(p), array_compact(cuts), array(q))) AS paths"
            )
        )
        .select(
            "feature_id", posexplode(retraced(col("paths"))).alias("ring_no", "ring")
        )
    )
    return unchanged_rings.unionByName(rebuilt_rings)


def _assemble_polygons(rings: DataFrame) -> DataFrame:
    """Assemble polygons from simple rings.

    A ring inside an odd number of other rings becomes a hole of the smallest enclosing ring.
    """
    trapezium_sql = (
        "(e.lon1 - e.lon2) * ((e.lat1 - ring[0].lat) + (e.lat2 - ring[0].lat)) / 2"
    )
    signed_area_sql = (
        f"aggregate({RING_EDGES_SQL}, 0D, (total, e) -> total + {trapezium_sql})"
    )
    rings = pin(rings.selectExpr("*", f"{signed_area_sql} AS area")).filter("area != 0")
    test_points = rings.selectExpr(
        "feature_id",
        "ring_no",
        "(ring[0].lon + ring[1].lon) / 2 AS lon",
        "(ring[0].lat + ring[1].lat) / 2 AS lat",
    )
    ring_polygons = rings.selectExpr(
        "feature_id",
        "struct(abs(area), ring_no) AS outline",
        "array(array(ring)) AS polygons",
    )
    holes = (
        join_points_to_areas(
            test_points, ring_polygons, ["outline"], STRAIGHT_EDGES, same=["feature_id"]
        )
        .filter("outline.ring_no != ring_no")
        .groupBy("feature_id", "ring_no")
        .agg(expr("if(count(*) % 2 = 1, min(outline).ring_no, NULL) AS shell_no"))
    )
    oriented_ring_sql = "if((shell_no IS NULL) = (area > 0), ring, reverse(ring))"
    return (
        rings.join(holes, ["feature_id", "ring_no"], "left")
        .groupBy("feature_id", coalesce("shell_no", "ring_no").alias("polygon_no"))
        .agg(_collect_sorted(oriented_ring_sql, "shell_no, ring_no").alias("rings"))
        .groupBy("feature_id")
        .agg(_collect_sorted("rings", "polygon_no").alias("polygons"))
    )


def repair_areas(areas: DataFrame) -> DataFrame:
    """Repair each area's geometry and count the intersection points in its original rings.

    ``polygons`` is null for an area that cannot be reprojected to valid coordinates or has an
    empty interior. The original CRS is recorded in ``source_crs``.
    """
    areas = pin(reproject_areas(areas))
    rings = pin(_explode_rings(areas))
    intersections = pin(_find_intersections(rings))
    crossing_counts = intersections.groupBy("feature_id").agg(
        count_distinct("point").alias("crossings")
    )
    return (
        areas.drop("polygons")
        .withColumns({"source_crs": col("crs"), "crs": lit(None).cast("string")})
        .join(
            _assemble_polygons(_build_simple_rings(rings, intersections)),
            "feature_id",
            "left",
        )
        .join(crossing_counts, "feature_id", "left")
        .fillna({"crossings": 0})
    )
