"""Snap stops to the nearest point on their trips' shapes.

Each shape's arcs are indexed in a bounding box tree with a fan-out of 16. The search descends from
the root, visiting only nodes that could contain the stop's nearest point, so the cost per stop is
logarithmic in the number of arcs. Positions are unit vectors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, shiftright, struct

from kerbside.functions.sphere import EARTH_RADIUS_M, unit_vector
from kerbside.operators.geography import parse_shape_points, get_stop_positions
from kerbside.operators.ordered import group_by_chunk_expr
from kerbside.sources.storage import pin, release_pinned

_FAN_OUT_BITS = 4
_SHAPE_STOP_KEY = ["shape_id", "stop_id"]
# A node is pruned unless it could improve on the best known distance by more than a millimetre.
_TOLERANCE = 0.001 / EARTH_RADIUS_M


def _per_axis_sql(template: str, separator: str = " + ") -> str:
    return "(" + separator.join(template.replace("#", axis) for axis in "xyz") + ")"


def _vector_sql(template: str) -> str:
    return "named_struct" + _per_axis_sql(f"'#', {template}", ", ")


def _chord_sql(p: str, q: str) -> str:
    return "sqrt" + _per_axis_sql(f"pow({p}.# - {q}.#, 2)")


def _angle_sql(p: str, q: str) -> str:
    return f"2 * asin(least({_chord_sql(p, q)} / 2, 1))"


def _unit_vector(lat: str, lon: str) -> Column:
    components = zip(unit_vector(col(lat), col(lon)), "xyz", strict=True)
    return struct(*(component.alias(axis) for component, axis in components))


def _with_endpoints(arcs: DataFrame) -> DataFrame:
    endpoints = {"a": _unit_vector("lat", "lon"), "b": _unit_vector("to.lat", "to.lon")}
    return arcs.withColumns(endpoints).withColumn("angle", expr(_angle_sql("a", "b")))


def _build_arcs(points: DataFrame) -> DataFrame:
    """Build arcs from ``lat, lon`` to ``to``, indexed from 0, with the shape's cumulative angle.

    Coordinates are far smaller than vectors, so ``_with_endpoints`` adds vectors only where needed.
    """
    valid_points = (
        parse_shape_points(points)
        .filter("abs(lat) <= 90 AND abs(lon) <= 180")
        .distinct()
    )
    order = ["sequence", "lat", "lon"]
    arcs = (
        group_by_chunk_expr(valid_points, ["shape_id"], order)
        .with_next("to", struct("lat", "lon"))
        .filter(isnotnull("to"))
    )
    numbered = group_by_chunk_expr(arcs, ["shape_id"], order).with_position("node")
    numbered = _with_endpoints(numbered.withColumn("node", col("node") - 1)).drop(
        "sequence", "a", "b"
    )
    chunked = group_by_chunk_expr(
        numbered, ["shape_id"], ["node"], chunk=shiftright("node", 16)
    )
    return pin(chunked.with_running("reached", col("angle"), F.sum).drop("angle"))


def _bounding_boxes(arcs: DataFrame, level: int) -> DataFrame:
    """Return each node's endpoint bounding box, maximum arc height and one sample endpoint."""
    node_id = shiftright("node", level * _FAN_OUT_BITS).alias("node")
    arcs_by_node = _with_endpoints(arcs).groupBy("shape_id", node_id)
    return arcs_by_node.agg(
        expr(_vector_sql("min(least(a.#, b.#))")).alias("low"),
        expr(_vector_sql("max(greatest(a.#, b.#))")).alias("high"),
        expr("max(2 * pow(sin(angle / 4), 2))").alias("bulge"),
        F.min("a").alias("sample"),
    )


def _expand_children(nodes: DataFrame, child_nodes: DataFrame) -> DataFrame:
    """Join each stop to its candidate nodes' children. Rows fan out only after the shuffle."""
    children = child_nodes.withColumn("parent", shiftright("node", _FAN_OUT_BITS))
    return nodes.withColumnRenamed("node", "parent").join(
        children, ["shape_id", "parent"]
    )


def _prune_candidates(nodes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the child nodes that could contain each stop's nearest point."""
    box_distance = "sqrt" + _per_axis_sql(
        "pow(greatest(low.# - p.#, p.# - high.#, 0), 2)"
    )
    bounds = [
        f"{box_distance} - bulge AS at_least",
        f"{_chord_sql('p', 'sample')} AS at_most",
    ]
    candidates = _expand_children(nodes, boxes).selectExpr(*nodes.columns, *bounds)
    best = F.min(struct("at_most", "node")).over(Window.partitionBy(_SHAPE_STOP_KEY))
    predicate = f"node = best.node OR at_least < best.at_most - {_TOLERANCE}"
    return (
        candidates.repartition(*_SHAPE_STOP_KEY)
        .withColumn("best", best)
        .filter(predicate)
        .select(nodes.columns)
    )


def _project_onto_arcs(candidates: DataFrame) -> DataFrame:
    """Project stops onto arcs, returning the offset and distance along the shape as angles."""
    # The arc's start, tangent and their cross product form a basis aligned with the arc's plane.
    tangent = _vector_sql("b.# - a.# + a.# * 2 * pow(sin(angle / 2), 2)")
    unit_tangent = _vector_sql(
        f"try_divide(toward.#, sqrt{_per_axis_sql('toward.# * toward.#')})"
    )
    cyclic_axes = ("xyz", "yzx", "zxy")
    normal_coord = " + ".join(
        f"p.{i} * (a.{j} * h.{k} - a.{k} * h.{j})" for i, j, k in cyclic_axes
    )
    tangent_coord, radial_coord = _per_axis_sql("(p.# - a.#) * h.#"), _per_axis_sql(
        "p.# * a.#"
    )
    projection_sql = "named_struct('offset', {}, 'along', reached - angle + {})".format
    projections = (
        projection_sql(_angle_sql("p", "a"), "0"),
        projection_sql(_angle_sql("p", "b"), "angle"),
        f"if(foot BETWEEN 0 AND angle, {projection_sql('height', 'foot')}, NULL)",
    )
    return (
        candidates.selectExpr("*", f"{tangent} AS toward")
        .selectExpr("*", f"{unit_tangent} AS h")
        .selectExpr(
            "*",
            f"{tangent_coord} AS ahead",
            f"{radial_coord} AS up",
            f"abs({normal_coord}) AS aside",
        )
        .selectExpr(
            "*", "atan2(ahead, up) AS foot", "atan2(aside, hypot(ahead, up)) AS height"
        )
        .selectExpr(
            *_SHAPE_STOP_KEY, "trips", f"least({', '.join(projections)}) AS place"
        )
    )


def snap_stops_to_shapes(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each stop's offset from, and distance along, every shape used by its trips."""
    arcs = _build_arcs(points)
    shape_stops = (
        stop_times.select("trip_id", "stop_id")
        .distinct()
        .join(trips.select("trip_id", "shape_id").distinct(), "trip_id")
        .groupBy(_SHAPE_STOP_KEY)
        .agg(count("*").alias("trips"))
    )
    stop_vectors = get_stop_positions(stops).select(
        "stop_id", _unit_vector("stop_lat", "stop_lon").alias("p")
    )
    nodes = pin(
        shape_stops.join(stop_vectors, "stop_id").withColumn(
            "node", lit(0).cast("bigint")
        )
    )

    max_arc_index = arcs.agg(F.max("node")).first()[0] or 1
    for level in range((max_arc_index.bit_length() - 1) // _FAN_OUT_BITS, 0, -1):
        parent_nodes = nodes
        nodes = pin(_prune_candidates(nodes, _bounding_boxes(arcs, level)))
        release_pinned(parent_nodes)

    nearest = F.min("place")
    return (
        _project_onto_arcs(_with_endpoints(_expand_children(nodes, arcs)))
        .groupBy(*_SHAPE_STOP_KEY, "trips")
        .agg(
            (nearest["offset"] * EARTH_RADIUS_M).alias("offset_m"),
            (nearest["along"] * EARTH_RADIUS_M / 1000).alias("along_km"),
        )
    )
