"""Geospatial operators: measured shape lengths and stops within walking distance."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from kerbside.functions.numbers import parse_integer
from kerbside.functions.sphere import EARTH_RADIUS_M, haversine_distance_m, unit_vector
from kerbside.operators.dimensions import filter_valid_shape_points
from kerbside.operators.ordered import first_row_per_group, group_by_measured_size
from kerbside.sources.storage import pin

_AXES = ["x", "y", "z"]
# A grid cell and half of its 26 neighbours, so each pair of adjacent cells is compared once.
_FORWARD_CELL_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
]
_STOPS_PER_SHARD = 128


def parse_shape_points(points: DataFrame) -> DataFrame:
    """Return valid shape points with a parseable sequence as ``shape_id, sequence, lat, lon``."""
    return (
        filter_valid_shape_points(points)
        .select(
            "shape_id",
            parse_integer(col("shape_pt_sequence")).alias("sequence"),
            col("shape_pt_lat").alias("lat"),
            col("shape_pt_lon").alias("lon"),
        )
        .filter("sequence IS NOT NULL")
    )


def get_stop_positions(stops: DataFrame) -> DataFrame:
    """Deduplicate stops with valid coordinates by ``stop_id``, keeping the lowest (lat, lon)."""
    valid_stops = stops.filter("abs(stop_lat) <= 90 AND abs(stop_lon) <= 180")
    return first_row_per_group(valid_stops, ["stop_id"], ["stop_lat", "stop_lon"])


def shape_length_audit(
    points: DataFrame, shapes: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each shape's stated length with the length measured along its coordinates."""
    point_columns = ["sequence", "lat", "lon"]
    segment_m = haversine_distance_m(
        col("before.lat"), col("before.lon"), col("lat"), col("lon")
    )
    lengths = (
        group_by_measured_size(parse_shape_points(points), ["shape_id"], point_columns)
        .with_previous("before", struct(point_columns))
        .filter(~struct(point_columns).eqNullSafe(col("before")))
        .groupBy("shape_id")
        .agg(count("*").alias("points"), (F.sum(segment_m) / 1000).alias("measured_km"))
    )
    stated = col("max_shape_dist_traveled")
    measured = col("measured_km")
    return (
        shapes.join(lengths, "shape_id", "left")
        .fillna({"points": 0, "measured_km": 0.0})
        .select(
            "shape_id",
            "points",
            stated.alias("stated_km"),
            measured,
            (stated.isNull() | (F.abs(stated - measured) > measured * tolerance)).alias(
                "suspect"
            ),
        )
    )


def nearby_stop_pairs(stops: DataFrame, max_distance_m: float = 400.0) -> DataFrame:
    """Return each unique pair of stops at most ``max_distance_m`` metres apart.

    Stops are binned into a 3D grid with cells as wide as that distance, and are joined only to
    stops in the same or adjacent cells. Dense cells are salted into shards to mitigate skew.
    """
    cell_size = 2 * math.sin((max_distance_m + 0.01) / EARTH_RADIUS_M / 2)
    position = unit_vector(col("stop_lat"), col("stop_lon"))
    binned = pin(
        get_stop_positions(stops).select(
            struct("stop_id", "stop_lat", "stop_lon").alias("stop"),
            *(
                floor(position[i] / cell_size).alias(axis)
                for i, axis in enumerate(_AXES)
            ),
        )
    )
    cells = pin(
        binned.groupBy(_AXES).agg(ceil(count("*") / _STOPS_PER_SHARD).alias("shards"))
    )

    salted_stops = binned.join(cells, _AXES).select(
        *_AXES,
        pmod(xxhash64("stop"), "shards").alias("shard"),
        col("stop").alias("host"),
    )
    offsets = array(*(lit(list(offset)) for offset in _FORWARD_CELL_OFFSETS))
    replicated_stops = (
        binned.select("*", posexplode(offsets).alias("step_no", "step"))
        .withColumns({axis: col(axis) + col("step")[i] for i, axis in enumerate(_AXES)})
        .join(cells, _AXES)
        .select(
            *_AXES,
            explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
            col("stop").alias("guest"),
            (col("step_no") == 0).alias("at_home"),
        )
    )

    # Fix the partition count: AQE sizes partitions by input, and the join output can be far larger.
    join_keys = [*_AXES, "shard"]
    num_partitions = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = col("host"), col("guest")
    return (
        salted_stops.repartition(num_partitions, *join_keys)
        .join(replicated_stops.repartition(num_partitions, *join_keys), join_keys)
        .filter(~col("at_home") | (left.stop_id < right.stop_id))
        .select(
            least(left.stop_id, right.stop_id).alias("stop_id_a"),
            greatest(left.stop_id, right.stop_id).alias("stop_id_b"),
            haversine_distance_m(
                left.stop_lat, left.stop_lon, right.stop_lat, right.stop_lon
            ).alias("distance_m"),
        )
        .filter(col("distance_m") <= max_distance_m)
    )
