"""Read and parse council boundaries from GeoJSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    substr,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from kerbside.functions.documents import with_parsed_json
from kerbside.functions.polygons import POSITIONS_SQL, transform_positions
from kerbside.functions.text import title_case
from kerbside.schemas import STRING, struct_type

_POLYGON = ArrayType(ArrayType(ArrayType(DoubleType())))
_FEATURE = struct_type(
    properties=struct_type(abbname=STRING, lga=STRING), geometry=STRING
)
_COLLECTION = struct_type(crs=STRING, features=ArrayType(_FEATURE))


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection files into the ``area_features`` schema.

    A collection's ``crs`` member is copied into each of its geometries. The feature ID is a hash
    of the file name and the feature's index in that file.
    """
    files = spark.read.json(path, _COLLECTION, multiLine=True, mode="FAILFAST")
    features = files.select("_metadata.file_name", "crs", posexplode("features"))
    geometry = col("col.geometry")
    with_crs = concat(lit('{"crs":'), "crs", lit(","), substr(geometry, lit(2)))
    return features.select(
        xxhash64("file_name", "pos").alias("feature_id"),
        "col.properties.abbname",
        "col.properties.lga",
        coalesce(with_crs, geometry).alias("geometry"),
    )


def _area_name(features: DataFrame) -> Column:
    """Return the title-cased area name from ``abbname``, or ``lga`` if ``abbname`` is all null."""
    no_short_names = features.filter("abbname IS NOT NULL").isEmpty()
    return title_case(col("lga" if no_short_names else "abbname"))


def named_polygons(features: DataFrame) -> DataFrame:
    """Return features with a parseable, non-empty Polygon or MultiPolygon, title-casing names.

    Coordinates are not reprojected; ``crs`` holds the coordinate reference system if the geometry
    declares one.
    """
    parsed = features.withColumn("lga_name", _area_name(features))
    for geom_type, schema in (
        ("Polygon", _POLYGON),
        ("MultiPolygon", ArrayType(_POLYGON)),
    ):
        geom_sql = (
            f"if(get_json_object(geometry, '$.type') = '{geom_type}', geometry, NULL)"
        )
        parsed = with_parsed_json(
            parsed, geom_type, geom_sql, struct_type(coordinates=schema)
        )
    polygons_sql = "coalesce(MultiPolygon.coordinates, array(Polygon.coordinates))"
    is_finite_sql = "abs(get(p, 0)) + abs(get(p, 1)) < double('Infinity')"
    position_sql = "named_struct('lon', get(p, 0), 'lat', get(p, 1))"
    return (
        parsed.selectExpr("*", f"{polygons_sql} AS polygons")
        .filter(
            f"size({POSITIONS_SQL}) > 0 AND forall({POSITIONS_SQL}, p -> {is_finite_sql})"
        )
        .selectExpr(
            "feature_id",
            "lga_name",
            "get_json_object(geometry, '$.crs.properties.name') AS crs",
            f"{transform_positions(position_sql)} AS polygons",
        )
    )


def describe_areas(areas: DataFrame) -> DataFrame:
    """Return the ring count, point count and bounding box of each area."""
    return areas.selectExpr("*", f"{POSITIONS_SQL} AS points").selectExpr(
        "feature_id",
        "lga_name",
        "bigint(size(flatten(polygons))) AS ring_count",
        "bigint(size(points)) AS point_count",
        "array_min(points.lon) AS min_lon",
        "array_max(points.lon) AS max_lon",
        "array_min(points.lat) AS min_lat",
        "array_max(points.lat) AS max_lat",
    )
