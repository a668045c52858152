"""Dimension tables: routes, services, shapes, areas, stops and trips.

Duplicate source rows are preserved so that the key checks can report them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kerbside.functions.instants import parse_compact_date
from kerbside.functions.numbers import parse_integer
from kerbside.functions.transport import transport_name
from kerbside.operators.containment import join_points_to_areas
from kerbside.operators.repair import reproject_areas

DEFAULT_AREA_NAME = "Other"

ROUTE_DETAIL_COLUMNS = (
    "route_short_name",
    "route_long_name",
    "route_type",
    "route_type_name",
    "agency_id",
)


def dim_routes(routes: DataFrame) -> DataFrame:
    """Build the route dimension from staged routes, adding the transport type name."""
    return routes.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        transport_name(col("route_type"), "Other").alias("route_type_name"),
        "agency_id",
    )


def _has_valid_dates() -> Column:
    is_start_valid, is_end_valid = (
        compact_date.isNull() | parse_compact_date(compact_date).isNotNull()
        for compact_date in (col("start_date"), col("end_date"))
    )
    return is_start_valid & is_end_valid


def dim_services(calendar: DataFrame) -> DataFrame:
    """Build the service dimension with weekly patterns, excluding services with invalid dates."""
    on_weekdays = col("weekdays_count") > 0
    on_weekends = col("weekends_count") > 0
    pattern = (
        when(on_weekdays & on_weekends, "Daily / Mixed")
        .when(on_weekdays, "Weekday")
        .when(on_weekends, "Weekend")
        .otherwise("Inactive")
    )
    return calendar.filter(_has_valid_dates()).withColumns(
        {
            "start_date": parse_compact_date(col("start_date")),
            "end_date": parse_compact_date(col("end_date")),
            "service_pattern": pattern,
        }
    )


def services_with_impossible_dates(calendar: DataFrame) -> DataFrame:
    """Return the staged services that ``dim_services`` excludes for having invalid dates."""
    return calendar.filter(~_has_valid_dates())


def filter_valid_shape_points(shapes: DataFrame) -> DataFrame:
    """Return the staged shape points that have a shape id and both coordinates."""
    return shapes.filter(
        "shape_id IS NOT NULL AND shape_pt_lat IS NOT NULL AND shape_pt_lon IS NOT NULL"
    )


def dim_shapes(shapes: DataFrame) -> DataFrame:
    """Return the maximum ``shape_dist_traveled`` of each shape with at least two valid points."""
    return (
        filter_valid_shape_points(shapes)
        .groupBy("shape_id")
        .agg(
            F.max("shape_dist_traveled").alias("max_shape_dist_traveled"),
            count("*").alias("points"),
        )
        .filter("points >= 2")
        .drop("points")
    )


def dim_areas(areas: DataFrame) -> DataFrame:
    """Return the council areas that have a feature id, a name and a geometry."""
    complete_areas = areas.dropna(subset=["feature_id", "lga_name", "polygons"])
    return complete_areas.select("feature_id", "lga_name", "crs", "polygons")


def find_invalid_areas(areas: DataFrame) -> DataFrame:
    """Return the areas that can't match any stop due to an unknown CRS or invalid coordinates."""
    return reproject_areas(areas).filter("polygons IS NULL").drop("polygons")


def dim_stops(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each stop with coordinates once per containing area, or once as ``Other`` if none.

    Areas may use any supported coordinate reference system, as declared in ``crs``.
    """
    valid_stops = stops.filter(
        "stop_lat IS NOT NULL AND stop_lon IS NOT NULL"
    ).selectExpr("*", "stop_lon AS lon", "stop_lat AS lat")
    points = valid_stops.select("lon", "lat").distinct()
    point_areas = join_points_to_areas(
        points, reproject_areas(areas), ["feature_id", "lga_name"]
    )
    return valid_stops.join(point_areas, ["lon", "lat"], "left").selectExpr(
        *stops.columns, f"coalesce(lga_name, '{DEFAULT_AREA_NAME}') AS lga_name"
    )


def dim_trips(trips: DataFrame, routes: DataFrame, services: DataFrame) -> DataFrame:
    """Enrich staged trips with route details and the service pattern, where available."""
    return (
        trips.join(routes, "route_id", "left")
        .join(services, "service_id", "left")
        .withColumn("direction_id", parse_integer(col("direction_id")))
        .selectExpr(
            "trip_id",
            "route_id",
            "service_id",
            "shape_id",
            "trip_headsign",
            "trip_short_name",
            "direction_id",
            "block_id",
            "wheelchair_accessible",
            *ROUTE_DETAIL_COLUMNS,
            "service_pattern",
        )
    )
