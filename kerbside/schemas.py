"""Explicit schemas for all inputs. Schema inference is never used."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_type(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


class TimetableFile(NamedTuple):
    """A GTFS timetable CSV file and its expected header line."""

    name: str
    header: str

    @property
    def table(self) -> str:
        return "gtfs_" + self.name.removesuffix(".txt")

    @property
    def columns(self) -> list[str]:
        return self.header.lower().split(",")

    @property
    def schema(self) -> StructType:
        return struct_type(**dict.fromkeys(self.columns, STRING))


# Timetable files and their expected headers, in load order.
ROUTES = TimetableFile(
    "routes.txt",
    "route_id,agency_id,route_short_name,route_long_name,route_desc,route_type,route_url,"
    "route_color,route_text_color,RouteGroup",
)
STOPS = TimetableFile(
    "stops.txt",
    "stop_id,stop_code,stop_name,stop_desc,stop_lat,stop_lon,zone_id,stop_url,location_type,"
    "parent_station,stop_timezone,wheelchair_boarding",
)
TRIPS = TimetableFile(
    "trips.txt",
    "route_id,service_id,trip_id,trip_headsign,trip_short_name,direction_id,block_id,shape_id,"
    "wheelchair_accessible",
)
STOP_TIMES = TimetableFile(
    "stop_times.txt",
    "trip_id,arrival_time,departure_time,stop_id,stop_sequence,stop_headsign,pickup_type,"
    "drop_off_type,shape_dist_traveled,timepoint,pickup_booking_rule_id,drop_off_booking_rule_id",
)
CALENDAR = TimetableFile(
    "calendar.txt",
    "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
)
SHAPES = TimetableFile(
    "shapes.txt",
    "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence,shape_dist_traveled",
)
TIMETABLE_FILES = (ROUTES, STOPS, TRIPS, STOP_TIMES, CALENDAR, SHAPES)

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday")
WEEKEND = ("saturday", "sunday")

ENTITY = struct_type(
    id=STRING,
    trip_update=struct_type(
        trip=struct_type(
            trip_id=STRING,
            route_id=STRING,
            direction_id=LONG,
            start_date=STRING,
            schedule_relationship=STRING,
        ),
        vehicle=struct_type(id=STRING, label=STRING),
        timestamp=LONG,
        stop_time_update=ArrayType(
            struct_type(
                stop_sequence=LONG, stop_id=STRING, arrival=struct_type(time=LONG)
            )
        ),
    ),
)

POLL_STATUS = struct_type(
    feed_name=STRING,
    polled_at=STRING,
    feed_timestamp=LONG,
    entity_count=LONG,
    http_success=BOOLEAN,
    error_message=STRING,
)

HEADERS = ArrayType(struct_type(key=STRING, value=BINARY))

_AREA_FEATURE = struct_type(
    feature_id=LONG, abbname=STRING, lga=STRING, geometry=STRING
)

RAW_TABLES: dict[str, StructType] = {
    **{file.table: file.schema for file in TIMETABLE_FILES},
    "area_features": _AREA_FEATURE,
    "area_revisions": _AREA_FEATURE,
    "timetable_files": struct_type(
        file_id=LONG,
        feed_name=STRING,
        downloaded_at=TIMESTAMP,
        file_name=STRING,
        content=STRING,
    ),
    "feed_polls": struct_type(
        poll_id=LONG,
        feed_name=STRING,
        fetched_at=STRING,
        feed_timestamp=LONG,
        error_message=STRING,
        entities=ArrayType(ENTITY),
    ),
    "topic_messages": struct_type(
        message_id=LONG,
        topic=STRING,
        msg_key=BINARY,
        msg_value=BINARY,
        headers=HEADERS,
        appended_at=TIMESTAMP,
    ),
    "rt_trip_updates": struct_type(
        ingested_date=DATE,
        ingested_at=TIMESTAMP,
        feed_timestamp=TIMESTAMP,
        source_gcs_uri=STRING,
        entity_id=STRING,
        trip_id=STRING,
        route_id=STRING,
        direction_id=LONG,
        start_date=STRING,
        schedule_relationship=STRING,
        vehicle_id=STRING,
        vehicle_label=STRING,
        trip_update_timestamp=TIMESTAMP,
        stop_sequence=LONG,
        stop_id=STRING,
        arrival_time=TIMESTAMP,
        fetched_date=DATE,
        fetched_at=TIMESTAMP,
    ),
    "rt_feed_status": struct_type(
        polled_date=DATE,
        polled_at=TIMESTAMP,
        feed_name=STRING,
        feed_timestamp=TIMESTAMP,
        entity_count=LONG,
        http_success=BOOLEAN,
        error_message=STRING,
    ),
}
