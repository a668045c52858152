"""Protobuf wire format for GTFS Realtime trip updates."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, nullifzero

from kerbside.functions.wire import Field

# Enum values and field numbers follow the GTFS Realtime spec. Field order matches schemas.ENTITY.
_SCHEDULE_RELATIONSHIPS = ["SCHEDULED", "ADDED", "UNSCHEDULED", "CANCELED"]
_TRIP = (
    Field(1, "trip_id", str),
    Field(5, "route_id", str),
    Field(6, "direction_id", int),
    Field(3, "start_date", str),
    Field(4, "schedule_relationship", int),
)
_STOP_UPDATE = (
    Field(1, "stop_sequence", int),
    Field(4, "stop_id", str),
    Field(2, "arrival", (Field(2, "time", int),)),
)
_TRIP_UPDATE = (
    Field(1, "trip", _TRIP),
    Field(3, "vehicle", (Field(1, "id", str), Field(2, "label", str))),
    Field(4, "timestamp", int),
    Field(2, "stop_time_update", _STOP_UPDATE, repeated=True),
)
WIRE_ENTITY = (Field(1, "id", str), Field(3, "trip_update", _TRIP_UPDATE))
WIRE_FEED = (
    Field(1, "header", (Field(3, "timestamp", int),)),
    Field(2, "entity", WIRE_ENTITY, repeated=True),
)


def as_entity(decoded: Column) -> Column:
    """Map a decoded ``WIRE_ENTITY``'s schedule relationship to its enum name (null if unknown)."""
    enum_value = decoded.trip_update.trip.schedule_relationship
    enum_name = get(lit(_SCHEDULE_RELATIONSHIPS), enum_value.try_cast("int"))
    return decoded.withField("trip_update.trip.schedule_relationship", enum_name)


def to_wire_entity(entity: Column) -> Column:
    """Map an entity's schedule relationship to its numeric enum value (null if unknown)."""
    enum_name = entity.trip_update.trip.schedule_relationship
    enum_value = nullifzero(array_position(lit(_SCHEDULE_RELATIONSHIPS), enum_name)) - 1
    return entity.withField("trip_update.trip.schedule_relationship", enum_value)
