"""Staging: cast raw strings to typed columns and reject rows that fail validation."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, try_add, when

from kerbside.functions.instants import is_iso_date
from kerbside.functions.numbers import is_double, is_integer
from kerbside.schemas import WEEKDAYS, WEEKEND


class TextType(NamedTuple):
    """A target column type and the predicate a string must satisfy to be cast to it."""

    name: str
    accepts: Callable[[Column], Column]


INTEGER = TextType("bigint", is_integer)
DOUBLE = TextType("double", is_double)
ISO_DATE = TextType("date", is_iso_date)


@dataclass(frozen=True)
class CastSpec:
    """Validation and casting rules for one raw table.

    Attributes:
        required: Rows with a null in any of these columns are dropped before validation.
        types: The columns to cast. Nulls are preserved; other values must be valid for the type.
    """

    required: tuple[str, ...]
    types: dict[str, TextType]

    def typed(self, raw: DataFrame) -> DataFrame:
        """Return the valid rows with their columns cast to the target types."""
        casts = {
            name: f"try_cast({name} AS {dtype.name}) AS {name}"
            for name, dtype in self.types.items()
        }
        valid_rows = self._examined(raw).filter(self._all_readable())
        return valid_rows.selectExpr(
            [casts.get(column, column) for column in raw.columns]
        )

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the rows that fail validation, uncast, with an array of their invalid values."""
        cast_errors = [
            when(
                ~self._readable(column),
                struct(
                    lit(column).alias("column_name"), col(column).alias("raw_value")
                ),
            )
            for column in self.types
        ]
        invalid_rows = self._examined(raw).filter(~self._all_readable())
        return invalid_rows.withColumn("unreadable", array_compact(array(*cast_errors)))

    def _examined(self, raw: DataFrame) -> DataFrame:
        return reduce(
            lambda df, column: df.filter(f"{column} IS NOT NULL"), self.required, raw
        )

    def _readable(self, column: str) -> Column:
        raw_value = col(column)
        return raw_value.isNull() | self.types[column].accepts(raw_value)

    def _all_readable(self) -> Column:
        return reduce(and_, map(self._readable, self.types))


ROUTE_CAST_SPEC = CastSpec(("route_id",), {"route_type": INTEGER})
STOP_CAST_SPEC = CastSpec(("stop_id",), {"stop_lat": DOUBLE, "stop_lon": DOUBLE})
STOP_TIME_CAST_SPEC = CastSpec(
    ("trip_id", "stop_id"), {"stop_sequence": INTEGER, "shape_dist_traveled": DOUBLE}
)
CALENDAR_CAST_SPEC = CastSpec(
    ("service_id",),
    dict.fromkeys((*WEEKDAYS, *WEEKEND, "start_date", "end_date"), INTEGER),
)
SHAPE_CAST_SPEC = CastSpec(
    (), dict.fromkeys(("shape_pt_lat", "shape_pt_lon", "shape_dist_traveled"), DOUBLE)
)


def stg_routes(raw: DataFrame) -> DataFrame:
    """Stage routes with a non-null ID, casting ``route_type`` to an integer."""
    return ROUTE_CAST_SPEC.typed(raw).selectExpr(
        "route_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        "agency_id",
    )


def stg_stops(raw: DataFrame) -> DataFrame:
    """Stage stops with a non-null ID, casting their coordinates. Null coordinates are allowed."""
    return STOP_CAST_SPEC.typed(raw).selectExpr(
        "stop_id", "stop_name", "stop_lat", "stop_lon"
    )


def stg_trips(raw: DataFrame) -> DataFrame:
    """Stage trips with a non-null ID. All columns remain strings."""
    return raw.filter("trip_id IS NOT NULL").selectExpr(
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "trip_short_name",
        "direction_id",
        "block_id",
        "shape_id",
        "wheelchair_accessible",
    )


def stg_stop_times(raw: DataFrame) -> DataFrame:
    """Stage stop times with non-null trip and stop IDs. Clock times remain unvalidated strings."""
    return STOP_TIME_CAST_SPEC.typed(raw).selectExpr(
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        "shape_dist_traveled",
    )


def stg_calendar(raw: DataFrame) -> DataFrame:
    """Stage services with weekday and weekend day counts. A null flag gives a null count."""
    return CALENDAR_CAST_SPEC.typed(raw).select(
        "*",
        reduce(try_add, WEEKDAYS).alias("weekdays_count"),
        reduce(try_add, WEEKEND).alias("weekends_count"),
    )


def stg_shapes(raw: DataFrame) -> DataFrame:
    """Stage shape points, casting coordinates and distances to doubles."""
    return SHAPE_CAST_SPEC.typed(raw).selectExpr(
        "shape_id",
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_pt_sequence",
        "shape_dist_traveled",
    )
