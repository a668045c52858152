"""Display names for GTFS route types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# The route_type codes that the network uses.
TRANSPORT_NAMES = {
    0: "Tram",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    701: "Regional Bus",
    712: "Express Bus",
}
RAIL = 2
BUS = 3


def transport_name(route_type: Column, default: str) -> Column:
    """Return the name of a route type, or ``default`` if the code is null or unknown."""
    cases = (when(route_type == code, name) for code, name in TRANSPORT_NAMES.items())
    return coalesce(*cases, lit(default))
