"""CSV export of the busiest stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from kerbside.functions.csv_text import RFC_4180_OPTIONS
from kerbside.operators import views

# Maps source column names to CSV headers.
_CSV_HEADERS = {
    "stop_name": "Stop Name",
    "total_departures": "Scheduled Stop Visits",
    "transport_type": "Transport Type",
}


def write_busiest_stops(
    explorer_df: DataFrame,
    output_dir: str,
    route_type: int,
    area: str | None = None,
    n: int = 10,
) -> str:
    """Write the top stops to one CSV file in ``<output_dir>/busiest_stops``; return that path."""
    path = f"{output_dir}/busiest_stops"
    top_stops_df = views.top_stops(views.filter_stops(explorer_df, route_type, area), n)
    sorted_df = top_stops_df.coalesce(1).sortWithinPartitions("stop_rank")
    export_df = sorted_df.select(*_CSV_HEADERS).withColumnsRenamed(_CSV_HEADERS)
    export_df.write.options(**RFC_4180_OPTIONS).csv(path, mode="overwrite", header=True)
    return path


def read_busiest_stops(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV, numbering its records from 1 in file order."""
    schema = "stop_name string, scheduled_stop_visits bigint, transport_type string"
    df = spark.read.options(**RFC_4180_OPTIONS).csv(
        path, schema, header=True, multiLine=True
    )
    return df.select((monotonically_increasing_id() + 1).alias("line_no"), "*")
