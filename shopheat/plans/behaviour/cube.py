"""Event and distinct user counts for every combination of hour, category and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import HOUR, floor_time
from shopheat.jobs import job
from shopheat.operators.counting import count_by
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_table

_DIMENSIONS = ("hour_start", "category", "event_type")


def build_browse_cube(browse: DataFrame) -> DataFrame:
    """Build the full cube of event and distinct user counts.

    `rolled_up` is a bitmask of the rolled-up dimensions: hour (4), category (2), event type (1).

    Events are pre-aggregated per user and cell, so even the most active user has few rows.
    Repartitioning by user then lets each grouping set emit a user only once per cell.
    """
    events = filter_valid_event_time(browse).select(
        floor_time("event_time", HOUR).alias("hour_start"),
        "category",
        "event_type",
        F.when(is_non_empty("user_id"), F.col("user_id")).alias("user"),
    )
    cube = (
        count_by(events, events.columns, "events")
        .repartition("user")
        .cube(*_DIMENSIONS)
    )
    return cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("event_count"),
        F.count_distinct("user").alias("user_count"),
    ).select("rolled_up", *_DIMENSIONS, "event_count", "user_count")


@job
def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count browse events and distinct users in a cube over hour, category and event type."""
    return build_browse_cube(read_table(spark, data_dir, "browse_events"))
