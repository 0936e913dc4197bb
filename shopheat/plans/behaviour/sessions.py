"""Sessionize user browse and search events by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import MINUTE, millis_between, slot_index
from shopheat.jobs import job
from shopheat.schemas import BROWSE_TOPIC, SEARCH_TOPIC
from shopheat.sources.events import union_topics, filter_valid_event_time
from shopheat.sources.tables import read_tables


def _sum_column(count: str) -> Column:
    return F.sum(count).alias(count)


def _aggregate_slot_activity(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Aggregate events by user, time slot and `slot_before`.

    `slot_before` is the most recent earlier slot with an event for the same user and product.
    """
    slot = slot_index("event_time", slot_seconds).alias("slot")
    product_activity = events.groupBy("user_id", "product_id", slot).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count_if(F.col("topic") == BROWSE_TOPIC).alias("browse_count"),
        F.count_if(F.col("topic") == SEARCH_TOPIC).alias("search_count"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
    )
    previous_slot = F.lag("slot").over(
        Window.partitionBy("user_id", "product_id").orderBy("slot")
    )
    return (
        product_activity.withColumn("slot_before", previous_slot)
        .groupBy("user_id", "slot", "slot_before")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.count("product_id").alias("products"),
            *map(_sum_column, ("browse_count", "search_count", "purchase_count")),
        )
    )


def sessionize(
    browse: DataFrame, search: DataFrame, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return one row per user session, splitting on inactivity of at least `gap_seconds`.

    Events are bucketed into time slots of `gap_seconds`. A session-ending gap cannot fit within
    one slot, so sessions can be derived from slot aggregates regardless of how many events and
    products a user has. A product counts towards a session's distinct products only if the user's
    previous slot for it, if any, precedes the session's first slot.
    """
    events = filter_valid_event_time(
        union_topics(browse, search).filter(is_non_empty("user_id"))
    )
    user_window = Window.partitionBy("user_id").orderBy("first", "slot_before")
    previous_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_ms = millis_between(previous_end, "first")
    new_session_start = F.when(
        gap_ms.isNull() | (gap_ms >= gap_seconds * 1000), F.col("first")
    )
    is_repeat = F.col("slot_before") >= slot_index("session_start", gap_seconds)
    return (
        _aggregate_slot_activity(events, gap_seconds)
        .withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            _sum_column("browse_count"),
            _sum_column("search_count"),
            F.sum(F.when(is_repeat, 0).otherwise(F.col("products"))).alias(
                "product_count"
            ),
            _sum_column("purchase_count"),
        )
    )


@job
def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's browse and search events using a 30-minute inactivity gap."""
    return sessionize(*read_tables(spark, data_dir, "browse_events", "search_events"))
