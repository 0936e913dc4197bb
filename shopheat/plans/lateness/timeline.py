"""Derive micro-batches and watermarks from a topic's recorded arrival times.

A record belongs to the batch of the trigger interval in which it reached the broker. A batch's
watermark is the maximum event time of all earlier batches minus the delay. An event is dropped from
each of its windows that ends at or before that watermark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import floor_div
from shopheat.functions.times import DAY, slot_index
from shopheat.operators.ordered import (
    running_count,
    running_max,
    with_running_aggregates,
)
from shopheat.operators.windows import HOT_WINDOWS
from shopheat.schemas import TRIGGER_SECONDS, WATERMARK_SECONDS
from shopheat.sources.events import decode_topic_events
from shopheat.storage.scratch import materialize


def parse_arrivals(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Decode a topic's timestamped events and add `batch_id` and `pane`."""
    return decode_topic_events(records, fields).withColumns(
        {
            "batch_id": slot_index("broker_time", TRIGGER_SECONDS),
            "pane": HOT_WINDOWS.pane(),
        }
    )


def count_arrivals(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count `events` and take the max `event_time` per batch, pane and key, parsing JSON once."""
    grouped = parse_arrivals(records, keys).groupBy("batch_id", "pane", *keys)
    return materialize(
        grouped.agg(
            F.count("*").alias("events"), F.max("event_time").alias("event_time")
        )
    )


def build_batch_timeline(arrivals: DataFrame) -> DataFrame:
    """Return each batch's 1-based `batch_no` and the max event time seen before and after it."""
    timeline = with_running_aggregates(
        arrivals.groupBy("batch_id").agg(F.max("event_time").alias("newest")),
        {
            "batch_no": running_count(),
            "newest_before": running_max("newest", include_current=False),
            "newest_after": running_max("newest"),
        },
        order=["batch_id"],
        slice_by=floor_div("batch_id", DAY // TRIGGER_SECONDS),
    )
    return materialize(timeline.drop("newest"))


def with_prior_max_event_time(arrivals: DataFrame) -> DataFrame:
    """Add `newest_before`, used to derive each row's watermark. Scans `arrivals` twice."""
    timeline = build_batch_timeline(arrivals).select("batch_id", "newest_before")
    return arrivals.join(timeline, "batch_id", "left")


def watermark(delay_seconds: Column | int = WATERMARK_SECONDS) -> Column:
    """Return the watermark of the row's batch, or null for the first batch."""
    return F.timestamp_millis(F.unix_millis("newest_before") - delay_seconds * 1000)


def windows_lost(delay_seconds: Column | int = WATERMARK_SECONDS) -> Column:
    """Count the windows of a row's pane, earliest first, that had closed when it arrived."""
    pane_lag = HOT_WINDOWS.pane(watermark(delay_seconds)) - F.col("pane")
    return F.least(F.greatest(pane_lag, F.lit(0)), F.lit(HOT_WINDOWS.pane_count)).cast(
        "int"
    )


def count_accepted_arrivals(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the arrival counts that a stream adds to windows `first_open` through `pane`."""
    first_open_window = F.col("pane") - (HOT_WINDOWS.pane_count - 1) + windows_lost()
    arrivals = with_prior_max_event_time(count_arrivals(records, keys))
    return arrivals.withColumn("first_open", first_open_window).filter(
        first_open_window <= F.col("pane")
    )
