"""Windowed streaming aggregations and time partitioning for their output tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.times import MINUTE, slot_index
from shopheat.operators.windows import HOT_WINDOWS, SlidingWindows
from shopheat.schemas import WATERMARK_SECONDS
from shopheat.sources.events import decode_topic_events

# Window tables are partitioned by the index of the 15-minute period containing the window start.
PERIOD_COLUMN = "quarter_hour"
PERIOD_SECONDS = 15 * MINUTE


@dataclass(frozen=True)
class Windowing:
    """Stream window settings. A window closes once event time is `delay_seconds` past its end."""

    windows: SlidingWindows = HOT_WINDOWS
    delay_seconds: int = WATERMARK_SECONDS

    def events(self, records: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Decode topic records into timestamped events and apply the watermark."""
        delay = f"{self.delay_seconds} seconds"
        return decode_topic_events(records, fields).withWatermark("event_time", delay)

    def aggregate(
        self, events: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by `window_start`, `window_end` and `keys`, with a map-side combine."""
        aggregated = events.groupBy(self.windows.of(), *keys).agg(*aggregates)
        bounds = (
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return aggregated.select(*bounds, "*").drop("window")

    def tumbling(self, seconds: int) -> "Windowing":
        """Return settings for tumbling windows of `seconds`, with the same watermark delay."""
        return Windowing(SlidingWindows(seconds, seconds), self.delay_seconds)


HOT_WINDOWING = Windowing()


def with_period(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    return df.withColumn(PERIOD_COLUMN, slot_index(time_col, PERIOD_SECONDS))


def after_watermark(condition: Column, value_col: str = "event_time") -> Column:
    """Return `value_col` where `condition` holds, otherwise null, to filter watermarked events.

    Spark pushes a predicate below the watermark unless it references the event time. Filtered-out
    events would then no longer advance the watermark, and state would accumulate in quiet periods.
    """
    return F.when(condition & F.col("event_time").isNotNull(), F.col(value_col))


def added_up() -> list[Column]:
    """Return the expressions that merge partial aggregates across micro-batches."""
    return [
        F.sum("view_count").alias("view_count"),
        F.max("last_event_time").alias("last_event_time"),
    ]
