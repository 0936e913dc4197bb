"""Streaming alerts for surges in keyword search volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.jobs import job
from shopheat.operators.windows import SlidingWindows
from shopheat.sinks.batch_log import BatchLog
from shopheat.sources.topics import stream_table
from shopheat.streaming.deployment import Deployment, RunningJob
from shopheat.streaming.windows import HOT_WINDOWING, Windowing


def start_keyword_surges(
    records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    min_searches: int = 5,
    min_ratio: float = 3,
) -> RunningJob:
    """Append an alert to `keyword_surges` for each keyword that surges in a closed window.

    A surge requires at least `min_searches` searches and at least `min_ratio` times the preceding
    window's count. The two windows form the halves of a double-length window, so a single
    aggregation emits both counts as soon as the later half closes.
    """
    name = "keyword_surges"
    windows = windowing.windows
    doubled_windows = SlidingWindows(2 * windows.length_seconds, windows.slide_seconds)
    midpoint = F.timestamp_seconds(
        F.unix_seconds("window.start") + windows.length_seconds
    )
    # Keep searches without a keyword, because they must still advance the watermark.
    has_keyword = is_non_empty("keyword")
    is_current = F.col("event_time") >= midpoint
    counts = (
        windowing.events(records, ["keyword"])
        .select("keyword", "event_time", doubled_windows.of())
        .groupBy("window", "keyword")
        .agg(
            F.count_if(has_keyword & is_current).alias("search_count"),
            F.count_if(has_keyword & ~is_current).alias("previous_count"),
        )
    )
    search_count = F.col("search_count")
    previous_count = F.col("previous_count")
    alerts = counts.filter(
        (search_count >= min_searches) & (search_count >= min_ratio * previous_count)
    ).select(midpoint.alias("window_start"), "keyword", search_count, previous_count)
    log = BatchLog(records.sparkSession, deployment.output(name), alerts.schema, "json")
    return deployment.on_final_rows(name, alerts, log.append, log.read)


@job
def stream_keyword_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for keywords whose search count at least tripled in a closed window."""
    records = stream_table(spark, data_dir, "search_topic")
    return start_keyword_surges(records, Deployment.one_off(spark)).finish()
