"""Detect sudden changes in product or category traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.times import MINUTE
from shopheat.jobs import job
from shopheat.operators.counting import global_aggregate
from shopheat.operators.windows import (
    HOT_WINDOWS,
    SlidingWindows,
    Span,
    explode_windows,
    count_by_pane,
    sum_spans,
)
from shopheat.sources.events import product_events, filter_valid_event_time
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize


def detect_product_surges(
    browse_events: DataFrame,
    min_views: int = 10,
    min_ratio: float = 3,
    windows: SlidingWindows = HOT_WINDOWS,
) -> DataFrame:
    """Find product windows with at least `min_ratio` times the views of a window length earlier."""
    pane_counts = count_by_pane(
        product_events(browse_events), ["product_id"], "views", windows
    )
    spans = {
        "view_count": windows.span("views"),
        "previous_count": windows.span("views", shift=windows.pane_count),
    }
    views = F.col("view_count")
    prev_views = F.col("previous_count")
    runs = sum_spans(pane_counts, ["product_id"], spans)
    return explode_windows(
        runs.filter((views >= min_views) & (views >= min_ratio * prev_views))
    ).select(
        windows.start().alias("window_start"),
        "product_id",
        views,
        prev_views,
        F.try_divide(views, prev_views).alias("surge_ratio"),
    )


def detect_category_anomalies(
    browse_events: DataFrame,
    slot_seconds: int = 5 * MINUTE,
    baseline_slots: int = 12,
    z_threshold: int = 4,
) -> DataFrame:
    """Find completed slots, including empty ones, where a category deviates from its trailing mean.

    Counts are assumed to be Poisson distributed, so the variance equals the mean. Categories that
    average less than one event per slot are skipped.
    """
    slots = SlidingWindows(slot_seconds, slot_seconds)
    events = filter_valid_event_time(
        browse_events.filter(F.col("category").isNotNull())
    )
    counts = materialize(count_by_pane(events, ["category"], "events", slots))
    pane = F.col("pane")
    count = F.col("event_count")
    baseline = F.col("baseline")
    spans = {
        "event_count": slots.span("events"),
        "baseline": Span(pane + 1, pane + baseline_slots, F.col("events")),
    }
    # Test (count - mean)^2 > z_threshold^2 * mean, rearranged without division to keep it exact.
    residual = (count * baseline_slots - baseline).cast("decimal(18,0)")
    is_anomaly = residual * residual > baseline * (z_threshold**2 * baseline_slots)
    runs = sum_spans(counts, ["category"], spans).filter(
        (baseline >= baseline_slots) & is_anomaly
    )
    completed = explode_windows(runs).filter(
        F.col("window_no") < global_aggregate(counts, F.max(pane))
    )
    return completed.select(
        "category",
        slots.start().alias("slot_start"),
        count,
        (baseline / baseline_slots).alias("expected_count"),
        F.when(residual > 0, "spike").otherwise("drop").alias("direction"),
    )


@job
def product_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose five-minute traffic at least tripled from the previous five minutes."""
    return detect_product_surges(read_table(spark, data_dir, "browse_events"))


@job
def category_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes and drops in each category's five-minute traffic, including drops to zero."""
    return detect_category_anomalies(read_table(spark, data_dir, "browse_events"))
