"""Audit late records dropped by the watermark and compare data loss across watermark delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.jobs import job
from shopheat.operators.windows import HOT_WINDOWS
from shopheat.plans.lateness.timeline import (
    count_arrivals,
    parse_arrivals,
    watermark,
    windows_lost,
    with_prior_max_event_time,
)
from shopheat.schemas import WATERMARK_SECONDS
from shopheat.sources.tables import read_table


def find_late_records(
    records: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return the late records dropped from at least one of their windows."""
    record_columns = ["partition_no", "record_offset", "batch_id", "event_time"]
    events = with_prior_max_event_time(
        parse_arrivals(records).select(*record_columns, "pane")
    )
    lateness_df = events.select(
        *record_columns,
        watermark(delay_seconds).alias("watermark"),
        windows_lost(delay_seconds).alias("windows_lost"),
    )
    return lateness_df.filter(F.col("windows_lost") > 0)


def count_losses_by_delay(
    records: DataFrame, delays: Sequence[int] = (0, 10, 30, 60, 120, 300)
) -> DataFrame:
    """Count dropped events and event-window pairs for each watermark delay, given in seconds."""
    event_count = F.col("events")
    windows_per_event = HOT_WINDOWS.pane_count

    def build_loss_metrics(delay: int) -> Column:
        lost_windows = windows_lost(delay)
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            coalesce_zero(F.sum(event_count)).alias("event_count"),
            coalesce_zero(
                F.sum(
                    F.when(lost_windows.between(1, windows_per_event - 1), event_count)
                )
            ).alias("partly_lost"),
            coalesce_zero(
                F.sum(F.when(lost_windows == windows_per_event, event_count))
            ).alias("wholly_lost"),
            coalesce_zero(F.sum(lost_windows * event_count)).alias("lost_pairs"),
        )

    totals = with_prior_max_event_time(count_arrivals(records)).agg(
        F.array(*map(build_loss_metrics, delays)).alias("by_delay")
    )
    loss_rate = F.try_divide("lost_pairs", F.col("event_count") * windows_per_event)
    return totals.select(F.inline("by_delay")).withColumn("lost_share", loss_rate)


@job
def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return browse records that the 30-second watermark drops from at least one window."""
    return find_late_records(read_table(spark, data_dir, "browse_topic"))


@job
def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss on the browse topic for each candidate watermark delay."""
    return count_losses_by_delay(read_table(spark, data_dir, "browse_topic"))
