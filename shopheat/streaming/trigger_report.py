"""Monitor the windowed product count: duration, updated rows and state size per trigger."""

import itertools
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from shopheat.functions.times import slot_index, slot_start
from shopheat.jobs import job
from shopheat.schemas import TRIGGER_SECONDS
from shopheat.sinks.batch_log import BatchLog
from shopheat.sinks.change_table import ChangeTable
from shopheat.sources.replay import ReplayTopic
from shopheat.sources.tables import read_table
from shopheat.streaming.deployment import Deployment, RunningJob
from shopheat.streaming.window_tables import PRODUCT_WINDOWS, start_product_windows
from shopheat.streaming.windows import HOT_WINDOWING, Windowing

_LINE_SCHEMA = (
    "batch_id bigint, record_count bigint, watermark timestamp, changed_groups bigint,"
    " stored_groups bigint, open_groups bigint, duration_ms double"
)
_NO_WATERMARK = "1970-01-01T00:00:00.000Z"


class _PeriodCount(NamedTuple):
    version: int
    stored: int
    open: int


class _TriggerMonitor:
    """Logs metrics for each completed, non-empty micro-batch.

    Group counts are cached per table partition (period), and recomputed only for periods that
    have changed or still have open windows.
    """

    def __init__(self, table: ChangeTable, log: BatchLog, windowing: Windowing):
        self._table = table
        self._log = log
        self._windowing = windowing
        self._last_seen = -1
        self._periods: dict[str, _PeriodCount] = {}

    def __call__(self, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        if (
            last_progress
            and last_progress.batchId - (not last_progress.numInputRows)
            > self._last_seen
        ):
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > self._last_seen:
                    self._log.append(self._line(progress), progress.batchId)
                    self._last_seen = progress.batchId
            self._last_seen = max(self._last_seen, last_progress.batchId - 1)

    def _watermark_after(self, progress: StreamingQueryProgress) -> Column:
        watermark, max_event_time = (
            progress.eventTime.get(name) for name in ("watermark", "max")
        )
        delay = timedelta(seconds=self._windowing.delay_seconds)
        candidates = (
            [datetime.fromisoformat(watermark)]
            if watermark not in (None, _NO_WATERMARK)
            else []
        )
        candidates += (
            [datetime.fromisoformat(max_event_time) - delay] if max_event_time else []
        )
        return F.lit(max(candidates, default=None)).cast("timestamp")

    def _recount(self, version: int, watermark: Column) -> None:
        folders = self._table.folders(before=version + 1)
        finalized_periods = {
            period
            for period, cached_count in self._periods.items()
            if not cached_count.open and cached_count.version == folders[period].version
        }
        rows = self._table.read(folders.keys() - finalized_periods, before=version + 1)
        is_open = watermark.isNull() | (F.col("window_end") > watermark)
        counts = rows.groupBy(self._table.partition()).agg(
            F.count("*"), F.count_if(is_open)
        )
        for period, stored_count, open_count in counts.collect():
            self._periods[period] = _PeriodCount(
                folders[period].version, stored_count, open_count
            )

    def _line(self, progress: StreamingQueryProgress) -> DataFrame:
        arrivals = progress.observedMetrics["arrivals"]
        watermark = self._watermark_after(progress)
        self._recount(progress.batchId, watermark)
        values = (
            arrivals["batch_id"],
            arrivals["records"],
            watermark,
            progress.stateOperators[0].numRowsUpdated,
            sum(period.stored for period in self._periods.values()),
            sum(period.open for period in self._periods.values()),
            progress.durationMs["triggerExecution"],
        )
        fields = zip(values, self._log.schema, strict=True)
        columns = (
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in fields
        )
        return self._log.spark.range(0, 1, numPartitions=1).select(*columns)


def start_measured_product_windows(
    records: DataFrame, deployment: Deployment, windowing: Windowing = HOT_WINDOWING
) -> RunningJob:
    """Maintain `product_windows` and log each micro-batch's metrics to `trigger_report`.

    Each log entry is identified by the trigger interval of the batch's latest record. It counts the
    groups updated by the batch, all stored groups, and the groups in open windows, which make up
    the streaming state.
    """
    spark = records.sparkSession
    latest_interval = F.max(slot_index("broker_time", TRIGGER_SECONDS)).alias(
        "batch_id"
    )
    observed = records.observe(
        "arrivals", latest_interval, F.count(F.lit(1)).alias("records")
    )
    log = BatchLog(
        spark,
        deployment.output("trigger_report"),
        StructType.fromDDL(_LINE_SCHEMA),
        "json",
    )
    monitor = _TriggerMonitor(
        PRODUCT_WINDOWS.open(spark, deployment.output_dir), log, windowing
    )
    running_job = start_product_windows(observed, deployment, windowing)
    return replace(running_job, read=log.read, watch=monitor)


def split_last_triggers(records: DataFrame, count: int) -> list[DataFrame]:
    """Split records into one batch for each of the last `count` non-empty trigger intervals.

    Any earlier records are returned first, as a single batch.
    """
    intervals = records.select(
        slot_index("broker_time", TRIGGER_SECONDS).alias("interval")
    ).distinct()
    last_intervals = sorted(
        row.interval for row in intervals.orderBy(F.desc("interval")).take(count + 1)
    )
    end_times = (
        slot_start(F.lit(interval + 1).cast("bigint"), TRIGGER_SECONDS)
        for interval in last_intervals
    )
    cutoff_filters = [F.col("broker_time") < end_time for end_time in end_times]
    filter_pairs = itertools.pairwise([F.lit(False), *cutoff_filters])
    return [
        records.filter(current & ~previous) for previous, current in filter_pairs
    ] or [records]


@job
def stream_trigger_report(
    spark: SparkSession, data_dir: str, triggers: int = 12
) -> DataFrame:
    """Backfill the window table from the browse topic and measure the last `triggers` triggers."""
    topic = ReplayTopic(spark)
    deployment = replace(Deployment.one_off(spark), trigger_seconds=0.05)
    running_job = start_measured_product_windows(topic.records(), deployment)
    try:
        for batch in split_last_triggers(
            read_table(spark, data_dir, "browse_topic"), triggers
        ):
            topic.deliver(batch, running_job.query)
            running_job.watch(running_job.query)
    finally:
        running_job.query.stop()
    return running_job.finish()
