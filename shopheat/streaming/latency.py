"""End-to-end latency and throughput metrics for a topic, logged as one JSON line per batch."""

import itertools
import json
import math
import time
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopheat.functions.columns import floor_div
from shopheat.functions.json_text import decode_json
from shopheat.functions.times import millis_between, slot_index, slot_start
from shopheat.jobs import job
from shopheat.operators.counting import count_by
from shopheat.operators.percentiles import approx_percentiles
from shopheat.schemas import METRICS_FIELDS, TRIGGER_SECONDS
from shopheat.sinks.batch_log import BatchLog
from shopheat.sinks.change_table import ChangeTable
from shopheat.sinks.tables import replace_partitions
from shopheat.sources.events import with_producer_time
from shopheat.sources.tables import read_partitions
from shopheat.sources.topics import stream_table
from shopheat.storage import files
from shopheat.streaming.deployment import Deployment, RunningJob

_LIVE_LOG = "perf_metrics"
_INTERVALS_PER_PAGE = 90
_LATENCIES = ("avg_latency_ms", "p95_latency_ms", "p99_latency_ms")
_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in METRICS_FIELDS.items()
)


def with_latency(records: DataFrame, processing_time: Column) -> DataFrame:
    """Add `latency_ms` from producer time to `processing_time`; null if unparseable or <= 0."""
    events = with_producer_time(decode_json(records, "payload", ["producer_timestamp"]))
    latency = millis_between("producer_time", processing_time)
    return events.withColumn("latency_ms", F.when(latency > 0, latency.cast("double")))


def _throughput(seconds: float) -> Column:
    return F.bround(F.col("record_count") / seconds).cast("bigint")


def _load_state(spark: SparkSession, path: str, default: object):
    return (
        json.loads(files.read_text(spark, path))
        if files.exists(spark, path)
        else default
    )


def _compute_interval_metrics(
    histograms: DataFrame, interval_seconds: int
) -> DataFrame:
    """Compute exact per-interval metrics for whole pages, with `batch_num` relative to the page."""
    latency = F.col("latency_ms")
    valid_count = F.when(latency.isNotNull(), F.col("records"))
    window = Window.partitionBy("page", "batch_id")
    cumulative_pct = (
        100
        * F.sum(valid_count).over(window.orderBy(latency))
        / F.sum(valid_count).over(window)
    )
    return (
        histograms.repartition("page")
        .withColumn("percent", cumulative_pct)
        .groupBy("page", "batch_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.round(F.sum(latency * valid_count) / F.sum(valid_count), 2).alias(
                "avg_latency_ms"
            ),
            F.min(F.when(F.col("percent") >= 95, latency)).alias("p95_latency_ms"),
            F.min(F.when(F.col("percent") >= 99, latency)).alias("p99_latency_ms"),
        )
        .select(
            "*",
            F.row_number()
            .over(Window.partitionBy("page").orderBy("batch_id"))
            .alias("batch_num"),
            _throughput(interval_seconds).alias("throughput"),
            ((F.col("batch_id") + 1) * float(interval_seconds)).alias("timestamp"),
        )
    )


def _compute_page_offsets(sizes: dict[int, int]) -> dict[int, int]:
    pages = sorted(sizes)
    return dict(
        zip(pages, itertools.accumulate(map(sizes.get, pages), initial=0), strict=False)
    )


def start_recorded_latency(
    records: DataFrame, deployment: Deployment, interval_seconds: int = TRIGGER_SECONDS
) -> RunningJob:
    """Maintain the `latency_metrics` log using broker timestamps, so replays are deterministic.

    A logged batch covers `interval_seconds` of arrival time, and the end of the interval is used as
    its processing time. Its records may arrive in any micro-batch and in any order, so they are
    accumulated in a persisted latency histogram. The log is partitioned into pages of 90 intervals,
    and only pages whose histograms or batch numbers change are rewritten. Each page's interval
    count is kept as state to compute `batch_num`.
    """
    spark = records.sparkSession
    name = "latency_metrics"
    log_path = deployment.output(name)
    sizes_path = f"{deployment.checkpoint(name)}/page_sizes.json"
    interval = slot_index("broker_time", interval_seconds)
    latencies = with_latency(
        records, slot_start(interval + 1, interval_seconds)
    ).select(
        floor_div(interval, _INTERVALS_PER_PAGE).alias("page"),
        interval.alias("batch_id"),
        "latency_ms",
    )
    histograms = ChangeTable(
        spark,
        f"{deployment.checkpoint(name)}/histograms",
        "page bigint, batch_id bigint, latency_ms double, records bigint",
        keys=["batch_id", "latency_ms"],
        partition_by=["page"],
        combine=[F.sum("records").alias("records")],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updated_partitions = histograms.write(
            count_by(batch, batch.columns, "records"), batch_id
        )
        if not updated_partitions:
            return
        old_sizes = dict(_load_state(spark, sizes_path, []))
        interval_counts = (
            histograms.read(updated_partitions)
            .groupBy("page")
            .agg(F.size(F.collect_set("batch_id")))
        )
        updated_sizes = dict(interval_counts.collect())
        old_offsets = _compute_page_offsets(old_sizes)
        new_offsets = _compute_page_offsets(old_sizes | updated_sizes)
        stale_pages = {
            page: offset
            for page, offset in new_offsets.items()
            if page in updated_sizes or offset != old_offsets[page]
        }

        offsets = spark.createDataFrame(
            pa.table({"page": [*stale_pages], "before": [*stale_pages.values()]})
        )
        metrics = _compute_interval_metrics(
            histograms.read(f"page={page}" for page in stale_pages), interval_seconds
        )
        numbered_metrics = metrics.join(offsets, "page").withColumn(
            "batch_num", F.expr("batch_num + before")
        )
        # Intervals without a valid latency consume a batch number but are omitted from the log.
        valid_metrics = numbered_metrics.dropna(subset="avg_latency_ms").select(
            *METRICS_FIELDS, "page"
        )
        replace_partitions(valid_metrics, log_path, ["page"], "json")
        files.write_text(
            spark, sizes_path, json.dumps([*(old_sizes | updated_sizes).items()])
        )

    def read_metrics() -> DataFrame:
        schema = StructType.fromDDL(f"{_LINE_SCHEMA}, page bigint")
        process_time = F.timestamp_seconds("timestamp").alias("process_time")
        return read_partitions(spark, log_path, "json", schema, "page").select(
            "batch_id",
            "batch_num",
            process_time,
            "record_count",
            *_LATENCIES,
            "throughput",
        )

    return deployment.on_final_rows(name, latencies, write_batch, read_metrics)


def get_first_start_time(spark: SparkSession, deployment: Deployment) -> int:
    """Return the time, in epoch seconds, when the live probe first started from this checkpoint.

    Only records older than this are backlog to be excluded. Records sent while the probe is down
    are measured when it resumes.
    """
    path = f"{deployment.checkpoint(_LIVE_LOG)}/attached_at"
    return int(files.read_or_create(spark, path, str(math.floor(time.time()))))


@dataclass
class _WallClockProbe:
    """Computes latency and throughput for each micro-batch in a single pass.

    Throughput is based on the time elapsed since the previous batch.
    """

    log: BatchLog
    deployment: Deployment
    attached_at: float
    batch_num: int = 0

    def _seconds_covered(self, batch_id: int) -> float:
        """Return the wall-clock seconds between the previous batch (or first start) and this one.

        The timestamps are persisted with the checkpoint, so the result includes probe downtime.
        """
        spark = self.log.spark
        path = f"{self.deployment.checkpoint(_LIVE_LOG)}/last_batch.json"
        last_batch_id, start, end = _load_state(
            spark, path, [None, None, self.attached_at]
        )
        if batch_id != last_batch_id:
            start, end = end, time.time()
            files.write_text(spark, path, json.dumps([batch_id, start, end]))
        return end - start

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        self.batch_num += 1
        percentiles = approx_percentiles("latency_ms", [95, 99])
        metrics = with_latency(records, F.current_timestamp()).agg(
            F.count("*").alias("record_count"),
            F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
            percentiles[0].alias("p95_latency_ms"),
            percentiles[1].alias("p99_latency_ms"),
        )
        log_entry = metrics.dropna(subset="avg_latency_ms").withColumns(
            {
                "batch_id": F.lit(batch_id),
                "batch_num": F.lit(self.batch_num),
                "throughput": _throughput(self._seconds_covered(batch_id)),
                "timestamp": F.current_timestamp().cast("double"),
            }
        )
        self.log.append(log_entry.select(*METRICS_FIELDS), batch_id)
        if self.deployment.show:
            self.log.read_batches([batch_id]).select(*METRICS_FIELDS).show()


def start_live_latency(records: DataFrame, deployment: Deployment) -> RunningJob:
    """Append each micro-batch's wall-clock latency and throughput to `perf_metrics`.

    `records` should start at `get_first_start_time`; otherwise latency reflects the backlog's age.
    """
    spark = records.sparkSession
    log = BatchLog(
        spark, deployment.output(_LIVE_LOG), StructType.fromDDL(_LINE_SCHEMA), "json"
    )
    probe = _WallClockProbe(log, deployment, get_first_start_time(spark, deployment))
    return deployment.on_final_rows(_LIVE_LOG, records, probe, log.read)


@job
def stream_latency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the browse topic's latency and throughput per 10-second interval of broker time."""
    records = stream_table(spark, data_dir, "browse_topic")
    return start_recorded_latency(records, Deployment.one_off(spark)).finish()
