"""Roll-ups of the metrics logs and timing reports of past runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import floor_div
from shopheat.jobs import job
from shopheat.operators.counting import union_by_name
from shopheat.operators.ordered import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from shopheat.schemas import BATCH_STAGES
from shopheat.sources.run_logs import decode_metrics, decode_reports
from shopheat.sources.tables import read_table, read_tables
from shopheat.storage.scratch import materialize

_MEASURES = ("avg_latency_ms", "p95_latency_ms", "p99_latency_ms", "throughput")
_BATCHES_PER_SLICE = 65_536


def summarize_metrics(metrics_log: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each measure per run, over all parseable log lines."""
    means = (F.avg(measure).alias(f"mean_{measure}") for measure in _MEASURES)
    runs = decode_metrics(metrics_log).groupBy("run_id")
    return runs.agg(F.count("*").alias("line_count"), *means)


def compute_metrics_trend(metrics_log: DataFrame) -> DataFrame:
    """Deduplicate to the latest log line per run and batch, and renumber across restarts."""
    batches = (
        decode_metrics(metrics_log)
        .filter(F.col("batch_id").isNotNull())
        .groupBy("run_id", "batch_id")
        .agg(
            F.count("*").alias("times_written"),
            *(
                F.max_by(name, "line_id").alias(name)
                for name in ("record_count", *_MEASURES)
            ),
        )
    )
    series = with_running_aggregates(
        materialize(batches),
        {"sequence_no": running_count(), "records_so_far": running_sum("record_count")},
        groups=["run_id"],
        order=["batch_id"],
        slice_by=floor_div("batch_id", _BATCHES_PER_SLICE),
    )
    return series.select(
        "run_id",
        "batch_id",
        "sequence_no",
        "times_written",
        "record_count",
        "records_so_far",
        *_MEASURES,
    )


def compute_stage_shares(batch_reports: DataFrame) -> DataFrame:
    """Compute each stage's share of its run's duration and flag the bottleneck.

    The bottleneck is the slowest stage. Ties go to the earliest stage.
    """
    durations = F.array(*(f"{stage}_time_sec" for stage in BATCH_STAGES))
    stages = decode_reports(batch_reports).select(
        "run_id",
        "total_time_sec",
        (F.array_position(durations, F.array_max(durations)) - 1).alias("slowest_no"),
        F.posexplode(durations).alias("stage_no", "stage_seconds"),
    )
    return stages.select(
        "run_id",
        F.lit(list(BATCH_STAGES))[F.col("stage_no")].alias("stage"),
        "stage_seconds",
        F.try_divide(100 * F.col("stage_seconds"), "total_time_sec").alias("share_pct"),
        F.col("stage_no").eqNullSafe(F.col("slowest_no")).alias("is_bottleneck"),
    )


def compare_modes(metrics_log: DataFrame, batch_reports: DataFrame) -> DataFrame:
    """Compare stream and batch latency and throughput, including runs missing either mode."""

    def build_metric_struct(
        name: str, stream_value: Column, batch_field: str
    ) -> Column:
        return F.struct(
            F.lit(name).alias("metric"),
            stream_value.alias("stream_value"),
            F.max(batch_field).cast("double").alias("batch_value"),
        )

    combined = union_by_name(
        decode_metrics(metrics_log).select("run_id", "avg_latency_ms", "throughput"),
        decode_reports(batch_reports).select(
            "run_id", "total_time_sec", "throughput_per_sec"
        ),
        metrics_log.select("run_id"),
        batch_reports.select("run_id"),
    )
    metrics = F.array(
        build_metric_struct(
            "latency_sec", F.avg("avg_latency_ms") / 1000, "total_time_sec"
        ),
        build_metric_struct(
            "throughput_per_sec", F.avg("throughput"), "throughput_per_sec"
        ),
    )
    runs = combined.groupBy("run_id").agg(metrics.alias("metrics"))
    return runs.select("run_id", F.inline("metrics"))


@job
def stream_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean latency, P95, P99 and throughput of every recorded stream run."""
    return summarize_metrics(read_table(spark, data_dir, "metrics_log"))


@job
def stream_metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency and throughput series per run, deduplicated across restarts and replays."""
    return compute_metrics_trend(read_table(spark, data_dir, "metrics_log"))


@job
def batch_stage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each recorded batch run's duration by stage and flag its bottleneck."""
    return compute_stage_shares(read_table(spark, data_dir, "batch_reports"))


@job
def stream_batch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stream and batch latency and throughput for every recorded run."""
    return compare_modes(*read_tables(spark, data_dir, "metrics_log", "batch_reports"))
