"""Send delay (event time to producer time) and latency (producer time to processing time)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.functions.json_text import decode_json
from shopheat.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    slot_index,
    slot_start,
)
from shopheat.jobs import job
from shopheat.operators.percentiles import approx_percentiles, exact_percentiles
from shopheat.schemas import TRIGGER_SECONDS
from shopheat.sources.events import union_topics, with_both_times, with_producer_time
from shopheat.sources.tables import read_tables
from shopheat.storage.scratch import materialize

_PERCENTILES = (50, 95, 99)

# Inclusive upper bound of each send delay class, in milliseconds.
_DELAY_CLASSES = {
    "negative": -1,
    "on_time": 0,
    "within_30s": 30_000,
    "within_60s": 60_000,
    "within_1h": 3_600_000,
}


def _compute_send_delays(browse: DataFrame, search: DataFrame) -> DataFrame:
    events = with_both_times(union_topics(browse, search))
    return events.withColumn("delay_ms", millis_between("event_time", "producer_time"))


def count_by_delay_class(browse: DataFrame, search: DataFrame) -> DataFrame:
    """Count events per topic and send delay class."""
    delay = F.col("delay_ms")
    delay_class = F.when(delay.isNull(), "unreadable")
    for name, upper_bound_ms in _DELAY_CLASSES.items():
        delay_class = delay_class.when(delay <= upper_bound_ms, name)
    topic_total = F.sum(F.count("*")).over(Window.partitionBy("topic"))
    return (
        _compute_send_delays(browse, search)
        .groupBy("topic", delay_class.otherwise("over_1h").alias("delay_class"))
        .agg(
            F.count("*").alias("event_count"),
            (F.count("*") / topic_total).alias("event_share"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def compute_hourly_delay_percentiles(browse: DataFrame, search: DataFrame) -> DataFrame:
    """Compute approximate percentiles of positive send delays per topic and producer-time hour."""
    percentiles = approx_percentiles("delay_ms", _PERCENTILES)
    return (
        _compute_send_delays(browse, search)
        .filter(F.col("delay_ms") > 0)
        .groupBy("topic", floor_time("producer_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("late_count"),
            *(
                percentiles[i].alias(f"p{percent}_delay_ms")
                for i, percent in enumerate(_PERCENTILES)
            ),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def compute_latency_by_minute(
    browse_records: DataFrame,
    search_records: DataFrame,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Compute exact latency percentiles and mean transport and wait times per topic and minute.

    A record is processed at the first trigger after its arrival. Non-positive latencies come from
    producer clock skew; they are counted but excluded from the statistics.
    """
    group_keys = ["topic", "minute_start"]
    decoded = decode_json(
        union_topics(browse_records, search_records), "payload", ["producer_timestamp"]
    )
    processing_time = slot_start(
        slot_index("broker_time", trigger_seconds) + 1, trigger_seconds
    )
    wait_ms = (F.unix_micros(processing_time) - F.unix_micros("broker_time")) / 1000
    histogram = materialize(
        with_producer_time(decoded)
        .filter(F.col("producer_time").isNotNull())
        .groupBy(
            "topic",
            floor_time("broker_time", MINUTE).alias("minute_start"),
            F.greatest(
                millis_between("producer_time", processing_time), F.lit(0)
            ).alias("latency_ms"),
        )
        .agg(F.count("*").alias("records"), F.sum(wait_ms).alias("wait_ms"))
    )
    record_count = F.col("records")
    total_wait_ms = F.col("wait_ms")
    is_measured = F.col("latency_ms") > 0
    measured_count = F.sum(F.when(is_measured, record_count))
    total_transport_ms = (
        F.col("latency_ms").cast("double") * record_count - total_wait_ms
    )
    means = histogram.groupBy(*group_keys).agg(
        coalesce_zero(measured_count).alias("measured_count"),
        (F.sum(record_count) - coalesce_zero(measured_count)).alias(
            "nonpositive_count"
        ),
        (F.sum(F.when(is_measured, total_transport_ms)) / measured_count).alias(
            "avg_transport_ms"
        ),
        (F.sum(F.when(is_measured, total_wait_ms)) / measured_count).alias(
            "avg_wait_ms"
        ),
    )
    percentiles = exact_percentiles(
        histogram.filter(is_measured), group_keys, "latency_ms", "records", _PERCENTILES
    )
    return means.join(percentiles, group_keys, "left").select(
        *means.columns,
        *(F.col(f"p{percent}_latency_ms").cast("double") for percent in _PERCENTILES),
    )


@job
def send_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events by send delay, with thresholds around the 30-second watermark."""
    return count_by_delay_class(
        *read_tables(spark, data_dir, "browse_events", "search_events")
    )


@job
def approx_send_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly send delay percentiles of late events to validate the watermark delay."""
    return compute_hourly_delay_percentiles(
        *read_tables(spark, data_dir, "browse_events", "search_events")
    )


@job
def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact latency percentiles, transport time and trigger wait per topic and minute."""
    return compute_latency_by_minute(
        *read_tables(spark, data_dir, "browse_topic", "search_topic")
    )
