"""Dual-writing events to the topics and the event log, and auditing delivery completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.jobs import job
from shopheat.operators.counting import union_by_name
from shopheat.operators.ordered import with_previous_row
from shopheat.schemas import (
    BROWSE_TOPIC,
    EVENT_FIELDS,
    SEARCH_TOPIC,
    TABLE_SCHEMAS,
    TOPIC_FIELDS,
)
from shopheat.sinks.topics import publish
from shopheat.sources.event_log import decode_log, has_known_topic, read_lines
from shopheat.sources.events import decode_topics, union_topics
from shopheat.sources.tables import empty_table, read_tables
from shopheat.sources.topics import read_topic_files, list_topic_files
from shopheat.storage.scratch import scratch_path

# Offsets are grouped into blocks of 2^6 (one bit each), and blocks into slices of 2^22 offsets.
_BLOCK_BITS = 6
_SLICE_BITS = 22


def count_event_copies(
    browse_records: DataFrame, search_records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count each distinct event's topic records (`topic_copies`) and log lines (`log_copies`)."""
    log_events = decode_log(lines).filter(has_known_topic())
    for topic, topic_fields in TOPIC_FIELDS.items():
        excluded_fields = [field for field in EVENT_FIELDS if field not in topic_fields]
        log_events = log_events.withColumns(
            {
                field: F.when(F.col("topic") != topic, F.col(field))
                for field in excluded_fields
            }
        )
    topic_events = decode_topics(browse_records, search_records).filter("is_object")
    all_events = union_by_name(
        topic_events.select("topic", *EVENT_FIELDS, F.lit(False).alias("in_log")),
        log_events.select("topic", *EVENT_FIELDS, F.lit(True).alias("in_log")),
    )
    return all_events.groupBy("topic", *EVENT_FIELDS).agg(
        F.count_if(~F.col("in_log")).alias("topic_copies"),
        F.count_if("in_log").alias("log_copies"),
    )


def compute_partition_health(
    browse_records: DataFrame, search_records: DataFrame
) -> DataFrame:
    """Compute load and offset gap metrics for each topic partition.

    Records are reduced to one bitmask per 64 offsets before the shuffle. Gaps are then derived from
    runs of zeros within a mask and the distances between adjacent masks.
    """
    partition_keys = ["topic", "partition_no"]
    offset = F.col("record_offset")
    bit_index = offset.bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    blocks = (
        union_topics(browse_records, search_records)
        .groupBy(*partition_keys, F.shiftright(offset, _BLOCK_BITS).alias("block"))
        .agg(
            F.count("*").alias("records"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            F.bit_or(bit).alias("mask"),
            F.sum(F.length("payload")).alias("bytes"),
        )
    )
    blocks_with_previous = with_previous_row(
        blocks,
        groups=partition_keys,
        order=["last"],
        slice_by=F.shiftright("last", _SLICE_BITS),
    )
    zero_runs = F.regexp_extract_all(F.bin("mask"), F.lit("0+(?=1)"), 0)
    gap_before_block = coalesce_zero(F.col("first") - F.col("previous.last") - 1)
    gaps_within_block = F.transform(zero_runs, lambda run: F.length(run).cast("bigint"))
    gaps = F.array_append(gaps_within_block, gap_before_block)
    offset_span = F.max("last") - F.min("first") + 1
    partition_stats = (
        blocks_with_previous.withColumn("gaps", F.array_remove(gaps, 0))
        .groupBy(*partition_keys)
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gap_count"),
            (offset_span - F.sum(F.bit_count("mask"))).alias("missing_records"),
            coalesce_zero(F.max(F.array_max("gaps"))).alias("largest_gap"),
            coalesce_zero(F.sum("bytes")).alias("payload_bytes"),
        )
    )
    topic_total = F.sum("record_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn(
        "record_share", F.col("record_count") / topic_total
    )


@job
def publish_events_dual_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    write_log: bool = True,
) -> DataFrame:
    """Publish the archive as gzipped topic and log files, and count each event in both sinks."""
    output_dir = output_dir or scratch_path(spark, "published")
    topics_dir = f"{output_dir}/topics"
    log_dir = f"{output_dir}/event_log"
    events = union_topics(
        *read_tables(spark, data_dir, "browse_events", "search_events")
    )
    # Topics are appended to while the log is overwritten, so exclude files from earlier runs.
    existing_files = list_topic_files(spark, topics_dir)
    publish(events, topics_dir, log_dir if write_log else None, compress=True)
    return count_event_copies(
        read_topic_files(
            spark, list_topic_files(spark, topics_dir, BROWSE_TOPIC) - existing_files
        ),
        read_topic_files(
            spark, list_topic_files(spark, topics_dir, SEARCH_TOPIC) - existing_files
        ),
        (
            read_lines(spark, log_dir)
            if write_log
            else empty_table(spark, TABLE_SCHEMAS["event_log"])
        ),
    )


@job
def dual_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose counts differ between the topics and the event log."""
    tables = read_tables(spark, data_dir, "browse_topic", "search_topic", "event_log")
    return count_event_copies(*tables).filter(
        F.col("topic_copies") != F.col("log_copies")
    )


@job
def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing records per topic partition and load skew across partitions."""
    return compute_partition_health(
        *read_tables(spark, data_dir, "browse_topic", "search_topic")
    )
