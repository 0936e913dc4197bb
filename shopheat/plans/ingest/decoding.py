"""Parsing raw topic records and log lines into typed rows, and quarantining invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import utc_date
from shopheat.jobs import job
from shopheat.schemas import BROWSE_TOPIC, CONTENT_FIELDS
from shopheat.sinks.tables import replace_table
from shopheat.sources.event_log import decode_log, has_known_topic
from shopheat.sources.events import decode_topics, with_both_times, with_event_time
from shopheat.sources.tables import read_table, read_tables
from shopheat.storage.scratch import scratch_path

TYPED_FIELDS = (*CONTENT_FIELDS, "event_time", "producer_time")


def parse_topic_records(
    browse_records: DataFrame, search_records: DataFrame
) -> DataFrame:
    """Parse records from both topics. Unparseable fields become null; no record is dropped."""
    events = with_both_times(decode_topics(browse_records, search_records))
    return events.select("topic", "partition_no", "record_offset", *TYPED_FIELDS)


def parse_event_log(lines: DataFrame) -> DataFrame:
    """Parse both topics' log lines into events with typed timestamps, usable as archive rows."""
    events = with_both_times(decode_log(lines).filter(has_known_topic()))
    event_date = utc_date("event_time").alias("event_date")
    return events.select("line_id", "topic", event_date, *TYPED_FIELDS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Tag each non-blank line with its first rejection `reason`, or null if it is valid."""
    events = with_event_time(
        decode_log(lines, ["product_id", "keyword", "event_timestamp"])
    )
    key = F.when(F.col("topic") == BROWSE_TOPIC, F.col("product_id")).otherwise(
        F.col("keyword")
    )
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(~has_known_topic(), "unknown_topic")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(~is_non_empty(key), "missing_key")
    )
    return events.select("line_id", reason.alias("reason"), "line_text")


def quarantine_invalid_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite `zone=accepted` and `zone=quarantine` in one pass; return the quarantined rows."""
    zone = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    stored_lines = replace_table(
        validate_lines(lines).withColumn("zone", zone), path, "zone"
    )
    return stored_lines.filter(F.col("zone") == "quarantine").drop("zone")


@job
def topic_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw records of both topics into typed event rows."""
    return parse_topic_records(
        *read_tables(spark, data_dir, "browse_topic", "search_topic")
    )


@job
def event_log_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine, with a reason, log lines that downstream jobs would drop or group under null."""
    path = f"{output_dir or scratch_path(spark, 'validation')}/checked_lines"
    return quarantine_invalid_lines(read_table(spark, data_dir, "event_log"), path)


@job
def event_log_to_columnar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the Parquet copy of the event log, partitioned by topic and date."""
    path = f"{output_dir or scratch_path(spark, 'columnar')}/events"
    events = parse_event_log(read_table(spark, data_dir, "event_log"))
    return replace_table(events, path, "topic", "event_date")
