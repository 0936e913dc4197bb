"""Readers for the library's typed event tables: the columnar log and the stream archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.times import ALL_DATES, DateRange, format_time
from shopheat.schemas import CONTENT_FIELDS, TOPIC_FIELDS, text_schema
from shopheat.sinks.change_table import ChangeTable
from shopheat.storage import files

_TYPED_EVENTS_SCHEMA = (
    f"{text_schema(CONTENT_FIELDS)}, event_time timestamp, producer_time timestamp,"
    " topic string, event_date date"
)

ARCHIVE_PARTITION_GLOB = "zone=events/topic=*/event_date=*"


def archive_table(spark: SparkSession, path: str) -> ChangeTable:
    """Return the stream archive table, which holds decoded events and quarantined raw payloads."""
    schema = (
        "partition_no bigint, record_offset bigint, broker_time timestamp, status string,"
        f" payload binary, zone string, {_TYPED_EVENTS_SCHEMA}"
    )
    partition_cols = ["zone", "topic", "event_date"]
    return ChangeTable(
        spark, path, schema, partition_by=partition_cols, compact_every=None
    )


def read_stored_events(
    spark: SparkSession, path: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read events and their `topic` from either table, pruning partitions outside `dates`."""
    archive = archive_table(spark, path)
    if files.exists(spark, f"{path}/zone=quarantine") or archive.folders(
        [ARCHIVE_PARTITION_GLOB]
    ):
        events = archive.read([ARCHIVE_PARTITION_GLOB])
    else:
        events = spark.read.schema(_TYPED_EVENTS_SCHEMA).parquet(path)
    typed_df = events.select(
        "topic", "event_date", *CONTENT_FIELDS, "event_time", "producer_time"
    )
    return typed_df.filter(dates.holds("event_date"))


def select_topic_events(events: DataFrame, topic: str) -> DataFrame:
    """Select one topic's stored events for use as a job's `browse_events` or `search_events`."""
    formatted_df = events.filter(F.col("topic") == topic).withColumns(
        {
            "event_timestamp": format_time("event_time"),
            "producer_timestamp": format_time("producer_time"),
        }
    )
    return formatted_df.select(
        *TOPIC_FIELDS[topic], "event_date", "event_time", "producer_time"
    )
