"""Archive both topics before broker retention expires, and compact completed daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.times import utc_date
from shopheat.jobs import job
from shopheat.sinks.change_table import TARGET_FILE_BYTES
from shopheat.sources.events import decode_topics, with_both_times
from shopheat.sources.stored_events import ARCHIVE_PARTITION_GLOB, archive_table
from shopheat.sources.topics import stream_table
from shopheat.streaming.deployment import Deployment, RunningJob

_FILE_REPORT_SCHEMA = (
    "partition string, is_finished boolean, files_before bigint, files_after bigint,"
    " bytes_after bigint, target_bytes bigint"
)


def build_archive_rows(
    browse_records: DataFrame, search_records: DataFrame
) -> DataFrame:
    """Convert records to the archive schema. Only quarantined records keep their raw payload."""
    is_valid = F.col("event_time").isNotNull()
    status = F.when(is_valid, "archived").when(F.col("is_object"), "bad_event_time")
    return with_both_times(decode_topics(browse_records, search_records)).withColumns(
        {
            "status": status.otherwise("not_json"),
            "payload": F.when(~is_valid, F.col("payload")),
            "zone": F.when(is_valid, "events").otherwise("quarantine"),
            "event_date": utc_date("event_time"),
        }
    )


def start_archive(
    browse_records: DataFrame, search_records: DataFrame, deployment: Deployment
) -> RunningJob:
    """Write every record to `archive` exactly once.

    Decoded events go to `zone=events`, partitioned by topic and event date. Invalid records go to
    `zone=quarantine` with their raw payload. A single write covers both zones, so each micro-batch
    is parsed only once. Read the output with `archive_table` or `read_stored_events`.
    """
    table = archive_table(browse_records.sparkSession, deployment.output("archive"))
    rows = build_archive_rows(browse_records, search_records)
    return deployment.on_final_rows("archive", rows, table.write, table.read)


def compact_archive(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact completed daily partitions and return record and file statistics per partition.

    A day is complete once a record has reached the broker on a later date. Partitions without new
    records are not rewritten, the job is safe to interrupt at any point, and late records are
    appended to compacted partitions. Superseded small files are no longer read and are left for
    the storage retention policy to delete.
    """
    table = archive_table(spark, path)
    latest_date = (
        table.read().agg(utc_date(F.max("broker_time")).cast("string")).first()[0]
    )
    report_rows = []
    for partition, folders in table.folders([ARCHIVE_PARTITION_GLOB]).items():
        is_finished = partition.rpartition("=")[2] < latest_date
        size_before = table.size(folders.all)
        if is_finished:
            table.compact(partition, target_bytes)
        size_after = table.size(table.folders([partition])[partition].all)
        report_rows.append(
            (partition, is_finished, size_before.files, *size_after, target_bytes)
        )

    partition = [table.partition().alias("partition"), "topic", "event_date"]
    aggs = {
        "record_count": F.count("*"),
        "first_event_time": F.min("event_time"),
        "last_event_time": F.max("event_time"),
    }
    record_stats = (
        table.read([ARCHIVE_PARTITION_GLOB])
        .groupBy(*partition)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    file_stats = spark.createDataFrame(report_rows, _FILE_REPORT_SCHEMA)
    return record_stats.join(file_stats, "partition").select(
        "topic", "event_date", "is_finished", *aggs, *file_stats.columns[2:]
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the record count and offset range per topic, partition, status and event date."""
    return archive.groupBy("topic", "partition_no", "status", "event_date").agg(
        F.count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )


@job
def stream_topics_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics and return a summary of the archived records."""
    browse = stream_table(spark, data_dir, "browse_topic")
    search = stream_table(spark, data_dir, "search_topic")
    return summarize_archive(
        start_archive(browse, search, Deployment.one_off(spark)).finish()
    )
