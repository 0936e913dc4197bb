"""Publish events to their topics and to the topic-tagged event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.functions.json_text import encode_json
from shopheat.schemas import EVENT_FIELDS, TOPIC_FIELDS
from shopheat.sources.event_log import has_known_topic
from shopheat.sources.topics import kafka_servers, topic_folder

# Gzip files are not splittable, and Spark assigns files to tasks by on-disk size plus an open cost.
# Capping records per file therefore bounds the lines per task regardless of compression ratio.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


def kafka_write_options(servers: str) -> dict[str, str]:
    """Return Kafka producer options that require acknowledgement from all in-sync replicas."""
    return {"kafka.bootstrap.servers": servers, "kafka.acks": "all"}


def as_messages(events: DataFrame) -> DataFrame:
    """Serialize tagged events to unkeyed messages with a `topic` and a JSON `value`."""
    return events.select("topic", encode_json(EVENT_FIELDS).alias("value"))


def _append_to_folders(
    messages: DataFrame, location: str, options: dict[str, str]
) -> None:
    """Append to topic directories. Known topics bypass `partitionBy` to avoid a sort and spill."""
    for topic in TOPIC_FIELDS:
        values = messages.filter(F.col("topic") == topic).select("value")
        values.write.mode("append").options(**options).text(
            topic_folder(location, topic)
        )
    unknown_topic_df = messages.filter(~has_known_topic())
    unknown_topic_df.write.mode("append").options(**options).partitionBy("topic").text(
        location
    )


def publish(
    events: DataFrame,
    location: str,
    log_path: str | None = None,
    compress: bool = False,
    **options: str,
) -> None:
    """Append tagged events to their topics and overwrite the event log at `log_path`, if given.

    `location` is a Kafka cluster or a file-based broker directory; `options` are passed to its writer.
    With `compress`, topic files and the log are gzip-compressed.
    `events` is evaluated several times and must be deterministic.
    """
    file_options = _GZIP_WRITE_OPTIONS if compress else {}
    messages = as_messages(events)
    if servers := kafka_servers(location):
        writer = messages.write.mode("append").format("kafka")
        writer.options(**kafka_write_options(servers) | options).save()
    else:
        _append_to_folders(messages, location, file_options | options)
    if log_path:
        lines = events.select(encode_json(["topic", *EVENT_FIELDS]))
        lines.write.mode("overwrite").options(**file_options).text(log_path)
