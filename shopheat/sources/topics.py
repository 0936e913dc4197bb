"""Stream topic records as `partition_no`, `record_offset`, `broker_time` and `payload`.

Supported topic locations:

* `kafka://host:port[,host:port...]`: a Kafka cluster, which requires Spark's Kafka connector,
* a path ending in `.parquet`: a table of captured broker records, which may keep growing,
* a data directory containing the tables `browse_topic.parquet` and `search_topic.parquet`,
* any other path: a file-based broker with one subdirectory of JSON Lines files per topic.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.schemas import RECORD_SCHEMA, TOPIC_TABLES
from shopheat.sources.tables import empty_table, is_table, table_path
from shopheat.storage import files

KAFKA_SCHEME = "kafka://"

# A Kafka partition with more new records than this is split across multiple tasks.
_RECORDS_PER_TASK = 1_000_000


def kafka_servers(location: str) -> str | None:
    """Return the bootstrap servers of a Kafka location, or None for a file path."""
    if not location.startswith(KAFKA_SCHEME):
        return None
    return location.removeprefix(KAFKA_SCHEME).rstrip("/")


def kafka_read_options(servers: str, topic: str) -> dict[str, str]:
    """Return Kafka options that start new queries at the latest offsets and skip expired records."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
    }


def kafka_records(messages: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the topic record schema."""
    return messages.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


def topic_folder(location: str, topic: str) -> str:
    """Return a topic's directory in a file-based broker."""
    return f"{location.rstrip('/')}/topic={topic}"


def _stream_files(
    spark: SparkSession, file_format: str, schema: str, path: str, **options: str
) -> DataFrame:
    path = path.rstrip("/")
    if not files.is_folder(spark, path):
        # The file source needs an existing directory or a glob; this glob matches only the path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("ignoreMissingFiles", True).options(**options).load(path)


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.lit(None).cast("bigint").alias("partition_no"),
        F.lit(None).cast("bigint").alias("record_offset"),
        F.col("_metadata.file_modification_time").alias("broker_time"),
        F.col("value").cast("binary").alias("payload"),
    )


def stream_topic(
    spark: SparkSession,
    location: str,
    topic: str,
    written_since: float | None = None,
    **options: str,
) -> DataFrame:
    """Stream a topic from any supported location.

    Files are read oldest first, skipping any that expire before they are read.
    `written_since` (epoch seconds) excludes the backlog of older files. `options` are passed to
    Spark's reader, for example `maxOffsetsPerTrigger` or Kafka security settings.
    """
    if servers := kafka_servers(location):
        options = kafka_read_options(servers, topic) | options
        return kafka_records(spark.readStream.format("kafka").options(**options).load())
    is_new = F.lit(True)
    if written_since is not None:
        is_new = (
            F.col("_metadata.file_modification_time").cast("double") >= written_since
        )
    table = (
        location if is_table(location) else table_path(location, TOPIC_TABLES[topic])
    )
    if is_table(location) or files.exists(spark, table):
        return _stream_files(spark, "parquet", RECORD_SCHEMA, table, **options).filter(
            is_new
        )
    lines = _stream_files(
        spark, "text", "value string", topic_folder(location, topic), **options
    )
    return _lines_to_records(lines.filter(is_new))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the recorded `browse_topic` or `search_topic` table from a data directory."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return _stream_files(spark, "parquet", RECORD_SCHEMA, path)


def list_topic_files(spark: SparkSession, location: str, topic: str = "*") -> set[str]:
    """List a file-based broker's data files for the given topic (all topics by default)."""
    return set(files.glob(spark, f"{topic_folder(location, topic)}/part-*"))


def read_topic_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Read the given files from a file-based broker as a batch of topic records."""
    if not paths:
        return empty_table(spark, RECORD_SCHEMA)
    return _lines_to_records(spark.read.text(sorted(paths)))
