"""Readers for the JSON Lines event log, in which each event is tagged with its `topic`."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.json_text import decode_json
from shopheat.functions.text import has_content
from shopheat.schemas import EVENT_FIELDS, TABLE_SCHEMAS, TOPIC_FIELDS
from shopheat.sources.tables import is_table


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read `line_id` and `line_text` from a Parquet table, text file or directory of text files.

    For text input, line IDs increase monotonically within each file.
    """
    if is_table(location):
        return spark.read.schema(TABLE_SCHEMAS["event_log"]).parquet(location)
    return spark.read.text(location, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )


def decode_log(lines: DataFrame, fields: Iterable[str] = EVENT_FIELDS) -> DataFrame:
    """Parse non-blank lines, adding `topic`, the requested `fields` and `is_object`."""
    # The prefix check short-circuits the slower content check for nearly every line.
    not_blank = F.col("line_text").startswith("{") | has_content("line_text")
    return decode_json(lines.filter(not_blank), "line_text", ["topic", *fields])


def has_known_topic() -> Column:
    return F.col("topic").isNotNull() & F.col("topic").isin(*TOPIC_FIELDS)
