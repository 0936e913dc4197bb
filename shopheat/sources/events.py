"""Parse raw records and archive rows into events with typed timestamps, in batch or streaming."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import evaluate_once, is_non_empty
from shopheat.functions.json_text import decode_json
from shopheat.functions.times import DateRange, parse_time
from shopheat.schemas import BROWSE_FIELDS, BROWSE_TOPIC, SEARCH_FIELDS, SEARCH_TOPIC


def _with_time(events: DataFrame, output_col: str, source_col: str) -> DataFrame:
    if output_col in events.columns:
        return events
    return events.withColumn(output_col, evaluate_once(parse_time(source_col)))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time` (null if unparseable) unless already present, as in typed tables."""
    return _with_time(events, "event_time", "event_timestamp")


def with_producer_time(events: DataFrame) -> DataFrame:
    """Add `producer_time`, the send time on the producer's clock (null if unparseable)."""
    return _with_time(events, "producer_time", "producer_timestamp")


def with_both_times(events: DataFrame) -> DataFrame:
    return with_producer_time(with_event_time(events))


def filter_valid_event_time(events: DataFrame) -> DataFrame:
    """Keep events with a valid `event_time`."""
    return with_event_time(events).filter(F.col("event_time").isNotNull())


def filter_by_dates(events: DataFrame, dates: DateRange) -> DataFrame:
    """Filter events by date range, with predicate pushdown to archive or typed table scans."""
    if "event_date" in events.columns:
        return events.filter(dates.holds("event_date"))
    return events.filter(dates.holds_text("event_timestamp"))


def product_events(browse_events: DataFrame) -> DataFrame:
    """Keep browse events with a valid `event_time` and a non-null `product_id`."""
    return filter_valid_event_time(
        browse_events.filter(F.col("product_id").isNotNull())
    )


def filter_user_product_events(browse_events: DataFrame) -> DataFrame:
    """Keep browse events with a valid `event_time`, a `product_id` and a non-empty `user_id`."""
    return product_events(browse_events.filter(is_non_empty("user_id")))


def decode_topic_events(records: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Decode only `fields` and `event_time`, dropping records with an invalid payload or time."""
    return filter_valid_event_time(
        decode_json(records, "payload", [*fields, "event_timestamp"])
    )


def union_topics(browse_df: DataFrame, search_df: DataFrame) -> DataFrame:
    """Union browse and search rows, adding `topic` and filling missing columns with nulls."""
    return browse_df.withColumn("topic", F.lit(BROWSE_TOPIC)).unionByName(
        search_df.withColumn("topic", F.lit(SEARCH_TOPIC)), allowMissingColumns=True
    )


def decode_topics(browse_records: DataFrame, search_records: DataFrame) -> DataFrame:
    """Decode and union all records from both topics, with each topic's fields and `is_object`."""
    return union_topics(
        decode_json(browse_records, "payload", BROWSE_FIELDS),
        decode_json(search_records, "payload", SEARCH_FIELDS),
    )
