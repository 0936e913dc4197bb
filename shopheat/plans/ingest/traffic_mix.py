"""Drift checks against the traffic mix assumed by capacity plans and watermarks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.functions.times import millis_between
from shopheat.jobs import job
from shopheat.operators.counting import count_by
from shopheat.schemas import BROWSE_TOPIC, EVENT_TYPES, PLATFORMS, SEARCH_TOPIC
from shopheat.sources.events import union_topics, with_both_times
from shopheat.sources.tables import read_tables

_OTHER = "other"

# Default expected share of events, by dimension and value.
EXPECTED_SHARES = {
    "topic": {BROWSE_TOPIC: 0.7, SEARCH_TOPIC: 0.3},
    "event_type": {
        "view": 0.5,
        "click": 0.3,
        "add_cart": 0.15,
        "purchase": 0.05,
        _OTHER: 0.0,
    },
    "platform": {**dict.fromkeys(PLATFORMS, 1 / len(PLATFORMS)), _OTHER: 0.0},
    "sending": {"prompt": 0.9, "late": 0.1},
}


def compare_traffic_mix(
    events: DataFrame,
    expected_shares: Mapping[str, Mapping[str, float]] = EXPECTED_SHARES,
    late_seconds: int = 10,
) -> DataFrame:
    """Compare observed and expected shares by topic, event type, platform and producer delay.

    Event type shares are relative to browse events, platform shares to searches, and delay shares
    to events with valid event and producer timestamps. `events` must have a `topic` column.
    """

    def normalize_dimension(
        topic: str, field: str, known_values: Sequence[str]
    ) -> Column:
        value = F.when(F.col(field).isin(*known_values), F.col(field)).otherwise(_OTHER)
        return F.when(F.col("topic") == topic, value).alias(field)

    is_late = millis_between("event_time", "producer_time") >= late_seconds * 1000
    dimensions = with_both_times(events).select(
        "topic",
        normalize_dimension(BROWSE_TOPIC, "event_type", EVENT_TYPES),
        normalize_dimension(SEARCH_TOPIC, "platform", PLATFORMS),
        F.when(is_late, "late").when(~is_late, "prompt").alias("sending"),
    )

    def count_events_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("events"))))

    def build_row(dimension: str, value: str) -> Column:
        count = count_events_where(F.col(dimension) == value)
        return F.struct(
            F.lit(dimension).alias("aspect"),
            F.lit(value).alias("value"),
            count.alias("event_count"),
            F.try_divide(count, count_events_where(F.col(dimension).isNotNull())).alias(
                "observed_share"
            ),
            F.lit(expected_shares[dimension][value]).alias("assumed_share"),
        )

    rows = (
        build_row(dimension, value)
        for dimension, shares in expected_shares.items()
        for value in shares
    )
    totals = count_by(dimensions, dimensions.columns, "events").agg(
        F.array(*rows).alias("rows")
    )
    return totals.select(F.inline("rows"))


@job
def traffic_mix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive's topic, event type, platform and delay mix with the expected shares."""
    events = union_topics(
        *read_tables(spark, data_dir, "browse_events", "search_events")
    )
    return compare_traffic_mix(events)
