"""Transitions between a user's consecutive events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.functions.times import MINUTE, millis_between, slot_index
from shopheat.operators.ordered import with_previous_row

# Length of the time slices that distribute a high-volume user's events across tasks.
SLICE_SECONDS = 5 * MINUTE


def compute_user_transitions(
    events: DataFrame, column: str, max_gap_ms: int
) -> DataFrame:
    """Return `user_id`, `source` and `target` for each distinct event.

    `target` is the event's value of `column`. `source` is the value from the user's previous event
    if it differs and that event is at most `max_gap_ms` earlier; otherwise it is null. Events are
    ordered by `event_time`, then by `column`.
    """
    lagged = with_previous_row(
        events.select("user_id", "event_time", column).distinct(),
        groups=["user_id"],
        order=["event_time", column],
        slice_by=slot_index("event_time", SLICE_SECONDS),
    )
    source = F.col("previous")[column]
    target = F.col(column)
    is_recent = millis_between("previous.event_time", "event_time") <= max_gap_ms
    transition_source = F.when(is_recent & (source != target), source)
    return lagged.select(
        "user_id", transition_source.alias("source"), target.alias("target")
    )
