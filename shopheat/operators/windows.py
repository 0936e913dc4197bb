"""Sliding windows for batch jobs, without duplicating events into each of their windows.

Events are first counted per pane, the interval between consecutive window starts. A pane's count
applies to a span of consecutive windows, so it is added at the start of the span and subtracted
after its end; a running sum of these deltas gives each window's total. The cost is independent of
how many windows overlap, and even the hottest key has only one row per pane.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, as_column
from shopheat.functions.times import MINUTE, slot_index, slot_start
from shopheat.operators.counting import count_by
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order, top_n_per_group


@dataclass(frozen=True)
class Span:
    """The inclusive range of window indexes, `first` to `last`, to which a row adds `weight`."""

    first: Column
    last: Column
    weight: Column


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, end-exclusive windows that start every `slide_seconds`.

    A window's index is the index of its first pane.
    """

    length_seconds: int
    slide_seconds: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.length_seconds % self.slide_seconds:
            raise ValueError("the window length must be a multiple of the slide")

    @property
    def pane_count(self) -> int:
        """The number of panes per window, and also the number of windows containing each event."""
        return self.length_seconds // self.slide_seconds

    def pane(self, time_col: ColumnOrName = "event_time") -> Column:
        return slot_index(time_col, self.slide_seconds)

    def start(self, window_no: ColumnOrName = "window_no") -> Column:
        return slot_start(window_no, self.slide_seconds)

    def bounds(self) -> list[Column]:
        """Return `window_start` and `window_end` for the window in column `window_no`."""
        end = self.start(F.col("window_no") + self.pane_count)
        return [self.start().alias("window_start"), end.alias("window_end")]

    def span(self, weight: ColumnOrName, shift: int = 0) -> Span:
        """Return the span of windows containing a row's `pane`, moved forward by `shift` slides."""
        last = F.col("pane") + shift
        return Span(last - (self.pane_count - 1), last, as_column(weight))

    def of(self, time_col: str = "event_time") -> Column:
        """Return the equivalent Spark time window for use in streaming aggregations."""
        return F.window(
            time_col, f"{self.length_seconds} seconds", f"{self.slide_seconds} seconds"
        )


HOT_WINDOWS = SlidingWindows(5 * MINUTE, MINUTE)


def sum_spans(
    df: DataFrame, keys: Sequence[str], spans: Mapping[str, Span]
) -> DataFrame:
    """Sum spans per key into runs of consecutive windows with constant totals.

    Returns the keys, `first_window`, `last_window` and one total for each name in `spans`. Windows
    whose totals are all 0 are omitted. `df` should be pre-aggregated to a few rows per key and
    pane, and weights must be non-negative.
    """

    def build_delta(window_no: Column, span_name: str, amount: Column) -> Column:
        amounts = (
            (amount if name == span_name else F.lit(0)).alias(name) for name in spans
        )
        return F.struct(window_no.alias("first_window"), *amounts)

    starts = (
        build_delta(span.first, name, span.weight) for name, span in spans.items()
    )
    ends = (
        build_delta(span.last + 1, name, -span.weight) for name, span in spans.items()
    )
    deltas = df.repartition(*keys).select(*keys, F.inline(F.array(*starts, *ends)))

    key_window = Window.partitionBy(*keys).orderBy("first_window")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        "first_window",
        (F.lead("first_window").over(key_window) - 1).alias("last_window"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in spans),
    )
    has_positive_total = sum(map(F.col, spans)) > 0
    return runs.filter(
        (F.col("last_window") >= F.col("first_window")) & has_positive_total
    )


def explode_windows(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per window, indexed by `window_no`."""
    window_no = F.explode(F.sequence("first_window", "last_window"))
    return runs.withColumn("window_no", window_no).drop("first_window", "last_window")


def top_n_per_window(
    runs: DataFrame,
    order: Sequence[Column],
    size: int = DEFAULT_TOP_N,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top `size` keys for each `window_no`, with their `rank`.

    Among runs that cover exactly the same windows, only the top `size` can appear in the result,
    so the rest are pruned before the runs are exploded into windows.
    """
    candidates = top_n_per_group(
        runs, ["first_window", "last_window", *groups], order, size
    )
    return top_n_per_group(
        explode_windows(candidates), ["window_no", *groups], order, size
    )


def count_by_pane(
    events: DataFrame,
    keys: Sequence[str],
    count_col: str,
    windows: SlidingWindows = HOT_WINDOWS,
) -> DataFrame:
    """Count timestamped events per `pane` and key."""
    return count_by(events, [windows.pane().alias("pane"), *keys], count_col)


def count_by_window_run(
    events: DataFrame,
    keys: Sequence[str],
    count_col: str,
    windows: SlidingWindows = HOT_WINDOWS,
) -> DataFrame:
    """Count timestamped events per key and window, as runs of windows with the same count."""
    return sum_spans(
        count_by_pane(events, keys, count_col, windows),
        keys,
        {count_col: windows.span(count_col)},
    )


def build_window_hot_lists(
    events: DataFrame,
    keys: Sequence[str],
    count_col: str,
    windows: SlidingWindows = HOT_WINDOWS,
    size: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `size` keys by count for each `window_no` containing a timestamped event."""
    runs = count_by_window_run(events, keys, count_col, windows)
    return top_n_per_window(runs, score_desc_order(count_col, *keys), size)
