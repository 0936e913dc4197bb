"""Running aggregates and previous-row lookups for arbitrarily large groups.

A window function sorts a whole group in one task. To avoid that, the caller supplies a slice
expression that is non-decreasing in the group's sort order, such as a five-minute bucket of a
user's events or an offset range. Slices are processed in parallel, and only one or two rows per
slice are shuffled together to propagate values across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, as_column, coalesce_zero


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group and the function that combines two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum that treats nulls as 0."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: coalesce_zero(left) + coalesce_zero(right),
    )


def running_count() -> RunningAggregate:
    """Return a running count, which is the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName, include_current: bool = True) -> RunningAggregate:
    """Return a running maximum, which is null until the first non-null value."""
    return RunningAggregate(as_column(value), F.max, F.greatest, include_current)


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, RunningAggregate],
    *,
    order: Sequence[ColumnOrName],
    slice_by: Column,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates per group. Group keys must not be null, and `df` is read twice."""
    sliced = df.withColumn("_slice", coalesce_zero(slice_by))
    slice_keys = [*groups, "_slice"]
    frame_start = Window.unboundedPreceding
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    prefix_window = (
        Window.partitionBy(*groups).orderBy("_slice").rowsBetween(frame_start, -1)
    )

    total_cols = []
    prefix_cols = []
    local_cols = {}
    combined_cols = {}
    for name, measure in measures.items():
        aggregate = measure.aggregate(measure.value)
        frame_end = Window.currentRow if measure.include_current else -1
        total_cols.append(aggregate.alias(name))
        prefix_cols.append(measure.aggregate(name).over(prefix_window).alias(name))
        local_cols[name] = aggregate.over(
            slice_window.rowsBetween(frame_start, frame_end)
        )
        combined_cols[name] = measure.combine(F.col("_carried")[name], F.col(name))

    slice_aggs = sliced.groupBy(*slice_keys).agg(*total_cols)
    slice_aggs = slice_aggs.select(
        *slice_keys, F.struct(*prefix_cols).alias("_carried")
    )
    joined = sliced.withColumns(local_cols).join(slice_aggs, slice_keys, "left")
    return joined.withColumns(combined_cols).drop("_slice", "_carried")


def with_previous_row(
    df: DataFrame, *, groups: Sequence[str], order: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add `previous`, a struct of the prior row's `order` columns (null on a group's first row)."""
    sort_key = F.struct(*order)
    slice_window = Window.partitionBy(*groups, "_slice").orderBy(*order)
    group_window = Window.partitionBy(*groups).orderBy(*order)
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": F.lag(sort_key).over(slice_window),
            "_next": F.lead("_slice").over(slice_window),
        }
    )
    is_slice_start = F.col("previous").isNull()
    slice_starts = (
        lagged.filter(is_slice_start | F.col("_next").isNull())
        .withColumn("_across", F.lag(sort_key).over(group_window))
        .filter(is_slice_start)
        .select(*df.columns, F.col("_across").alias("previous"))
    )
    return (
        lagged.filter(~is_slice_start)
        .select(*df.columns, "previous")
        .unionByName(slice_starts)
    )
