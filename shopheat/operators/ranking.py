"""Top-N and full rankings. Every sort order ends with the keys to break ties deterministically."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopheat.operators.ordered import (
    RunningAggregate,
    running_count,
    with_running_aggregates,
)
from shopheat.storage.scratch import materialize

DEFAULT_TOP_N = 10


def score_desc_order(score_col: str, *keys: str) -> list[Column]:
    """Return a sort order of score descending, then keys in code point order with nulls last."""
    return [F.desc(score_col), *map(F.asc_nulls_last, keys)]


def top_n(
    df: DataFrame, order: Sequence[Column], size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `size` rows with their `rank`. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(size)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    size: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `size` rows of each group with their `rank`.

    Spark also applies the limit before the shuffle, so each input partition contributes at most
    `size` rows per group, regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= size)


def rank_all(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    running: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add each row's `rank` within its group, plus any `running` aggregates in rank order.

    Rows are range-partitioned by the sort order and ranked in parallel. Range boundaries are
    sampled and differ between evaluations, so the partitioned data is materialized before use.
    """
    partitioned = df.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    measures = {"rank": running_count(), **(running or {})}
    return with_running_aggregates(
        materialize(partitioned),
        measures,
        order=order,
        slice_by=F.col("_range"),
        groups=groups,
    ).drop("_range")
