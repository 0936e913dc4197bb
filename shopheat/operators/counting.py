"""Aggregation, join and union helpers."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName


def count_by(df: DataFrame, keys: Iterable[ColumnOrName], output_col: str) -> DataFrame:
    """Count rows per key. With partial aggregation, a hot key shuffles only one row per task."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def sum_by(
    df: DataFrame,
    keys: Iterable[ColumnOrName],
    value_col: str,
    output_col: str | None = None,
) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value_col).alias(output_col or value_col))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery for use in expressions."""
    return df.agg(aggregate).scalar()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
