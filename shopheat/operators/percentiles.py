"""Approximate and exact percentiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, floor_div
from shopheat.operators.counting import sum_by
from shopheat.operators.ordered import running_sum, with_running_aggregates

# The relative rank error of an approximate percentile is at most 1 / _ACCURACY.
_ACCURACY = 20_000
_VALUES_PER_SLICE = 65_536


def approx_percentiles(value: ColumnOrName, percents: Sequence[int]) -> Column:
    """Aggregate to an array with one approximate percentile per percent, without interpolation."""
    return F.percentile_approx(
        value, [percent / 100 for percent in percents], _ACCURACY
    )


def exact_percentiles(
    histogram: DataFrame,
    groups: Sequence[str],
    value_col: str,
    count_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, as columns named `p<percent>_<value_col>`.

    `histogram` has one row per group and integer value of `value_col`, and is read several times.
    """
    cumulative_counts = with_running_aggregates(
        histogram,
        {"_position": running_sum(count_col)},
        groups=groups,
        order=[value_col],
        slice_by=floor_div(value_col, _VALUES_PER_SLICE),
    ).join(sum_by(histogram, groups, count_col, "_size"), list(groups), "left")

    def build_percentile(percent: int) -> Column:
        reaches_rank = F.col("_position") * 100 >= F.col("_size") * percent
        return F.min(F.when(reaches_rank, F.col(value_col))).alias(
            f"p{percent}_{value_col}"
        )

    return cumulative_counts.groupBy(*groups).agg(*map(build_percentile, percents))
