"""Probabilistic sketches whose size is bounded regardless of the input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty, coalesce_zero
from shopheat.operators.counting import count_by, global_aggregate

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def user_sketch() -> Column:
    """Aggregate non-empty `user_id` values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(is_non_empty("user_id"), F.col("user_id")), _LOG2_REGISTERS
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as `cell` and `total` columns.

    It never underestimates. The probability of overestimating by more than a fraction `e` of the
    row count is at most `(e * width) ** -depth`: by default 0.06% for an `e` of 0.01%.
    """

    depth: int = 4
    width: int = 65_536

    MAX_CELLS = 1 << 22

    def __post_init__(self) -> None:
        if not 0 < self.depth * self.width <= self.MAX_CELLS:
            raise ValueError(
                f"a sketch is broadcast and may have 1 to {self.MAX_CELLS} cells"
            )

    def _cells(self, key: str) -> list[Column]:
        return [
            row * self.width + F.pmod(F.xxhash64(F.lit(row), key), F.lit(self.width))
            for row in range(self.depth)
        ]

    def summarize(self, df: DataFrame, key: str) -> DataFrame:
        """Build a sketch of the `key` column. Sketches are merged by summing `total` per cell."""
        cells = df.select(F.explode(F.array(*self._cells(key))).alias("cell"))
        return count_by(cells, ["cell"], "total")

    def row_count(self, sketch: DataFrame) -> Column:
        """Return the exact number of rows summarized by the sketch."""
        return global_aggregate(
            sketch.filter(F.col("cell") < self.width), coalesce_zero(F.sum("total"))
        )

    def estimate(
        self, sketch: DataFrame, df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Add the estimated count of each row's `key`, without shuffling `df`."""
        estimates = df.withColumn(output_col, F.lit(None).cast("bigint"))
        for cell in self._cells(key):
            joined = estimates.withColumn("cell", cell).join(
                F.broadcast(sketch), "cell", "left"
            )
            estimates = joined.select(
                *df.columns,
                F.least(output_col, coalesce_zero("total")).alias(output_col),
            )
        return estimates
