"""Deterministic weighted sampling with replacement."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, floor_div, coalesce_zero
from shopheat.operators.ordered import running_sum
from shopheat.operators.ranges import explode_range
from shopheat.operators.ranking import rank_all
from shopheat.storage.scratch import materialize


def random_below(
    bound: int, seed: int, namespace: str, sample_id: ColumnOrName
) -> Column:
    """Return a uniform integer in `[0, bound)`. It is hash-based, so task retries reproduce it."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(namespace), sample_id), F.lit(bound))


@dataclass(frozen=True)
class Lottery:
    """A weighted sampler that assigns each entry `weight` consecutive offsets (tickets).

    Offsets are grouped into buckets (`books`) sized to the mean weight. A sampled offset is mapped
    to its entry by a join on the bucket, which matches two or three entries on average no matter
    how skewed the weights are.
    """

    books: DataFrame
    book_size: int
    entry_count: int
    ticket_count: int

    @classmethod
    def of(cls, entries: DataFrame, keys: Sequence[str]) -> "Lottery":
        """Build a sampler from positive-weight entries, with offsets from 0 in `keys` order."""
        entries = entries.filter(F.col("weight") > 0)
        entry_count, total_weight = entries.agg(
            F.count("*"), coalesce_zero(F.sum("weight"))
        ).first()
        bucket_size = total_weight // entry_count if entry_count else 1
        cumulative = rank_all(
            entries, [*map(F.asc, keys)], running={"_end": running_sum("weight")}
        )
        buckets = explode_range(
            cumulative.drop("rank"),
            floor_div(F.col("_end") - F.col("weight"), bucket_size),
            floor_div(F.col("_end") - 1, bucket_size),
            "_book",
        )
        return cls(materialize(buckets), bucket_size, entry_count, total_weight)

    def draw(self, df: DataFrame, offset: Column) -> DataFrame:
        """Join each row of a batch or streaming `df` to the entry whose range contains `offset`."""
        samples = df.withColumns(
            {"_ticket": offset, "_book": floor_div(offset, self.book_size)}
        )
        in_range = F.col("_ticket").between(
            F.col("_end") - F.col("weight"), F.col("_end") - 1
        )
        return (
            samples.join(self.books, "_book")
            .filter(in_range)
            .drop("_book", "_ticket", "_end")
        )
