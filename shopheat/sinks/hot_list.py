"""Publish a live top-N hot list from the counts updated in each micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.operators.ranking import DEFAULT_TOP_N, top_n
from shopheat.sources.results import ResultLayout, read_result
from shopheat.storage import files

_FILE_NAME = "part-00000.json"


@dataclass(frozen=True)
class HotList:
    """A stream's top `size` counts, published as JSON to the `layout` directory in `output_dir`.

    A micro-batch contains only updated counts, but unchanged counts must be ranked too. Counts never
    decrease, so every row in the new list comes from the previous list or the batch. The previous
    list is the only state needed; a copy is kept in `memory_dir`, next to the stream's checkpoint.
    """

    spark: SparkSession
    layout: ResultLayout
    output_dir: str
    memory_dir: str
    size: int = DEFAULT_TOP_N
    newest_window_only: bool = True
    show: bool = False

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Atomically replace the list, unless `changes` is empty or only affects older windows."""
        output_struct = F.struct(
            *self.layout.json_fields(),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.current_timestamp().alias("process_time"),
        )
        previous_df = read_result(self.spark, self.memory_dir, self.layout)
        rows = (
            self._contenders(changes, previous_df)
            .select(
                "is_changed",
                F.unix_seconds("window_start").alias("start"),
                F.to_json(output_struct, {"timeZone": "UTC"}).alias("line"),
            )
            .collect()
        )
        if self.newest_window_only:
            rows = [row for row in rows if row.start == rows[0].start]
        if not any(row.is_changed for row in rows):
            return
        self._publish("".join(f"{row.line}\n" for row in rows[: self.size]))
        if self.show:
            self.read().show(self.size, truncate=False)

    def clear(self) -> None:
        """Publish an empty list."""
        self._publish("")

    def _publish(self, text: str) -> None:
        for folder in (self.memory_dir, self.output_dir):
            files.write_text(
                self.spark, f"{folder}/{self.layout.name}/{_FILE_NAME}", text
            )

    def read(self) -> DataFrame:
        """Read the published list and add a `rank` column."""
        published = read_result(self.spark, self.output_dir, self.layout)
        return top_n(published, self.layout.order(), self.size).select(
            "rank", *published.columns
        )

    def _contenders(self, changes: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Merge the previous list with the top changes into at most `2 * size` rows in rank order."""
        order = self.layout.order()
        if self.newest_window_only:
            order = [F.desc("window_start"), *order]
        top_changes = (
            changes.select(*previous_df.columns).orderBy(*order).limit(self.size)
        )
        return (
            top_changes.withColumn("is_changed", F.lit(True))
            .unionByName(previous_df.withColumn("is_changed", F.lit(False)))
            .coalesce(1)
            .groupBy(*self.layout.groups)
            .agg(
                *(F.max(name).alias(name) for name in (self.layout.count, "is_changed"))
            )
            .orderBy(*order)
            .limit(2 * self.size)
        )
