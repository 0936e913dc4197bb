"""Streaming sink partitioned by micro-batch. A replayed batch overwrites its own partition."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopheat.sinks.tables import replace_partitions
from shopheat.sources.tables import partition_values, read_partitions

_BATCH_COLUMN = "micro_batch"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with exactly-once streaming writes."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. An empty batch creates no partition."""
        batch_df = df.withColumn(_BATCH_COLUMN, F.lit(batch_id))
        replace_partitions(batch_df, self.path, [_BATCH_COLUMN], self.file_format)

    def batch_ids(self) -> list[int]:
        return sorted(map(int, partition_values(self.spark, self.path, _BATCH_COLUMN)))

    def read_batches(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `micro_batch` column."""
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        return read_partitions(
            self.spark, self.path, self.file_format, schema, _BATCH_COLUMN, batch_ids
        )

    def read(self) -> DataFrame:
        return self.read_batches().drop(_BATCH_COLUMN)
