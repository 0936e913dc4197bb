"""Helpers for overwriting a whole table or individual partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire Parquet table at `path` with `df` and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.save(path, file_format, "overwrite", list(partition_by))
