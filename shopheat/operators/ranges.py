"""Explode integer ranges into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, as_column

RANGE_CHUNK_SIZE = 65_536


def explode_range(
    df: DataFrame,
    first: ColumnOrName,
    last: ColumnOrName,
    output_col: str,
    piece_size: int = RANGE_CHUNK_SIZE,
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last`, inclusive.

    Long ranges are split into chunks and repartitioned, so no single task expands a whole range.
    The partition count is explicit because AQE would coalesce the few chunk rows into one task.
    """
    first = as_column(first).cast("bigint")
    last = as_column(last).cast("bigint")
    chunk_starts = F.sequence(first, last, F.lit(piece_size).cast("bigint"))
    chunks = df.filter(first <= last).withColumn("_piece", F.explode(chunk_starts))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = F.explode(
        F.sequence("_piece", F.least(last, F.col("_piece") + (piece_size - 1)))
    )
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(output_col, values)
        .drop("_piece")
    )
