"""Materialized intermediate tables and skew-aware joins against them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopheat.llm.words import SLICE_BYTES, iter_text_slices
from shopheat.sources.tables import table_path
from shopheat.storage.scratch import materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BROADCAST_BYTES_KEY = "spark.shopheat.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 2 << 20
_MAX_HOT_KEYS = 20_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_utf8(text: Column) -> Column:
    """Cast the column to string and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text.cast("string"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to the text slice size, unless a limit is already set.

    Spark's default is 64 MiB, and every task keeps several off-heap copies of a batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that passes it whole texts in batches of a few megabytes."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    return lambda text_col="text": apply(sanitize_utf8(F.col(text_col)))


def explode_indices(count: Column | int) -> Column:
    """Generate one row per index from 0 to `count` - 1. `count` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("int") - 1))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket index in the same range as `explode_indices(n_buckets)`."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class MaterializedTable:
    """A table in the shared scratch directory, with statistics collected during the write."""

    rows: DataFrame
    count: int
    size_bytes: int
    total_weight: int

    def fits_broadcast(self) -> bool:
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(limit)

    def join_side(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they fit the broadcast threshold."""
        return F.broadcast(self.rows) if self.fits_broadcast() else self.rows


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = F.lit(8 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            size += 8 * F.coalesce(F.array_size(name), F.lit(0))
    return size


def store(df: DataFrame) -> MaterializedTable:
    """Materialize `df` in the shared scratch directory and let Spark clean up its shuffle files."""
    observation = Observation()
    weight = F.col("weight") if "weight" in df.columns else F.lit(1)
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("count"),
        F.sum(_estimate_row_bytes(df)).alias("size_bytes"),
        F.sum(weight).alias("total_weight"),
    )
    with _shuffle_cleanup_enabled(df.sparkSession):
        table = materialize(observed)
    return MaterializedTable(
        table, **{name: value or 0 for name, value in observation.get.items()}
    )


def skew_aware_left_join(
    df: DataFrame, lookup: MaterializedTable, join_keys: list[str], salt_cols: list[str]
) -> DataFrame:
    """Left-join `df` to a lookup table with one row per key and the key's frequency in `weight`.

    A small table is broadcast in full. For a large table, only the hot keys are broadcast: those
    with more than 1/20,000 of the total weight, so fewer than 20,000 keys. Hot-key rows still pass
    through the shuffle join for the other keys, where they are salted by `salt_cols` and match
    nothing.
    """
    if lookup.fits_broadcast():
        return df.join(F.broadcast(lookup.rows), join_keys, "left")
    values = F.struct(*(name for name in lookup.rows.columns if name not in join_keys))
    is_hot = F.col("weight") > lookup.total_weight / _MAX_HOT_KEYS
    hot_lookup = lookup.rows.filter(is_hot).select(*join_keys, values.alias("_hot"))
    # Always -1. With a plain literal, Spark would optimize the salt out of the join key.
    cold_salt = F.least(F.lit(-1), "weight").cast("int").alias("_salt")
    cold_lookup = lookup.rows.filter(~is_hot).select(
        *join_keys, cold_salt, values.alias("_cold")
    )
    salt = F.when(F.col("_hot").isNull(), -1).otherwise(
        hash_bucket(1 << 30, *salt_cols)
    )
    return (
        df.join(F.broadcast(hot_lookup), join_keys, "left")
        .withColumn("_salt", salt)
        .join(cold_lookup, [*join_keys, "_salt"], "left")
        .select(*df.columns, F.coalesce("_hot", "_cold").alias("_found"))
        .select(*df.columns, "_found.*")
    )
