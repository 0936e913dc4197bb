"""Readers for a data directory's Parquet tables, each a file or directory named `<name>.parquet`."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopheat.schemas import TABLE_SCHEMAS
from shopheat.storage import files


@dataclass(frozen=True)
class DataFolder:
    """A data directory with DataFrame overrides for some tables. Pass it to jobs as `data_dir`."""

    path: str
    replaced: Mapping[str, DataFrame]
    used: set[str] = field(default_factory=set, init=False)

    def __str__(self) -> str:
        return self.path


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timezone-naive timestamps are interpreted as UTC."""
    if isinstance(data_dir, DataFolder) and name in data_dir.replaced:
        data_dir.used.add(name)
        return data_dir.replaced[name]
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than JSON text."""
    return location.rstrip("/").endswith(".parquet")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the partition values of `column` as strings, parsed from directory names."""
    entries = (name.partition("=") for name in files.list_names(spark, path))
    return [value for name, _, value in entries if name == column]


def read_partitions(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    column: str,
    values: Iterable[object] | None = None,
) -> DataFrame:
    """Read a table partitioned by `column`, listing only the partitions in `values` if given.

    A missing table or partition is treated as empty.
    """
    paths = (
        [path] if values is None else [f"{path}/{column}={value}" for value in values]
    )
    existing_paths = [folder for folder in paths if files.exists(spark, folder)]
    if not existing_paths:
        return empty_table(spark, schema)
    return spark.read.load(existing_paths, file_format, schema, basePath=path).select(
        *schema.names
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*columns).limit(0)
