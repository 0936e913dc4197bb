"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopheat.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dirs: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    root = shared_root(spark)
    if root not in _scratch_dirs:
        _scratch_dirs[root] = files.make_temporary_folder(spark, root, "shopheat")
    return f"{_scratch_dirs[root]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write `df` to a scratch Parquet table and read it back.

    Use this before reusing a result and inside loops. The table survives executor loss, truncates
    the lineage, and provides size statistics that Spark uses to plan broadcast joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
