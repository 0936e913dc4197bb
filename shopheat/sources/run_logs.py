"""Readers for job performance data: streaming metrics logs and batch timing reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.json_text import decode_json
from shopheat.schemas import METRICS_FIELDS, REPORT_FIELDS
from shopheat.sources.event_log import read_lines


def read_metrics_log(spark: SparkSession, location: str, run_id: int = 1) -> DataFrame:
    """Read a run's JSON Lines metrics file or directory into the `metrics_log` schema."""
    return read_lines(spark, location).withColumn(
        "run_id", F.lit(run_id).cast("bigint")
    )


def read_report(spark: SparkSession, path: str, run_id: int = 1) -> DataFrame:
    """Read a run's multi-line JSON report into the `batch_reports` schema."""
    return spark.read.text(path, wholetext=True).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("value").alias("report_json"),
    )


def _typed_objects(
    df: DataFrame, source_col: str, types: Mapping[str, str]
) -> DataFrame:
    """Parse JSON objects and cast their fields. A failed cast nulls only that field."""
    parsed_df = (
        decode_json(df, source_col, types)
        .filter("is_object")
        .drop(source_col, "is_object")
    )
    return parsed_df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def decode_metrics(metrics_log: DataFrame) -> DataFrame:
    """Parse metrics lines into typed columns, dropping any that are not valid JSON objects."""
    return _typed_objects(metrics_log, "line_text", METRICS_FIELDS)


def decode_reports(batch_reports: DataFrame) -> DataFrame:
    """Parse reports into typed columns, dropping any that are not valid JSON objects."""
    return _typed_objects(batch_reports, "report_json", REPORT_FIELDS)
