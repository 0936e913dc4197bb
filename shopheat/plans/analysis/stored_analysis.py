"""Batch analysis of the columnar log and the stream archive, which need no JSON parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.jobs import job
from shopheat.operators.counting import union_by_name
from shopheat.plans.analysis.batch_analysis import (
    analyse_each_day,
    analyse_events,
    read_sections,
)
from shopheat.plans.ingest.decoding import event_log_to_columnar
from shopheat.sources.stored_events import read_stored_events
from shopheat.sources.topics import stream_table
from shopheat.storage.scratch import scratch_path
from shopheat.streaming.archive import start_archive
from shopheat.streaming.deployment import Deployment


def _combine_overall_and_daily(
    spark: SparkSession, source: str, path: str, output_dir: str
) -> DataFrame:
    events = read_stored_events(spark, path)
    analyse_events(events, output_dir)
    daily = analyse_each_day(events, f"{output_dir}/by_day")
    combined = union_by_name(daily, read_sections(spark, output_dir))
    return combined.select(F.lit(source).alias("source"), *daily.columns)


@job
def stored_events_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log and the topics to typed tables, then analyse each overall and per day."""
    output_dir = output_dir or scratch_path(spark, "stored_analysis")
    event_log_to_columnar(spark, data_dir, output_dir)
    topics = (
        stream_table(spark, data_dir, name) for name in ("browse_topic", "search_topic")
    )
    start_archive(
        *topics, Deployment(output_dir, f"{output_dir}/checkpoints", None)
    ).finish()
    return union_by_name(
        _combine_overall_and_daily(
            spark, "log", f"{output_dir}/events", f"{output_dir}/of_log"
        ),
        _combine_overall_and_daily(
            spark, "archive", f"{output_dir}/archive", f"{output_dir}/of_archive"
        ),
    )
