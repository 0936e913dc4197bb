"""Streaming top 10 product and keyword rankings, published as JSON directories."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.jobs import job
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order, top_n_per_group
from shopheat.sinks.batch_log import BatchLog
from shopheat.sinks.hot_list import HotList
from shopheat.sources.results import HOT_KEYWORDS, HOT_PRODUCTS, ResultLayout
from shopheat.sources.topics import stream_table
from shopheat.streaming.deployment import Deployment, RunningJob
from shopheat.streaming.windows import HOT_WINDOWING, Windowing, after_watermark


def _counts(
    records: DataFrame,
    layout: ResultLayout,
    windowing: Windowing,
    event_types: Sequence[str] = (),
) -> DataFrame:
    events = windowing.events(
        records, [*layout.keys, *(["event_type"] if event_types else [])]
    )
    if event_types:
        events = events.filter(
            after_watermark(F.col("event_type").isin(*event_types)).isNotNull()
        )
    return windowing.aggregate(events, layout.keys, F.count("*").alias(layout.count))


def _create_hot_list(
    spark: SparkSession, layout: ResultLayout, deployment: Deployment, size: int
) -> HotList:
    state_dir = f"{deployment.checkpoint(layout.name)}/last_list"
    return HotList(
        spark, layout, deployment.output_dir, state_dir, size, show=deployment.show
    )


def _start_newest_window(
    records: DataFrame,
    layout: ResultLayout,
    deployment: Deployment,
    windowing: Windowing,
    size: int,
    event_types: Sequence[str] = (),
) -> RunningJob:
    """Publish the top-N list for the latest window.

    That window only has data in its first pane so far, so counting tumbling panes is sufficient.
    """
    windows = windowing.windows
    pane_counts = _counts(
        records, layout, windowing.tumbling(windows.slide_seconds), event_types
    )
    window_end = F.timestamp_seconds(
        F.unix_seconds("window_start") + windows.length_seconds
    )
    counts = pane_counts.withColumn("window_end", window_end)
    hot_list = _create_hot_list(
        records.sparkSession, layout.per_window(), deployment, size
    )
    overwrite_deployment = replace(deployment, replaces_output=True)
    return overwrite_deployment.on_changed_rows(
        layout.name, counts, hot_list.update, hot_list.read
    )


def start_hot_products(
    records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    size: int = DEFAULT_TOP_N,
    event_types: Sequence[str] = (),
) -> RunningJob:
    """Publish the latest window's top products to `hot_products`.

    Counts all events unless `event_types` is given.
    """
    return _start_newest_window(
        records, HOT_PRODUCTS, deployment, windowing, size, event_types
    )


def start_hot_keywords(
    records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    size: int = DEFAULT_TOP_N,
) -> RunningJob:
    """Publish the latest window's top keywords to `hot_keywords`."""
    return _start_newest_window(records, HOT_KEYWORDS, deployment, windowing, size)


def start_closed_window_products(
    records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    size: int = DEFAULT_TOP_N,
) -> RunningJob:
    """Publish the latest closed window's top products to `closed_window_products`."""
    layout = HOT_PRODUCTS.per_window("closed_window_products")
    counts = _counts(records, layout, windowing)
    hot_list = _create_hot_list(records.sparkSession, layout, deployment, size)
    overwrite_deployment = replace(deployment, replaces_output=True)
    return overwrite_deployment.on_final_rows(
        layout.name, counts, hot_list.update, hot_list.read
    )


def start_any_window_products(
    records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    size: int = DEFAULT_TOP_N,
) -> RunningJob:
    """Publish the highest product counts across all windows of this run to `any_window_products`.

    This is an end-to-end smoke test for an installation, so every run starts with a fresh
    checkpoint and an empty list.
    """
    layout = HOT_PRODUCTS.per_window("any_window_products")
    checkpoint_dir = deployment.checkpoint(f"trial-{uuid.uuid4().hex}")
    test_deployment = replace(
        deployment, checkpoint_dir=checkpoint_dir, replaces_output=True
    )
    counts = _counts(records, layout, windowing)
    hot_list = _create_hot_list(records.sparkSession, layout, test_deployment, size)
    hot_list = replace(hot_list, newest_window_only=False)
    hot_list.clear()
    return test_deployment.on_changed_rows(
        layout.name, counts, hot_list.update, hot_list.read
    )


def start_keyword_history(
    records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    size: int = DEFAULT_TOP_N,
) -> RunningJob:
    """Append each window's final top keywords to `keyword_history` when the window closes."""
    name = "keyword_history"
    counts = _counts(records, HOT_KEYWORDS, windowing)
    schema = counts.select(
        "window_start", "window_end", F.lit(0).alias("rank"), "keyword", "search_count"
    ).schema
    history = BatchLog(records.sparkSession, deployment.output(name), schema)

    def append_top_keywords(final_counts: DataFrame, batch_id: int) -> None:
        order = score_desc_order("search_count", "keyword")
        history.append(
            top_n_per_group(final_counts, ["window_start"], order, size), batch_id
        )

    return deployment.on_final_rows(name, counts, append_top_keywords, history.read)


@job
def stream_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 10 products in the browse topic's latest five-minute window."""
    records = stream_table(spark, data_dir, "browse_topic")
    return start_hot_products(records, Deployment.one_off(spark)).finish()


@job
def stream_hot_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 10 keywords in the search topic's latest five-minute window."""
    records = stream_table(spark, data_dir, "search_topic")
    return start_hot_keywords(records, Deployment.one_off(spark)).finish()


@job
def stream_hot_products_closed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 10 products in the latest closed five-minute window."""
    records = stream_table(spark, data_dir, "browse_topic")
    return start_closed_window_products(records, Deployment.one_off(spark)).finish()


@job
def stream_hot_products_any_window(
    spark: SparkSession, data_dir: str, time_limit: float | None = None
) -> DataFrame:
    """Return the top 10 product counts across all windows from a time-limited end-to-end run."""
    records = stream_table(spark, data_dir, "browse_topic")
    running_job = start_any_window_products(records, Deployment.one_off(spark))
    return running_job.finish(time_limit).drop("window_end")


@job
def stream_keyword_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top 10 keywords for every closed window of the search topic."""
    records = stream_table(spark, data_dir, "search_topic")
    return start_keyword_history(records, Deployment.one_off(spark)).finish()
