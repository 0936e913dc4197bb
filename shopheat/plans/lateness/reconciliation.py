"""Reconcile streaming results with exact batch counts from the event log.

Mismatches come from late events dropped by the watermark, duplicates caused by retries, and events
that reached only the topic or only the log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.jobs import job
from shopheat.operators.counting import union_by_name
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order
from shopheat.operators.windows import (
    HOT_WINDOWS,
    Span,
    explode_windows,
    top_n_per_window,
    sum_spans,
)
from shopheat.plans.lateness.timeline import count_accepted_arrivals
from shopheat.schemas import BROWSE_TOPIC
from shopheat.sources.event_log import decode_log
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_tables
from shopheat.storage.scratch import materialize

_COUNT_COLUMNS = ("stream_count", "batch_count")


def _compute_stream_and_batch_counts(
    records: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return `stream_count` and `batch_count` per product, run-length encoded across windows."""
    stream_df = count_accepted_arrivals(records, ["product_id"]).select(
        "product_id", "first_open", "pane", F.col("events").alias("stream_count")
    )
    log_events = decode_log(log_lines, ["product_id", "event_timestamp"])
    batch_df = filter_valid_event_time(
        log_events.filter(F.col("topic") == BROWSE_TOPIC)
    ).select(
        "product_id",
        (HOT_WINDOWS.pane() - (HOT_WINDOWS.pane_count - 1)).alias("first_open"),
        HOT_WINDOWS.pane().alias("pane"),
        F.lit(1).alias("batch_count"),
    )
    pane_counts = (
        union_by_name(stream_df, batch_df)
        .groupBy("product_id", "first_open", "pane")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    spans = {
        name: Span(F.col("first_open"), F.col("pane"), F.col(name))
        for name in _COUNT_COLUMNS
    }
    return sum_spans(pane_counts, ["product_id"], spans)


def find_window_count_mismatches(records: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return the window-product pairs whose stream and batch counts differ."""
    correction = F.col("batch_count") - F.col("stream_count")
    return explode_windows(
        _compute_stream_and_batch_counts(records, log_lines).filter(correction != 0)
    ).select(
        HOT_WINDOWS.start().alias("window_start"),
        "product_id",
        *_COUNT_COLUMNS,
        correction.alias("correction"),
    )


def compute_hot_list_overlap(
    records: DataFrame, log_lines: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute the overlap between the stream and batch hot lists for each window."""
    count_runs = materialize(_compute_stream_and_batch_counts(records, log_lines))

    def rank_products(count_col: str, rank_col: str) -> DataFrame:
        nonzero_runs = count_runs.filter(F.col(count_col) > 0)
        top_products = top_n_per_window(
            nonzero_runs, score_desc_order(count_col, "product_id"), size
        )
        return top_products.select(
            "window_no", "product_id", F.col("rank").alias(rank_col)
        )

    stream_rank = F.col("stream_rank")
    batch_rank = F.col("batch_rank")
    return (
        union_by_name(
            rank_products("stream_count", "stream_rank"),
            rank_products("batch_count", "batch_rank"),
        )
        .groupBy("window_no", "product_id")
        .agg(
            F.max(stream_rank).alias("stream_rank"),
            F.max(batch_rank).alias("batch_rank"),
        )
        .groupBy(HOT_WINDOWS.start().alias("window_start"))
        .agg(
            F.count(stream_rank).alias("stream_listed"),
            F.count(batch_rank).alias("batch_listed"),
            F.count_if(stream_rank.isNotNull() & batch_rank.isNotNull()).alias(
                "both_listed"
            ),
            F.count_if(stream_rank == batch_rank).alias("same_rank"),
            F.bool_and(stream_rank.eqNullSafe(batch_rank)).alias("is_identical"),
        )
    )


@job
def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections needed to reconcile streaming window counts with the event log."""
    return find_window_count_mismatches(
        *read_tables(spark, data_dir, "browse_topic", "event_log")
    )


@job
def hot_list_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late, missing and duplicate events affected each window's top 10."""
    return compute_hot_list_overlap(
        *read_tables(spark, data_dir, "browse_topic", "event_log")
    )
