"""Reconstruct the streaming output of every trigger in a single batch computation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.jobs import job
from shopheat.operators.counting import sum_by
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order, top_n_per_group
from shopheat.operators.windows import HOT_WINDOWS
from shopheat.plans.lateness.timeline import (
    count_arrivals,
    build_batch_timeline,
    count_accepted_arrivals,
)
from shopheat.schemas import PRODUCT_KEYS
from shopheat.sources.tables import read_table


def compute_hot_list_snapshots(
    records: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return a snapshot of the latest window's product hot list after each non-empty micro-batch.

    The latest window contains only its first pane so far, so only events that fall in the latest
    pane on arrival are ranked. Counts never decrease, so a product outside the top N of those
    updated by a batch cannot enter the list until its next update.
    """
    arrivals = count_arrivals(records, PRODUCT_KEYS)
    timeline = build_batch_timeline(arrivals)
    latest_panes = timeline.select(
        "batch_id", "batch_no", HOT_WINDOWS.pane("newest_after").alias("pane")
    )
    latest_panes = latest_panes.withColumn(
        "shown_until", F.max("batch_no").over(Window.partitionBy("pane"))
    )

    product_window = Window.partitionBy(*PRODUCT_KEYS, "pane").orderBy("batch_no")
    updates = arrivals.join(latest_panes, ["batch_id", "pane"]).select(
        "batch_no",
        "pane",
        *PRODUCT_KEYS,
        F.sum("events").over(product_window).alias("view_count"),
        F.coalesce(F.lead("batch_no").over(product_window) - 1, "shown_until").alias(
            "stands_until"
        ),
    )
    order = score_desc_order("view_count", *PRODUCT_KEYS)
    candidates = top_n_per_group(updates, ["batch_no"], order, size).withColumn(
        "batch_no", F.explode(F.sequence("batch_no", "stands_until"))
    )
    snapshots = top_n_per_group(candidates, ["batch_no"], order, size)
    return snapshots.join(timeline.select("batch_no", "batch_id"), "batch_no").select(
        "batch_id",
        "rank",
        HOT_WINDOWS.start("pane").alias("window_start"),
        *PRODUCT_KEYS,
        "view_count",
    )


def compute_keyword_updates(records: DataFrame) -> DataFrame:
    """Return the increment and running total of each keyword window count updated by a batch."""
    group_keys = ["keyword", "window_no"]
    increments = (
        count_accepted_arrivals(records, ["keyword"])
        .withColumn("window_no", F.explode(F.sequence("first_open", "pane")))
        .repartition(*group_keys)
    )
    running_total = F.sum("added_count").over(
        Window.partitionBy(*group_keys).orderBy("batch_id")
    )
    return sum_by(
        increments, [*group_keys, "batch_id"], "events", "added_count"
    ).select(
        "batch_id",
        HOT_WINDOWS.start().alias("window_start"),
        "keyword",
        "added_count",
        running_total.alias("search_count"),
    )


@job
def hot_list_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the top 10 products displayed after each 10-second trigger."""
    return compute_hot_list_snapshots(read_table(spark, data_dir, "browse_topic"))


@job
def keyword_window_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigger's updated keyword counts as a change feed for downstream stores."""
    return compute_keyword_updates(read_table(spark, data_dir, "search_topic"))
