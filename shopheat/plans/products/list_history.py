"""Rank changes and streaks in the product hot list across consecutive windows.

Both jobs operate on the hot lists, which have a bounded number of rows per window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.jobs import job
from shopheat.operators.ranking import DEFAULT_TOP_N
from shopheat.operators.windows import (
    HOT_WINDOWS,
    SlidingWindows,
    build_window_hot_lists,
)
from shopheat.sources.events import product_events
from shopheat.sources.tables import read_table


def compute_rank_changes(
    browse: DataFrame, windows: SlidingWindows = HOT_WINDOWS, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return products whose rank changed since the previous window. Empty windows yield no rows."""
    hot_lists = build_window_hot_lists(
        product_events(browse), ["product_id"], "view_count", windows, size
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    null_rank = F.lit(None).cast("int")

    def build_entry(window_offset: int, current: Column, previous: Column) -> Column:
        window_no = (F.col("window_no") + window_offset).alias("window_no")
        return F.struct(
            window_no, current.alias("rank"), previous.alias("previous_rank")
        )

    entries = F.inline(
        F.array(build_entry(0, rank, null_rank), build_entry(1, null_rank, rank))
    )
    rank_pairs = (
        hot_lists.select("product_id", entries)
        .repartition("window_no")
        .groupBy("window_no", "product_id")
        .agg(F.max(rank).alias("rank"), F.max(previous_rank).alias("previous_rank"))
        .withColumn("list_length", F.count(rank).over(Window.partitionBy("window_no")))
    )
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .otherwise("down")
    )
    return rank_pairs.filter(
        (F.col("list_length") > 0) & ~rank.eqNullSafe(previous_rank)
    ).select(
        windows.start().alias("window_start"),
        "product_id",
        rank,
        previous_rank,
        movement.alias("movement"),
    )


def find_streaks(
    browse: DataFrame, windows: SlidingWindows = HOT_WINDOWS, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find each product's streaks of consecutive windows on the hot list (gaps and islands)."""
    hot_lists = build_window_hot_lists(
        product_events(browse), ["product_id"], "view_count", windows, size
    )
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("window_no")
    )
    return (
        hot_lists.withColumn("streak", F.col("window_no") - row_number)
        .groupBy("product_id", "streak")
        .agg(
            windows.start(F.min("window_no")).alias("first_window_start"),
            windows.start(F.max("window_no")).alias("last_window_start"),
            F.count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("peak_count"),
            F.count_if(F.col("rank") == 1).alias("windows_at_top"),
        )
        .drop("streak")
    )


@job
def hot_list_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products that enter, leave, or move up or down the top 10 each minute."""
    return compute_rank_changes(read_table(spark, data_dir, "browse_events"))


@job
def hot_list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length and best rank of each product's streaks in the top 10."""
    return find_streaks(read_table(spark, data_dir, "browse_events"))
