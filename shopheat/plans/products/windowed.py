"""Sliding-window product counts and hot lists over the archive. Late events are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.times import HOUR, slot_index, slot_start
from shopheat.jobs import job
from shopheat.operators.counting import count_by, sum_by
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order
from shopheat.operators.windows import (
    HOT_WINDOWS,
    SlidingWindows,
    Span,
    count_by_window_run,
    explode_windows,
    top_n_per_window,
    sum_spans,
    build_window_hot_lists,
)
from shopheat.schemas import PRODUCT_KEYS
from shopheat.sources.events import (
    product_events,
    filter_valid_event_time,
    filter_user_product_events,
)
from shopheat.sources.tables import read_table


def count_by_window(
    browse: DataFrame, windows: SlidingWindows = HOT_WINDOWS
) -> DataFrame:
    """Count events per window, product ID and product name."""
    keys = ["product_id", "product_name"]
    counts = explode_windows(
        count_by_window_run(
            filter_valid_event_time(browse), keys, "view_count", windows
        )
    )
    return counts.select(*windows.bounds(), *keys, "view_count")


def rank_by_distinct_users(
    browse: DataFrame, windows: SlidingWindows = HOT_WINDOWS, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top products per window by exact distinct user count.

    A visit only counts toward windows not covered by the user's previous visit to the product,
    which reduces the distinct count to a sum.
    """
    visits = filter_user_product_events(browse).select(
        "product_id", "user_id", windows.pane().alias("pane")
    )
    previous_pane = F.lag("pane").over(
        Window.partitionBy("product_id", "user_id").orderBy("pane")
    )
    first_new_window = F.greatest(
        F.col("pane") - (windows.pane_count - 1), previous_pane + 1
    )
    spans = visits.distinct().withColumn("first_new", first_new_window)
    runs = sum_spans(
        count_by(spans, ["product_id", "first_new", "pane"], "users"),
        ["product_id"],
        {"user_count": Span(F.col("first_new"), F.col("pane"), F.col("users"))},
    )
    top_products = top_n_per_window(
        runs, score_desc_order("user_count", "product_id"), size
    )
    return top_products.select(*windows.bounds(), "rank", "product_id", "user_count")


def rank_by_horizon(
    browse: DataFrame,
    horizon_hours: Sequence[int] = (1, 6, 24),
    size: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top products for each lookback horizon ending at each hour boundary `as_of`."""
    hour = slot_index("event_time", HOUR).alias("hour")
    hourly = count_by(product_events(browse), [hour, "product_id"], "views")
    horizons = F.explode(F.lit(list(horizon_hours)))
    horizon_span = Span(
        F.col("hour") + 1, F.col("hour") + F.col("horizon_hours"), F.col("views")
    )

    def sum_over_horizons(
        counts: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        per_horizon = counts.withColumn("horizon_hours", horizons)
        return sum_spans(
            per_horizon, [*keys, "horizon_hours"], {output_col: horizon_span}
        )

    top_products = top_n_per_window(
        sum_over_horizons(hourly, ["product_id"], "view_count"),
        score_desc_order("view_count", "product_id"),
        size,
        groups=["horizon_hours"],
    )
    totals = explode_windows(
        sum_over_horizons(sum_by(hourly, ["hour"], "views"), [], "all_views")
    )
    return top_products.join(totals, ["horizon_hours", "window_no"]).select(
        "horizon_hours",
        slot_start("window_no", HOUR).alias("as_of"),
        "rank",
        "product_id",
        "view_count",
        (F.col("view_count") / F.col("all_views")).alias("view_share"),
    )


def find_peak_windows(
    browse: DataFrame, windows: SlidingWindows = HOT_WINDOWS
) -> DataFrame:
    """Find each product's peak window (the latest on ties) and the share of its events in it."""
    runs = count_by_window_run(product_events(browse), ["product_id"], "views", windows)
    run_length = F.col("last_window") - F.col("first_window") + 1
    # Every event is counted in `pane_count` windows.
    total_views = F.sum(F.col("views") * run_length) / windows.pane_count
    products = runs.groupBy("product_id").agg(
        F.max(F.struct("views", "last_window")).alias("peak"),
        total_views.cast("bigint").alias("view_count"),
    )
    return products.select(
        "product_id",
        windows.start("peak.last_window").alias("peak_window_start"),
        F.col("peak.views").alias("peak_count"),
        "view_count",
        (F.col("peak.views") / F.col("view_count")).alias("peak_share"),
    )


@job
def top_products_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products for every five-minute window in the archive."""
    events = filter_valid_event_time(read_table(spark, data_dir, "browse_events"))
    hot_lists = build_window_hot_lists(events, PRODUCT_KEYS, "view_count")
    return hot_lists.select(*HOT_WINDOWS.bounds(), "rank", *PRODUCT_KEYS, "view_count")


@job
def hot_products_by_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top 10 by distinct users, so retries and bots cannot inflate counts."""
    return rank_by_distinct_users(read_table(spark, data_dir, "browse_events"))


@job
def multi_horizon_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top 10 products over the trailing 1, 6 and 24 hours."""
    return rank_by_horizon(read_table(spark, data_dir, "browse_events"))


@job
def product_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's peak five-minute window to distinguish bursts from steady traffic."""
    return find_peak_windows(read_table(spark, data_dir, "browse_events"))
