"""Product and category rankings over the whole archive, per day and per hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.times import HOUR, floor_time, millis_between, utc_date
from shopheat.jobs import job
from shopheat.operators.counting import (
    count_by,
    null_safe_join,
    global_aggregate,
    sum_by,
)
from shopheat.operators.ordered import running_sum
from shopheat.operators.ranking import (
    DEFAULT_TOP_N,
    score_desc_order,
    rank_all,
    top_n_per_group,
)
from shopheat.schemas import EVENT_TYPES, PRODUCT_KEYS
from shopheat.sources.events import product_events
from shopheat.sources.tables import read_table, read_tables
from shopheat.storage.scratch import materialize

# Weights within a period differ by a factor of up to 2 to this power, which fits in a double.
_HALF_LIVES_PER_PERIOD = 500


def compute_category_shares(browse: DataFrame) -> DataFrame:
    """Rank categories, including null and empty, by event count, with their percentage share.

    Category cardinality is low, so an unpartitioned window is safe.
    """
    views = F.col("total_views")
    rank_window = Window.orderBy(*score_desc_order("total_views", "category"))
    return count_by(browse, ["category"], "total_views").select(
        "category",
        F.row_number().over(rank_window).alias("rank"),
        views,
        (100 * views / F.sum(views).over(Window.partitionBy())).alias("share_pct"),
    )


def rank_by_popularity(browse: DataFrame) -> DataFrame:
    """Rank all products by event count, with their individual and cumulative traffic shares."""
    ranked = rank_all(
        count_by(browse, PRODUCT_KEYS, "view_count"),
        score_desc_order("view_count", *PRODUCT_KEYS),
        running={"views_so_far": running_sum("view_count")},
    )
    total_views = global_aggregate(ranked, F.sum("view_count"))
    return ranked.select(
        "rank",
        *PRODUCT_KEYS,
        "view_count",
        (F.col("view_count") / total_views).alias("view_share"),
        (F.col("views_so_far") / total_views).alias("cumulative_share"),
    )


def rank_products_by_category(
    browse: DataFrame, catalog: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top products per day and category, using the catalog's names and categories."""
    group_keys = ["event_date", "category"]
    event_date = utc_date("event_time").alias("event_date")
    views = count_by(product_events(browse), [event_date, "product_id"], "view_count")
    enriched = views.join(catalog.select(*PRODUCT_KEYS), "product_id")
    top_products = top_n_per_group(
        enriched, group_keys, score_desc_order("view_count", "product_id"), size
    )
    return null_safe_join(
        top_products,
        sum_by(enriched, group_keys, "view_count", "page_views"),
        group_keys,
    ).select(
        *group_keys,
        "rank",
        "product_id",
        "product_name",
        "view_count",
        (F.col("view_count") / F.col("page_views")).alias("category_share"),
    )


def rank_products_by_event_type(
    browse: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top products per hour and event type."""
    events = product_events(browse.filter(F.col("event_type").isin(*EVENT_TYPES)))
    hour = floor_time("event_time", HOUR).alias("hour_start")
    counts = count_by(events, [hour, "event_type", "product_id"], "event_count")
    order = score_desc_order("event_count", "product_id")
    return top_n_per_group(counts, ["hour_start", "event_type"], order, size).select(
        "hour_start", "event_type", "rank", "product_id", "event_count"
    )


def compute_decayed_scores(
    browse: DataFrame, half_life_seconds: int = HOUR
) -> DataFrame:
    """Compute each product's `hot_score` as the sum of exponentially decayed event weights.

    Age is measured from `as_of`, the latest event time overall. To scan the events only once,
    weights are first computed relative to the start of their period, then rescaled to `as_of`.
    """

    def decay_factor(timestamp: Column, reference_time: Column) -> Column:
        return F.pow(
            0.5, millis_between(timestamp, reference_time) / (half_life_seconds * 1000)
        )

    event_time = F.col("event_time")
    latest_time = F.col("newest")
    period_start = floor_time(event_time, _HALF_LIVES_PER_PERIOD * half_life_seconds)
    period_totals = materialize(
        product_events(browse)
        .groupBy("product_id", period_start.alias("period"))
        .agg(
            F.sum(decay_factor(event_time, period_start)).alias("weights"),
            F.count("*").alias("views"),
            F.max(event_time).alias("newest"),
        )
    )
    score_at_latest = F.col("weights") * decay_factor(F.col("period"), latest_time)
    return (
        period_totals.withColumn(
            "as_of", global_aggregate(period_totals, F.max(latest_time))
        )
        .groupBy("product_id")
        .agg(
            F.sum(score_at_latest * decay_factor(latest_time, F.col("as_of"))).alias(
                "hot_score"
            ),
            F.sum("views").alias("view_count"),
            F.max(latest_time).alias("last_event_time"),
            F.max("as_of").alias("as_of"),
        )
    )


@job
def category_view_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's browse event count and its percentage of the total."""
    return compute_category_shares(read_table(spark, data_dir, "browse_events"))


@job
def product_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products, with cumulative traffic shares to compare the head and the long tail."""
    return rank_by_popularity(read_table(spark, data_dir, "browse_events"))


@job
def daily_hot_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 products for each catalog category."""
    return rank_products_by_category(
        *read_tables(spark, data_dir, "browse_events", "product_catalog")
    )


@job
def hot_products_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top 10 products by views, clicks, cart additions and purchases."""
    return rank_products_by_event_type(read_table(spark, data_dir, "browse_events"))


@job
def decayed_hot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current product popularity using exponential decay with a one-hour half-life."""
    return compute_decayed_scores(read_table(spark, data_dir, "browse_events"))
