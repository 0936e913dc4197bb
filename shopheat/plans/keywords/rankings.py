"""Top-N keyword rankings per window, per platform and per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.text import distinct_terms
from shopheat.functions.times import utc_date
from shopheat.jobs import job
from shopheat.operators.counting import (
    count_by,
    null_safe_join,
    global_aggregate,
    sum_by,
)
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order, top_n_per_group
from shopheat.operators.windows import HOT_WINDOWS, build_window_hot_lists
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_table, read_tables


def _count_daily_searches(search: DataFrame) -> DataFrame:
    event_date = utc_date("event_time").alias("event_date")
    return count_by(
        filter_valid_event_time(search.filter(is_non_empty("keyword"))),
        [event_date, "keyword"],
        "search_count",
    )


def rank_keywords_by_platform(
    search: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each platform's top keywords. `lift` is platform share divided by overall share."""
    counts = count_by(search, ["platform", "keyword"], "search_count")
    top_keywords = top_n_per_group(
        counts, ["platform"], score_desc_order("search_count", "keyword"), size
    )
    for join_key, total_col in (
        ("keyword", "overall_count"),
        ("platform", "platform_count"),
    ):
        top_keywords = null_safe_join(
            top_keywords,
            sum_by(counts, [join_key], "search_count", total_col),
            [join_key],
        )
    platform_share = F.col("search_count") / F.col("platform_count")
    overall_share = F.col("overall_count") / global_aggregate(search, F.count("*"))
    return top_keywords.select(
        "platform",
        "rank",
        "keyword",
        "search_count",
        "overall_count",
        platform_share.alias("search_share"),
        (platform_share / overall_share).alias("lift"),
    )


def rank_daily_terms(search: DataFrame, size: int = 100) -> DataFrame:
    """Return each day's most searched lowercase terms, counting a term once per search."""
    terms = _count_daily_searches(search).withColumn(
        "term", F.explode(distinct_terms("keyword"))
    )
    counts = sum_by(terms, ["event_date", "term"], "search_count")
    top_terms = top_n_per_group(
        counts, ["event_date"], score_desc_order("search_count", "term"), size
    )
    return top_terms.select("event_date", "rank", "term", "search_count")


def rank_daily_trending_keywords(
    search: DataFrame, catalog: DataFrame, size: int = 20
) -> DataFrame:
    """Rank each day's keywords by search count increase over the previous calendar day."""
    keyword_window = Window.partitionBy("keyword").orderBy("event_date")
    gap_days = F.datediff("event_date", F.lag("event_date").over(keyword_window)) - 1
    previous_count = F.when(
        gap_days == 0, F.lag("search_count").over(keyword_window)
    ).otherwise(0)
    gains = (
        _count_daily_searches(search)
        .withColumns({"previous_count": previous_count, "is_new": gap_days.isNull()})
        .withColumn("gain", F.col("search_count") - F.col("previous_count"))
        .filter(F.col("gain") > 0)
    )
    top_keywords = top_n_per_group(
        gains, ["event_date"], score_desc_order("gain", "keyword"), size
    )
    catalog_keywords = catalog.select("keyword", F.lit(True).alias("listed"))
    return top_keywords.join(catalog_keywords, "keyword", "left").select(
        "event_date",
        "rank",
        "keyword",
        "search_count",
        "previous_count",
        "gain",
        "is_new",
        F.col("listed").isNotNull().alias("is_listed"),
    )


@job
def top_keywords_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords for every five-minute window in the search history."""
    events = filter_valid_event_time(read_table(spark, data_dir, "search_events"))
    rankings = build_window_hot_lists(events, ["keyword"], "search_count")
    return rankings.select(*HOT_WINDOWS.bounds(), "rank", "keyword", "search_count")


@job
def hot_keywords_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's top 10 keywords with their lift relative to all platforms."""
    return rank_keywords_by_platform(read_table(spark, data_dir, "search_events"))


@job
def hot_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 most searched individual terms."""
    return rank_daily_terms(read_table(spark, data_dir, "search_events"))


@job
def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 trending keywords, flagged if new or missing from the catalog."""
    return rank_daily_trending_keywords(
        *read_tables(spark, data_dir, "search_events", "keyword_catalog")
    )
