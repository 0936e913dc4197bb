"""Approximate keyword and product frequencies using sketches instead of per-key counters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.times import utc_date
from shopheat.jobs import job
from shopheat.operators.sketches import CountMinSketch
from shopheat.sinks.tables import replace_table
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_table, read_tables
from shopheat.storage.scratch import scratch_path

# The error of a frequent-items sketch with k counters is at most this factor * row count / k.
_FREQUENT_ITEMS_ERROR = 3.5


def find_heavy_hitter_keywords(
    search: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find keywords with at least `min_share` of a day's searches, using one sketch per day.

    Counts are accurate to within `max_error` times the daily total. There are no false negatives,
    but keywords with a share as low as `min_share - 2 * max_error` may be included.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("the error must be positive and less than half the share")
    max_items = math.ceil(1 / (min_share - 2 * max_error))
    num_counters = max(math.ceil(_FREQUENT_ITEMS_ERROR / max_error), max_items)
    top_keywords = F.call_function(
        "approx_top_k", "keyword", F.lit(max_items), F.lit(num_counters)
    )
    daily_summaries = (
        filter_valid_event_time(search.filter(F.col("keyword").isNotNull()))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(top_keywords.alias("leaders"), F.count("*").alias("day_total"))
    )
    keywords = daily_summaries.select(
        "event_date", F.inline("leaders").alias("keyword", "approx_count"), "day_total"
    )
    return keywords.filter(
        F.col("approx_count") >= (min_share - max_error) * F.col("day_total")
    )


@job
def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords with at least 0.5% of each day's searches, using bounded memory."""
    return find_heavy_hitter_keywords(read_table(spark, data_dir, "search_events"))


@job
def approx_product_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a count-min sketch of browse events and estimate each catalog product's frequency."""
    path = (
        f"{output_dir or scratch_path(spark, 'frequencies')}/product_frequency_sketch"
    )
    browse, catalog = read_tables(spark, data_dir, "browse_events", "product_catalog")
    count_min = CountMinSketch()
    valid_events = browse.filter(F.col("product_id").isNotNull())
    sketch = replace_table(count_min.summarize(valid_events, "product_id"), path)
    estimates = count_min.estimate(
        sketch, catalog.select("product_id"), "product_id", "approx_count"
    )
    return estimates.withColumn("total_events", count_min.row_count(sketch))
