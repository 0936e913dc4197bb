"""Detect individual users who generate enough of a product's events to distort its rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import utc_date
from shopheat.jobs import job
from shopheat.operators.ranking import score_desc_order, rank_all
from shopheat.sources.events import product_events
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize


def detect_traffic_inflation(
    browse_events: DataFrame, min_events: int = 10, min_share: float = 0.25
) -> DataFrame:
    """Return users with at least `min_events` and `min_share` of a product's daily events."""
    product_day_keys = ["event_date", "product_id"]
    events = product_events(browse_events).withColumn(
        "event_date", utc_date("event_time")
    )
    # A product below `min_events` can neither be inflated nor outrank one that is.
    counts = materialize(
        events.groupingSets(
            [product_day_keys, [*product_day_keys, "user_id"]],
            *product_day_keys,
            "user_id",
        )
        .agg(
            F.count("*").alias("events"), (F.grouping("user_id") == 1).alias("is_total")
        )
        .filter(F.col("events") >= min_events)
    )
    product_totals = counts.filter("is_total").select(
        *product_day_keys, F.col("events").alias("product_count")
    )
    ranked = rank_all(
        product_totals, score_desc_order("product_count", "product_id"), ["event_date"]
    )
    user_counts = counts.filter(is_non_empty("user_id")).withColumnRenamed(
        "events", "user_events"
    )
    candidates = user_counts.join(ranked, product_day_keys)
    user_events = F.col("user_events")
    product_count = F.col("product_count")
    return candidates.filter(user_events >= min_share * product_count).select(
        *product_day_keys,
        "user_id",
        user_events,
        product_count,
        (user_events / product_count).alias("user_share"),
        F.col("rank").alias("day_rank"),
    )


@job
def hot_list_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who generate at least 25% of a product's daily events, with its daily rank."""
    return detect_traffic_inflation(read_table(spark, data_dir, "browse_events"))
