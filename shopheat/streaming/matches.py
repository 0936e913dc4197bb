"""Stream-stream join of search and browse events to match searches with subsequent purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import MINUTE, millis_between, slot_index
from shopheat.jobs import job
from shopheat.sources.topics import stream_table
from shopheat.streaming.deployment import Deployment, RunningJob
from shopheat.streaming.windows import HOT_WINDOWING, Windowing, after_watermark

_SLOT_SECONDS = MINUTE


def start_purchase_matches(
    search_records: DataFrame,
    browse_records: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
    within_seconds: int = 10 * MINUTE,
) -> RunningJob:
    """Join each search to the same user's purchases in the following `within_seconds`.

    Matches are appended to `purchase_matches`. The join key is the user and the search's one-minute
    time slot. Purchases are rare, so they are exploded into every slot they could match. This
    reduces skew by spreading a high-volume user across tasks, and leaves few candidate pairs that
    fail the time range condition.
    """
    max_lag = F.lit(timedelta(seconds=within_seconds))
    has_user = is_non_empty("user_id")
    is_purchase = F.col("event_type") == "purchase"
    searches = (
        windowing.events(search_records, ["user_id", "keyword"])
        .withColumn("user_id", after_watermark(has_user, "user_id"))
        .filter(F.col("user_id").isNotNull())
        .select(
            F.col("partition_no").alias("search_partition"),
            F.col("record_offset").alias("search_offset"),
            "user_id",
            "keyword",
            F.col("event_time").alias("searched"),
            slot_index("event_time", _SLOT_SECONDS).alias("slot"),
        )
    )
    candidate_slots = F.sequence(
        slot_index(F.col("event_time") - max_lag, _SLOT_SECONDS),
        slot_index("event_time", _SLOT_SECONDS),
    )
    purchases = (
        windowing.events(browse_records, ["user_id", "product_id", "event_type"])
        .withColumn("user_id", after_watermark(has_user & is_purchase, "user_id"))
        .filter(F.col("user_id").isNotNull())
        .select(
            F.col("partition_no").alias("browse_partition"),
            F.col("record_offset").alias("browse_offset"),
            F.col("user_id").alias("buyer"),
            "product_id",
            F.col("event_time").alias("purchased"),
            F.explode(candidate_slots).alias("reachable_slot"),
        )
    )
    matches = searches.join(
        purchases,
        [
            F.col("user_id") == F.col("buyer"),
            F.col("slot") == F.col("reachable_slot"),
            F.col("purchased") >= F.col("searched"),
            F.col("purchased") <= F.col("searched") + max_lag,
        ],
    ).select(
        "search_partition",
        "search_offset",
        "browse_partition",
        "browse_offset",
        "user_id",
        "keyword",
        "product_id",
        millis_between("searched", "purchased").alias("lag_ms"),
    )
    return deployment.append_parquet("purchase_matches", matches)


@job
def stream_search_purchase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed searches with the same user's purchases in the following ten minutes."""
    search = stream_table(spark, data_dir, "search_topic")
    browse = stream_table(spark, data_dir, "browse_topic")
    return start_purchase_matches(search, browse, Deployment.one_off(spark)).finish()
