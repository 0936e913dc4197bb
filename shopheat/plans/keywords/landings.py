"""Landing products per keyword, for displaying popular searches alongside their products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.times import MINUTE
from shopheat.jobs import job
from shopheat.operators.counting import union_by_name
from shopheat.operators.ranking import score_desc_order, top_n_per_group
from shopheat.operators.sequences import compute_user_transitions
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_tables


def rank_landing_products(
    search: DataFrame,
    browse: DataFrame,
    max_gap_seconds: int = 5 * MINUTE,
    size: int = 3,
) -> DataFrame:
    """Rank products per keyword by distinct users who browsed them directly after the search.

    A search is ordered before a browse event with the same millisecond timestamp.
    """

    def to_steps(events: DataFrame, key_col: str, is_product: bool) -> DataFrame:
        step = F.struct(
            F.lit(is_product).alias("is_product"), F.col(key_col).alias("name")
        )
        valid_events = filter_valid_event_time(
            events.filter(is_non_empty("user_id") & is_non_empty(key_col))
        )
        return valid_events.select("user_id", "event_time", step.alias("step"))

    steps = union_by_name(
        to_steps(search, "keyword", False), to_steps(browse, "product_id", True)
    )
    landing_counts = (
        compute_user_transitions(steps, "step", max_gap_seconds * 1000)
        .filter(~F.col("source.is_product") & F.col("target.is_product"))
        .groupBy(
            F.col("source.name").alias("keyword"),
            F.col("target.name").alias("product_id"),
        )
        .agg(F.count_distinct("user_id").alias("user_count"))
    )
    top_products = top_n_per_group(
        landing_counts, ["keyword"], score_desc_order("user_count", "product_id"), size
    )
    return top_products.select("keyword", "rank", "product_id", "user_count")


@job
def keyword_landing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products that users open directly after searching for each keyword."""
    return rank_landing_products(
        *read_tables(spark, data_dir, "search_events", "browse_events")
    )
