"""Product co-occurrence and PageRank over product-to-product transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.functions.times import MINUTE, utc_date
from shopheat.jobs import job
from shopheat.operators.counting import count_by
from shopheat.operators.graph import page_rank
from shopheat.operators.ranking import score_desc_order, top_n_per_group
from shopheat.operators.sequences import compute_user_transitions
from shopheat.sources.events import filter_user_product_events
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize

# Users who browse more distinct products than this in a day are treated as bots.
BOT_BASKET_THRESHOLD = 100


def build_daily_baskets(
    events: DataFrame, bot_threshold: int = BOT_BASKET_THRESHOLD
) -> DataFrame:
    """Collect the sorted distinct `products` per user and day, excluding bot baskets.

    At most `bot_threshold + 1` products are collected per basket, which is enough to detect a bot.
    """
    basket_keys = ["user_id", "event_date"]
    items = events.select(
        "user_id", utc_date("event_time").alias("event_date"), "product_id"
    )
    return (
        top_n_per_group(
            items.distinct(), basket_keys, [F.asc("product_id")], bot_threshold + 1
        )
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .filter(F.size("products") <= bot_threshold)
        .select("products")
    )


def count_cooccurrences(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return the `basket_count` of each frequent (`product_id`, `related_product_id`) pair.

    Basket size is bounded, so the cost is linear in the number of baskets. Each pair is counted in
    one direction only, then mirrored after the `min_baskets` filter.
    """
    later_products = F.slice("products", F.col("position") + 2, F.size("products"))
    pairs = baskets.select(
        "products", F.posexplode("products").alias("position", "lesser")
    ).select("lesser", F.explode(later_products).alias("greater"))
    counts = count_by(pairs, ["lesser", "greater"], "basket_count")
    directed_pairs = (
        F.struct(
            F.col(left).alias("product_id"), F.col(right).alias("related_product_id")
        )
        for left, right in (("lesser", "greater"), ("greater", "lesser"))
    )
    frequent_pairs = counts.filter(F.col("basket_count") >= min_baskets)
    return frequent_pairs.select(F.inline(F.array(*directed_pairs)), "basket_count")


def find_related_products(
    browse: DataFrame, size: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return each product's top related products, ranked by daily basket co-occurrence."""
    pairs = count_cooccurrences(
        build_daily_baskets(filter_user_product_events(browse)), min_baskets
    )
    order = score_desc_order("basket_count", "related_product_id")
    return top_n_per_group(pairs, ["product_id"], order, size).select(
        "product_id", "rank", "related_product_id", "basket_count"
    )


def compute_transition_page_rank(
    browse: DataFrame,
    session_gap_seconds: int = 30 * MINUTE,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute product PageRank, with edges weighted by user transitions between products."""
    transitions = compute_user_transitions(
        filter_user_product_events(browse), "product_id", session_gap_seconds * 1000 - 1
    )
    transition_counts = materialize(
        count_by(transitions, ["source", "target"], "weight")
    )
    is_edge = F.col("source").isNotNull()
    nodes = transition_counts.groupBy(F.col("target").alias("node")).agg(
        coalesce_zero(F.sum(F.when(is_edge, F.col("weight")))).alias("in_weight")
    )
    scores = page_rank(nodes, transition_counts.filter(is_edge), iterations, damping)
    return scores.select(F.col("node").alias("product_id"), "score", "in_weight")


@job
def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often browsed with each product on the same day."""
    return find_related_products(read_table(spark, data_dir, "browse_events"))


@job
def product_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over browse transitions to gauge popularity beyond raw counts."""
    return compute_transition_page_rank(read_table(spark, data_dir, "browse_events"))
