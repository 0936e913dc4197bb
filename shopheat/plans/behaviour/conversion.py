"""Conversion metrics: product funnels and search-to-purchase attribution."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import floor_div, is_non_empty, coalesce_zero
from shopheat.functions.times import DAY, MINUTE, slot_index
from shopheat.jobs import job
from shopheat.operators.counting import count_by, union_by_name, sum_by
from shopheat.operators.sequences import SLICE_SECONDS
from shopheat.schemas import EVENT_TYPES
from shopheat.sources.events import filter_valid_event_time, filter_user_product_events
from shopheat.sources.tables import read_table, read_tables

_FUNNEL_COUNT_COLUMNS = ("view_users", "click_users", "cart_users", "purchase_users")


def _compute_funnel_depth(browse: DataFrame) -> DataFrame:
    """Count the funnel steps each user completed, in order, for each product.

    Each minute of events for a user and product is reduced to a state transition table that maps
    the funnel depth before that minute to the depth after it. The tables are composed in time
    order, first within each day and then across days. A minute has at most one entry per
    millisecond and step, so array sizes are bounded regardless of event volume. Only the final
    array grows with the time range, by one entry per day.
    """
    num_steps = len(EVENT_TYPES)
    events = filter_user_product_events(
        browse.filter(F.col("event_type").isin(*EVENT_TYPES))
    )
    step = F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type")) - 1
    encoded_event = F.unix_millis("event_time") * num_steps + step

    def advance_funnel(depth: Column, encoded_event: Column) -> Column:
        return depth + (F.pmod(encoded_event, F.lit(num_steps)) == depth).cast("int")

    events_by_minute = events.groupBy(
        "user_id", "product_id", slot_index("event_time", MINUTE).alias("minute")
    ).agg(F.sort_array(F.collect_set(encoded_event)).alias("moments"))

    def build_transition_table(
        items: Column | str, merge: Callable[[Column, Column], Column]
    ) -> Column:
        end_depths = (
            F.aggregate(items, F.lit(depth), merge) for depth in range(num_steps + 1)
        )
        return F.array(*end_depths).alias("after")

    def compose_transitions(time_col: str) -> Column:
        tables = F.sort_array(F.collect_list(F.struct(time_col, "after")))
        return build_transition_table(
            tables, lambda depth, table: table["after"][depth]
        )

    group_keys = ["user_id", "product_id"]
    day = floor_div("minute", DAY // MINUTE).alias("day")
    return (
        events_by_minute.select(
            *group_keys, "minute", build_transition_table("moments", advance_funnel)
        )
        .groupBy(*group_keys, day)
        .agg(compose_transitions("minute"))
        .groupBy(*group_keys)
        .agg(compose_transitions("day")[0].alias("reached"))
    )


def compute_funnels(browse: DataFrame) -> DataFrame:
    """Count users at each ordered funnel step (view, click, cart, purchase) per viewed product."""
    depth = F.col("reached")
    user_counts = (
        F.count_if(depth > step).alias(name)
        for step, name in enumerate(_FUNNEL_COUNT_COLUMNS)
    )
    funnels = (
        _compute_funnel_depth(browse)
        .filter(depth > 0)
        .groupBy("product_id")
        .agg(*user_counts)
    )
    return funnels.withColumn(
        "conversion_rate", F.col("purchase_users") / F.col("view_users")
    )


def _attribute_purchases(
    searches: DataFrame, purchases: DataFrame, lookback_ms: int
) -> DataFrame:
    """Attribute each distinct purchase to the `keyword` of the user's most recent search.

    `copies` is the purchase's row count. Searches are partitioned by user and time slice.
    Purchases, which are rare, are replicated to every slice that overlaps their lookback window,
    and the latest matching search is kept.
    """
    millis = F.col("millis")
    keyword = F.col("keyword")
    event_keys = [
        "user_id",
        F.unix_millis("event_time").alias("millis"),
        "keyword",
        "product_id",
    ]
    events = union_by_name(
        searches.select("user_id", "event_time", "keyword"),
        purchases.select("user_id", "event_time", "product_id"),
    )
    is_purchase = keyword.isNull()
    slice_ms = SLICE_SECONDS * 1000
    lookback_start = F.when(is_purchase, millis - lookback_ms).otherwise(millis)
    slices = F.sequence(
        floor_div(lookback_start, slice_ms), floor_div(millis, slice_ms)
    )

    # The minimum struct is the latest search, with ties broken by ascending keyword.
    search = F.when(~is_purchase, F.struct((-millis).alias("minus_millis"), keyword))
    running_window = (
        Window.partitionBy("user_id", "slice")
        .orderBy(millis, is_purchase)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        count_by(events, event_keys, "copies")
        .withColumn("slice", F.explode(slices))
        .withColumn("search", F.min(search).over(running_window))
        .filter(is_purchase & (-F.col("search.minus_millis") >= lookback_start))
        .groupBy("user_id", millis, "product_id", "copies")
        .agg(F.min("search")["keyword"].alias("keyword"))
    )


def compute_last_search_attribution(
    search: DataFrame, browse: DataFrame, lookback_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Count purchases per keyword, attributing each to the last search in `lookback_seconds`."""
    searches = filter_valid_event_time(
        search.filter(is_non_empty("user_id") & is_non_empty("keyword"))
    )
    purchases = filter_valid_event_time(
        browse.filter(is_non_empty("user_id") & (F.col("event_type") == "purchase"))
    )
    attributed = _attribute_purchases(searches, purchases, lookback_seconds * 1000)
    purchase_counts = sum_by(attributed, ["keyword", "product_id"], "copies")
    sort_key = F.when(
        F.col("product_id").isNotNull(), F.struct(-F.col("copies"), "product_id")
    )
    sales = purchase_counts.groupBy("keyword").agg(
        F.sum("copies").alias("purchases"),
        F.min(sort_key)["product_id"].alias("top_product_id"),
    )
    search_counts = count_by(searches, ["keyword"], "search_count")
    return search_counts.join(sales, "keyword", "left").select(
        "keyword",
        "search_count",
        coalesce_zero("purchases").alias("purchase_count"),
        (coalesce_zero("purchases") / F.col("search_count")).alias(
            "purchases_per_search"
        ),
        "top_product_id",
    )


@job
def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's view-to-purchase funnel to show whether popular products convert."""
    return compute_funnels(read_table(spark, data_dir, "browse_events"))


@job
def keyword_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the user's last search to show which keywords drive sales."""
    return compute_last_search_attribution(
        *read_tables(spark, data_dir, "search_events", "browse_events")
    )
