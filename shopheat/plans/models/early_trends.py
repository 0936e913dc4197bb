"""Predict which products will enter the next hot list from their recent views and searches."""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty, coalesce_zero
from shopheat.functions.text import distinct_terms
from shopheat.functions.times import DAY, MINUTE, slot_index, slot_start
from shopheat.jobs import job
from shopheat.operators.counting import count_by, sum_by
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order, top_n_per_group
from shopheat.sources.events import product_events, filter_valid_event_time
from shopheat.sources.tables import read_tables
from shopheat.storage.scratch import materialize

SLOT_SECONDS = 5 * MINUTE

_PRODUCT_SLOT = ["product_id", "slot"]
_FEATURES = (
    "view_count",
    "last_minute_views",
    "views_before",
    "past_hour_views",
    "past_day_views",
    "search_count",
    "searches_before",
    "views_to_be_listed",
)


def _trailing_sum(value_col: str, key: str, num_slots: int) -> Column:
    """Sum `value_col` per key over the preceding `num_slots` slots, excluding the current one."""
    prior_window = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expired_window = prior_window.rangeBetween(
        Window.unboundedPreceding, -num_slots - 1
    )
    return coalesce_zero(F.sum(value_col).over(prior_window)) - coalesce_zero(
        F.sum(value_col).over(expired_window)
    )


def _build_view_features(browse_df: DataFrame) -> DataFrame:
    second_in_slot = F.pmod(F.unix_seconds("event_time"), F.lit(SLOT_SECONDS))
    views_by_name = (
        product_events(browse_df)
        .groupBy(
            "product_id",
            slot_index("event_time", SLOT_SECONDS).alias("slot"),
            "product_name",
        )
        .agg(
            F.count("*").alias("views"),
            F.count_if(second_in_slot >= SLOT_SECONDS - MINUTE).alias("last_minute"),
        )
    )
    views = (
        views_by_name.repartition("product_id")
        .groupBy(*_PRODUCT_SLOT)
        .agg(
            F.sum("views").alias("view_count"),
            F.sum("last_minute").alias("last_minute_views"),
            F.max(F.struct("views", "product_name"))["product_name"].alias(
                "product_name"
            ),
        )
    )
    lookback_slots = {
        "views_before": 1,
        "past_hour_views": 12,
        "past_day_views": DAY // SLOT_SECONDS,
    }
    return views.withColumns(
        {
            name: _trailing_sum("view_count", "product_id", num_slots)
            for name, num_slots in lookback_slots.items()
        }
    )


def _with_search_interest(views: DataFrame, search_df: DataFrame) -> DataFrame:
    """Replace `product_name` with its terms' max search counts in the current and previous slot."""
    slot = slot_index("event_time", SLOT_SECONDS).alias("slot")
    keywords = count_by(
        filter_valid_event_time(search_df.filter(is_non_empty("keyword"))),
        [slot, "keyword"],
        "searches",
    )
    terms = keywords.withColumn("term", F.explode(distinct_terms("keyword")))
    terms = sum_by(terms, ["term", "slot"], "searches", "search_count")
    terms = terms.withColumn(
        "searches_before", _trailing_sum("search_count", "term", 1)
    )
    return (
        views.withColumn("term", F.explode_outer(distinct_terms("product_name")))
        .join(terms, ["term", "slot"], "left")
        .groupBy(*views.drop("product_name").columns)
        .agg(
            *(
                coalesce_zero(F.max(name)).alias(name)
                for name in ("search_count", "searches_before")
            )
        )
    )


def build_trend_examples(
    browse_df: DataFrame, search_df: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build a labeled example for each product viewed in each slot.

    `is_listed` and `entered` flag membership in the current and next hot list, respectively.
    Features use no events after the end of the slot.
    """
    views = materialize(_build_view_features(browse_df))
    hot_lists = top_n_per_group(
        views, ["slot"], score_desc_order("view_count", "product_id"), size
    )
    is_next_slot = F.col("slots_ahead") == 1
    hot_lists = (
        hot_lists.withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy((F.col("slot") - F.col("slots_ahead")).alias("slot"))
        .agg(
            F.collect_list(F.when(~is_next_slot, F.col("product_id"))).alias("list"),
            F.collect_list(F.when(is_next_slot, F.col("product_id"))).alias(
                "next_list"
            ),
            F.min(F.when(~is_next_slot, F.col("view_count"))).alias(
                "views_to_be_listed"
            ),
        )
    )

    def contains_product(list_col: str) -> Column:
        return F.coalesce(F.array_contains(list_col, F.col("product_id")), F.lit(False))

    return (
        _with_search_interest(views, search_df)
        .join(hot_lists, "slot", "left")
        .withColumns(
            {
                "is_listed": contains_product("list"),
                "entered": contains_product("next_list"),
            }
        )
        .drop("list", "next_list")
    )


def _with_probability(
    train_df: DataFrame, test_df: DataFrame, max_iterations: int
) -> DataFrame:
    """Score with logistic regression, or the smoothed base rate if `train_df` lacks a class."""
    positive_count, total_count = train_df.agg(
        F.count_if("entered"), F.count("*")
    ).first()
    if positive_count in (0, total_count):
        return test_df.withColumn(
            "probability", F.lit((positive_count + 1) / (total_count + 2))
        )
    features = [F.log1p(name) for name in _FEATURES]
    # Most products have the same few small counts, so collapse duplicates into weighted examples.
    weighted_examples = materialize(
        count_by(train_df, [*_FEATURES, "entered"], "copies")
    ).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("entered").cast("double").alias("label"),
        "copies",
    )
    estimator = LogisticRegression(weightCol="copies", regParam=1e-4, tol=1e-4)
    model = estimator.setMaxIter(max_iterations).fit(weighted_examples)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the model did not converge in {max_iterations} iterations", stacklevel=3
        )
    linear_terms = zip(model.coefficients.tolist(), features, strict=True)
    log_odds = (
        sum(coefficient * feature for coefficient, feature in linear_terms)
        + model.intercept
    )
    return test_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def predict_last_day(
    browse_df: DataFrame,
    search_df: DataFrame,
    size: int = DEFAULT_TOP_N,
    max_iterations: int = 100,
) -> DataFrame:
    """Score the last day's products outside the hot list with a model trained on earlier days.

    `entered` is null in the last slot, whose outcome is not yet known. Warns if training reaches
    `max_iterations`.
    """
    slot = F.col("slot")
    examples = materialize(build_trend_examples(browse_df, search_df, size))
    last_slot = examples.agg(coalesce_zero(F.max(slot))).first()[0]
    day_start_slot = last_slot - last_slot % (DAY // SLOT_SECONDS)
    candidates = examples.filter(~F.col("is_listed"))
    predictions = _with_probability(
        candidates.filter(slot + 1 < day_start_slot),
        candidates.filter(slot >= day_start_slot),
        max_iterations,
    )
    return predictions.select(
        slot_start(slot, SLOT_SECONDS).alias("slot_start"),
        "product_id",
        "view_count",
        "search_count",
        "probability",
        F.when(slot < last_slot, F.col("entered")).alias("entered"),
    )


@job
def early_trend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's top 10 entry probability for every 5-minute slot of the last day."""
    return predict_last_day(
        *read_tables(spark, data_dir, "browse_events", "search_events")
    )
