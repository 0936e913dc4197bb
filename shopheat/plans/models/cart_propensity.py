"""Predict the probability that a cart addition converts to a purchase.

The model is logistic, with one effect per category, product and user. Each set of effects is fitted
with one L2-regularized Newton step on the residuals of the previous sets. This takes one
aggregation per set, and the effects stay in DataFrames regardless of the number of users.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    slot_index,
)
from shopheat.jobs import job
from shopheat.operators.counting import null_safe_join, global_aggregate
from shopheat.sources.events import filter_user_product_events
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize

# L2 penalty that shrinks each set of effects towards 0, listed in fitting order.
_L2_PENALTIES = {"category": 2, "product_id": 20, "user_id": 4}


def label_cart_additions(events: DataFrame, horizon_seconds: int) -> DataFrame:
    """Deduplicate cart additions and label whether each was `purchased` within `horizon_seconds`.

    Time slots are as long as the horizon, so only the last purchase in the cart addition's slot
    and the first purchase in the next slot need to be checked.
    """
    user_product_keys = ["user_id", "product_id"]
    slot = F.col("slot")
    events = events.withColumn("slot", slot_index("event_time", horizon_seconds))
    carts = (
        events.filter(F.col("event_type") == "add_cart")
        .groupBy(*user_product_keys, slot, F.col("event_time").alias("cart_time"))
        .agg(F.max("category").alias("category"))
    )
    purchases = (
        events.filter(F.col("event_type") == "purchase")
        .withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*user_product_keys, (slot - F.col("slots_ahead")).alias("slot"))
        .agg(
            F.max(F.when(F.col("slots_ahead") == 0, F.col("event_time"))).alias(
                "last_in_own"
            ),
            F.min(F.when(F.col("slots_ahead") == 1, F.col("event_time"))).alias(
                "first_in_next"
            ),
        )
    )
    is_purchased = (F.col("last_in_own") >= F.col("cart_time")) | (
        millis_between("cart_time", "first_in_next") <= horizon_seconds * 1000
    )
    return carts.join(purchases, [*user_product_keys, "slot"], "left").select(
        *user_product_keys,
        "category",
        "cart_time",
        F.coalesce(is_purchased, F.lit(False)).alias("purchased")
    )


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))


def _add_effects(carts: DataFrame, key: str, l2_penalty: float) -> DataFrame:
    """Add a fitted effect per key to `log_odds`. The join includes `hour` to reduce key skew."""
    probability = _probability()
    is_training = F.col("is_training")
    residual = F.col("purchased").cast("double") - probability
    hourly_stats = carts.groupBy(key, "hour").agg(
        F.sum(F.when(is_training, residual)).alias("residual"),
        F.sum(F.when(is_training, probability * (1 - probability))).alias("curvature"),
    )
    key_window = Window.partitionBy(key)
    newton_step = F.sum("residual").over(key_window) / (
        F.sum("curvature").over(key_window) + l2_penalty
    )
    effects = materialize(hourly_stats.select(key, "hour", newton_step.alias("effect")))
    joined = null_safe_join(carts, effects, [key, "hour"], "left")
    return joined.withColumn(
        "log_odds", F.col("log_odds") + coalesce_zero("effect")
    ).drop("effect")


def score_last_day(
    browse_df: DataFrame, horizon_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Score the last day's cart additions with a model trained only on earlier days."""
    events = filter_user_product_events(browse_df)
    last_day_start = global_aggregate(events, floor_time(F.max("event_time"), DAY))
    split_flags = {
        "is_test": F.col("cart_time") >= last_day_start,
        "is_training": millis_between("cart_time", last_day_start)
        > horizon_seconds * 1000,
    }
    carts = materialize(
        label_cart_additions(events, horizon_seconds).withColumns(split_flags)
    )
    smoothed_odds = (F.count_if("purchased") + 1) / (
        F.count_if(~F.col("purchased")) + 1
    )
    base_log_odds = carts.filter("is_training").agg(F.ln(smoothed_odds)).first()[0]
    carts = carts.withColumn("log_odds", F.lit(base_log_odds))
    carts = carts.withColumn("hour", slot_index("cart_time", HOUR))
    for key, l2_penalty in _L2_PENALTIES.items():
        carts = _add_effects(carts, key, l2_penalty)
    return carts.filter("is_test").select(
        "user_id",
        "product_id",
        "cart_time",
        "purchased",
        _probability().alias("probability"),
    )


@job
def cart_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-minute purchase probability for each of the last day's cart additions."""
    return score_last_day(read_table(spark, data_dir, "browse_events"))
