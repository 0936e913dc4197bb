"""Personalized top-N recommendations of unseen products for every user.

A product's score for a user is its burst-capped share of all visitors, plus the strength of the
next-product rules that lead to it from the user's browsing history. Rules are mined from
consecutive visits, so training needs only one row per user and product. The top N is exact for this
score: a product without a matching rule can only qualify if it is among the user's most popular
unseen products, and all of those are scored too.

Each run tunes its hyperparameters by grid search, validating on the last training day. The
`variant` column identifies the combination, so the whole grid is evaluated in a single pass.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.times import DAY, HOUR, MINUTE, floor_time
from shopheat.jobs import job
from shopheat.operators.counting import (
    count_by,
    global_aggregate,
    union_by_name,
    sum_by,
)
from shopheat.operators.hot_keys import join_hot_keys
from shopheat.operators.ranges import explode_range
from shopheat.operators.ranking import (
    DEFAULT_TOP_N,
    score_desc_order,
    rank_all,
    top_n_per_group,
)
from shopheat.operators.sequences import compute_user_transitions
from shopheat.sources.events import filter_user_product_events
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize

# Only transitions within a single session are counted.
_MAX_TRANSITION_SECONDS = 30 * MINUTE
# The most popular products are hot join keys and are broadcast. A rule needs at least 1% of its
# source product's visitors, which limits each product to 100 rules.
_HEAD_SIZE = 1000
_MAX_RULES = 100

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


class Hyperparameters(NamedTuple):
    """Tunable parameters of the recommender.

    Attributes:
        burst_factor: Cap on a product's hourly visitors, as a multiple of its hourly baseline.
        min_users: Minimum support for a rule, in users who made the transition.
        prior: Smoothing term added to visitor counts and history lengths, to down-weight rules
            based on few visitors or applied to short histories.
    """

    burst_factor: int
    min_users: int
    prior: int


PARAM_GRID = tuple(
    itertools.starmap(Hyperparameters, itertools.product((2, 8), (2, 4), (3, 12)))
)


def _explode_param_grid(param_grid: Sequence[Hyperparameters]) -> Column:
    """Generate one row per combination, with its `variant` index and a column per parameter."""
    rows = (
        {"variant": index, **params._asdict()}
        for index, params in enumerate(param_grid)
    )
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def compute_capped_popularity(
    first_visits: DataFrame, param_grid: Sequence[Hyperparameters]
) -> DataFrame:
    """Compute `visitors`, `popularity` (burst-capped share) and `rank` per variant and product."""
    hourly = count_by(
        first_visits, ["product_id", floor_time("event_time", HOUR)], "users"
    )
    product_window = Window.partitionBy("product_id")
    off_peak_users = (
        F.sum("users").over(product_window) - F.max("users").over(product_window) + 1
    )
    capped_users = F.least("users", F.col("burst_factor") * F.col("usual"))
    products = materialize(
        hourly.withColumn("usual", off_peak_users / F.count("*").over(product_window))
        .select("*", _explode_param_grid(param_grid))
        .groupBy("variant", "product_id")
        .agg(
            F.sum("users").alias("visitors"),
            F.round(F.sum(capped_users), 6).alias("steady"),
        )
    )
    totals = F.broadcast(sum_by(products, ["variant"], "steady", "total"))
    with_totals = products.join(totals, "variant")
    ranked = rank_all(
        with_totals, score_desc_order("steady", "product_id"), ["variant"]
    )
    popularity = (F.col("steady") / F.col("total")).alias("popularity")
    return ranked.select("variant", "product_id", "visitors", popularity, "rank")


def mine_next_product_rules(
    first_visits: DataFrame, products: DataFrame, param_grid: Sequence[Hyperparameters]
) -> DataFrame:
    """Mine `source` -> `product_id` rules, with their `strength` and the target's `popularity`."""
    transitions = compute_user_transitions(
        first_visits, "product_id", _MAX_TRANSITION_SECONDS * 1000
    ).dropna(subset="source")
    users = F.col("users")
    visitors = F.col("visitors")
    sources = products.select("variant", F.col("product_id").alias("source"), visitors)
    return (
        count_by(transitions, ["source", F.col("target").alias("product_id")], "users")
        .select("*", _explode_param_grid(param_grid))
        .filter(users >= F.col("min_users"))
        .join(sources, ["variant", "source"])
        .filter(users * _MAX_RULES >= visitors)
        .join(
            products.select("variant", "product_id", "popularity"),
            ["variant", "product_id"],
        )
        .withColumn("strength", users / (visitors + F.col("prior")))
        .select("variant", "source", "product_id", "strength", "popularity", "prior")
    )


def recommend(
    first_visits: DataFrame,
    param_grid: Sequence[Hyperparameters],
    size: int = DEFAULT_TOP_N,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend the top unseen products for `users`, or for all users by default.

    `first_visits` has one row per user and product, with its `event_time`, and is read many times.
    Returns the columns `variant`, `user_id`, `rank` and `product_id`.
    """
    products = materialize(compute_capped_popularity(first_visits, param_grid))
    rules = materialize(mine_next_product_rules(first_visits, products, param_grid))
    user_visits = (
        first_visits if users is None else first_visits.join(users, "user_id", "semi")
    )
    history_lengths = materialize(count_by(user_visits, ["user_id"], "history"))

    hot_keys = products.filter(F.col("rank") <= _HEAD_SIZE).withColumnRenamed(
        "product_id", "source"
    )
    ranks = explode_range(history_lengths, F.lit(1), F.col("history") + size, "rank")
    popular_candidates = join_hot_keys(ranks, products, "rank", hot_keys).withColumn(
        "boost", F.lit(0.0)
    )
    browsed = first_visits.select(*_USER_PRODUCT_KEYS).join(history_lengths, "user_id")
    sources = browsed.withColumnRenamed("product_id", "source")
    rule_candidates = join_hot_keys(sources, rules, "source", hot_keys)
    rule_candidates = rule_candidates.withColumn(
        "boost", F.expr("strength / (history + prior)")
    )
    seen = browsed.select(
        *_USER_PRODUCT_KEYS,
        _explode_param_grid(param_grid),
        F.lit(True).alias("is_seen")
    )

    score = F.max("popularity") + F.round(F.sum("boost"), 12)
    unseen = (
        union_by_name(popular_candidates, rule_candidates, seen)
        .groupBy("variant", *_USER_PRODUCT_KEYS)
        .agg(F.when(F.count("is_seen") == 0, score).alias("score"))
        .dropna(subset="score")
    )
    recommendations = top_n_per_group(
        unseen, ["variant", "user_id"], score_desc_order("score", "product_id"), size
    )
    return recommendations.select("variant", "user_id", "rank", "product_id")


def _split_off_last_day(
    visits: DataFrame, time_col: str
) -> tuple[DataFrame, DataFrame]:
    is_earlier = F.col("event_time") < global_aggregate(
        visits, floor_time(F.max(time_col), DAY)
    )
    flagged = materialize(
        visits.select(*_USER_PRODUCT_KEYS, "event_time", is_earlier.alias("is_earlier"))
    )
    return flagged.filter("is_earlier"), flagged.filter("NOT is_earlier")


def tune_hyperparameters(
    first_visits: DataFrame,
    param_grid: Sequence[Hyperparameters] = PARAM_GRID,
    size: int = DEFAULT_TOP_N,
) -> Hyperparameters:
    """Return the hyperparameters with the most hits on the last day, breaking ties by grid order."""
    training, validation = _split_off_last_day(first_visits, "event_time")
    recommendations = recommend(
        training, param_grid, size, validation.select("user_id")
    )
    hits = dict(
        count_by(
            recommendations.join(validation, _USER_PRODUCT_KEYS, "semi"),
            ["variant"],
            "hits",
        ).collect()
    )
    return param_grid[
        max(range(len(param_grid)), key=lambda variant: hits.get(variant, 0))
    ]


def recommend_for_last_day(
    browse: DataFrame, size: int = DEFAULT_TOP_N, params: Hyperparameters | None = None
) -> DataFrame:
    """Build recommendations from all but the last day. `is_hit` flags those visited on that day."""
    visits = materialize(
        filter_user_product_events(browse)
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.min("event_time").alias("event_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    training, holdout = _split_off_last_day(visits, "last_time")
    recommendations = recommend(
        training, [params or tune_hyperparameters(training, size=size)], size
    )
    labeled = recommendations.join(
        holdout.select(*_USER_PRODUCT_KEYS, F.lit(True).alias("is_hit")),
        _USER_PRODUCT_KEYS,
        "left",
    )
    return labeled.fillna({"is_hit": False}).select(
        "user_id", "rank", "product_id", "is_hit"
    )


@job
def personal_hot_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen products per user and evaluate them against the last day."""
    return recommend_for_last_day(read_table(spark, data_dir, "browse_events"))
