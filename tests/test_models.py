"""Model tests using brute-force references, held-out days, and sparse or empty datasets."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopheat.plans.behaviour.related_products import product_transition_rank
from shopheat.plans.models.cart_propensity import (
    cart_purchase_propensity,
    score_last_day,
)
from shopheat.plans.models.daily_shapes import (
    cluster_hourly_profiles,
    trend_shape_clusters,
)
from shopheat.plans.models.demand import category_demand_forecast, forecast_last_day
from shopheat.plans.models.early_trends import (
    early_trend_prediction,
    predict_last_day,
    build_trend_examples,
)
from shopheat.plans.models.personal_lists import (
    personal_hot_lists,
    recommend_for_last_day,
)
from shopheat.sources.tables import read_table, read_tables
from tests.compare import (
    query_rows,
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
)
from tests.tables import event, make_df
from tests.test_operators import reference_page_rank


@pytest.fixture(params=["awkward_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_enough_data(data_dir, large_dir):
    return data_dir == large_dir


VALID_EVENTS_CTE = "used AS (FROM browsed WHERE product_id NOTNULL AND user_id <> '')"
LAST_DAY_SQL = "(SELECT max(event_time)::DATE FROM used)"


def test_transition_rank_matches_reference_page_rank(spark, data_dir):
    event_pairs = query_rows(
        data_dir,
        f"""WITH {VALID_EVENTS_CTE}
            SELECT product_id, lead(product_id) OVER path,
                   lead(event_time) OVER path < event_time + INTERVAL 30 MINUTE
            FROM used WINDOW path AS (PARTITION BY user_id ORDER BY event_time, product_id)""",
    )
    nodes = {source for source, _, _ in event_pairs}
    transitions = [
        (source, target)
        for source, target, within_gap in event_pairs
        if within_gap and source != target
    ]
    incoming_counts = Counter(target for _, target in transitions)
    scores = reference_page_rank(nodes, Counter(transitions), 20) if nodes else []
    expected = [(node, score, incoming_counts[node]) for node, score in scores]
    assert_same_rows(
        collect_sorted_rows(product_transition_rank(spark, data_dir)), expected
    )


def test_clusters_are_a_k_means_solution(spark, data_dir):
    product_hours = query_rows(
        data_dir,
        """SELECT product_id, list(hour(event_time)) FROM browsed WHERE product_id NOTNULL
           GROUP BY product_id HAVING count(*) >= 20""",
    )
    rows = collect_sorted_rows(trend_shape_clusters(spark, data_dir))
    hourly_counts = np.array(
        [np.bincount(hours, minlength=24) for _, hours in product_hours]
    )
    assert [row[:3] for row in rows] == [
        (product, counts.sum(), counts.argmax())
        for (product, _), counts in zip(product_hours, hourly_counts)
    ]
    if rows:
        profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
        cluster_ids = np.array([row[3] for row in rows])
        assert set(cluster_ids) == {0, 1, 2, 3}
        centroids = np.array(
            [
                profiles[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in range(4)
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert [row[4] for row in rows] == pytest.approx(
            distances[np.arange(len(rows)), cluster_ids]
        )
        assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, shapes):
    hours = [0] * 60 + list(range(shapes))
    events = [
        event(make_timestamp(f"0{hour}:00:00"), product_id=str(product_id))
        for product_id, hour in enumerate(hours)
    ]
    clustered_df = cluster_hourly_profiles(
        make_df(spark, events, "browse_events"), min_events=1
    )
    clusters = collect_sorted_rows(
        clustered_df.select("cluster_id", "peak_hour", "distance").distinct()
    )
    assert [(row[0], row[2]) for row in clusters] == [
        (cluster_id, 0) for cluster_id in range(shapes)
    ]


def test_forecast_outperforms_flat_baseline(spark, data_dir, has_enough_data):
    expected = query_rows(
        data_dir,
        """WITH used AS (
               SELECT *, date_trunc('hour', max(event_time) OVER ()) - INTERVAL 24 HOUR AS cut_off
               FROM browsed WHERE category NOTNULL
           )
           SELECT category, cut_off + to_hours(ahead) AS hour_start,
                  count(*) FILTER (date_trunc('hour', event_time) = cut_off + to_hours(ahead)),
                  count(*) FILTER (
                      event_time >= cut_off - INTERVAL 1 DAY AND event_time < cut_off
                  ) / 24
           FROM (SELECT category, event_time, cut_off, unnest(range(24)) AS ahead FROM used)
           GROUP BY category, cut_off, ahead HAVING min(event_time) < cut_off""",
    )
    rows = collect_sorted_rows(category_demand_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in rows)
    if has_enough_data:
        actual, baseline, forecast = np.array([row[2:] for row in rows]).T
        assert np.abs(forecast - actual).sum() <= 0.6 * np.abs(baseline - actual).sum()


def test_forecast_ignores_spikes_and_events_after_cutoff(spark):
    hours = [*range(73), *range(73), *[30] * 50, *[60] * 500]
    events = [
        event(make_timestamp("00:00:00") + timedelta(hours=hour), category="Home")
        for hour in hours
    ]
    forecast_df = forecast_last_day(make_df(spark, events, "browse_events")).select(
        "forecast_count"
    )
    assert collect_sorted_rows(forecast_df) == [(2.0,)] * 24


def test_forecast_learns_daily_seasonality_from_history_of_any_age(spark):
    hourly_counts = [5 if hour < 6 else 100 for hour in range(24)]
    hours = [hour for hour in range(48) for _ in range(hourly_counts[hour % 24])]
    timestamps = [
        make_timestamp("00:00:00") + timedelta(hours=hour) for hour in [*hours, 24 * 30]
    ]
    events = [
        event(timestamp, category="Home")
        for timestamp in [*timestamps, make_timestamp("03:00:00").replace(year=2010)]
    ]
    rows = collect_sorted_rows(
        forecast_last_day(make_df(spark, events, "browse_events"))
    )
    assert [row[-1] for row in rows] == hourly_counts


def test_models_warn_when_not_converged_within_max_iterations(spark, medium_dir):
    tables = read_tables(spark, medium_dir, "browse_events", "search_events")
    with pytest.warns(UserWarning, match="k-means did not converge"):
        cluster_hourly_profiles(tables[0], max_iterations=1)
    with pytest.warns(UserWarning, match="model did not converge"):
        predict_last_day(*tables, max_iterations=1)


def test_cart_propensity_outperforms_base_rate(spark, data_dir, has_enough_data):
    carts = query_rows(
        data_dir,
        f"""WITH {VALID_EVENTS_CTE}
            SELECT DISTINCT user_id, product_id, event_time, EXISTS (
                       FROM used AS later
                       WHERE later.event_type = 'purchase' AND later.user_id = cart.user_id
                         AND later.product_id = cart.product_id AND later.event_time
                             BETWEEN cart.event_time AND cart.event_time + INTERVAL 30 MINUTE
                   ), event_time >= {LAST_DAY_SQL}
            FROM used AS cart WHERE event_type = 'add_cart'""",
    )
    rows = collect_sorted_rows(cart_purchase_propensity(spark, data_dir))
    assert [row[:4] for row in rows] == [cart[:4] for cart in carts if cart[4]]
    assert all(0 <= row[4] <= 1 for row in rows)
    if has_enough_data:
        training_base_rate = np.mean([cart[3] for cart in carts if not cart[4]])
        purchased, probability = np.array([row[3:] for row in rows], dtype=float).T
        baseline_brier_score = np.mean((training_base_rate - purchased) ** 2)
        assert np.mean((probability - purchased) ** 2) <= 0.9 * baseline_brier_score


def test_models_outperform_baselines_on_medium_dataset(spark, medium_dir):
    forecasts = collect_sorted_rows(category_demand_forecast(spark, medium_dir))
    actual, baseline, forecast = np.array([row[2:] for row in forecasts]).T
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()
    carts = collect_sorted_rows(cart_purchase_propensity(spark, medium_dir))
    purchased, probability = np.array([row[3:] for row in carts], dtype=float).T
    assert np.mean((probability - purchased) ** 2) <= 0.97 * purchased.var()


def last_date(data_dir):
    return str(
        query_rows(data_dir, f"WITH {VALID_EVENTS_CTE} SELECT {LAST_DAY_SQL}")[0][0]
    )


def test_cart_propensity_has_no_label_leakage(spark, small_dir):
    browse_df = read_table(spark, small_dir, "browse_events")
    masked_df = browse_df.filter(
        (F.col("event_timestamp") < last_date(small_dir))
        | (F.col("event_type") == "add_cart")
    )
    scores = [
        collect_sorted_rows(score_last_day(events_df).drop("purchased"))
        for events_df in (browse_df, masked_df)
    ]
    assert scores[0]
    assert_same_rows(*scores)


def test_recommendations_are_complete_and_outperform_popularity_baseline(
    spark, data_dir, has_enough_data
):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    interactions_sql = f"WITH {VALID_EVENTS_CTE} SELECT DISTINCT user_id, product_id, event_time >= {LAST_DAY_SQL} FROM used"
    for user, product, is_held_out in query_rows(data_dir, interactions_sql):
        (held_out if is_held_out else seen)[user].add(product)
    user_counts = Counter(product for products in seen.values() for product in products)
    recommendations = defaultdict(list)
    for user, rank, product, is_hit in collect_sorted_rows(
        personal_hot_lists(spark, data_dir)
    ):
        assert (
            product in user_counts
            and product not in seen[user]
            and product not in recommendations[user]
        )
        recommendations[user].append(product)
        assert rank == len(recommendations[user]) and is_hit == (
            product in held_out[user]
        )
    assert all(
        len(recommendations[user]) == min(10, len(user_counts) - len(seen[user]))
        for user in seen
    )
    if has_enough_data:
        popular_products = sorted(
            user_counts, key=lambda product: (-user_counts[product], product)
        )

        def recommend_popular(user):
            return [
                candidate
                for candidate in popular_products[: 10 + len(seen[user])]
                if candidate not in seen[user]
            ][:10]

        hits = sum(
            len(held_out[user].intersection(recommendations[user])) for user in seen
        )
        baseline_hits = sum(
            len(held_out[user].intersection(recommend_popular(user))) for user in seen
        )
        assert hits > 1.1 * baseline_hits


def test_co_viewed_product_ranks_above_more_popular_product(spark):
    baskets = [["popular", f"other {i}"] for i in range(6)] + [["tent", "pegs"]] * 5
    baskets += [[f"left {i}", f"right {i}"] for i in range(40)] + [["tent"]]
    events = [
        event(
            make_timestamp(f"{user % 24:02d}:0{minute}:00"),
            user_id=str(user),
            product_id=product,
        )
        for user, basket in enumerate(baskets)
        for minute, product in enumerate(basket)
    ]
    events.append(
        event(make_timestamp("09:00:00", day=2), user_id="51", product_id="pegs")
    )
    recommendations_df = recommend_for_last_day(
        make_df(spark, events, "browse_events"), size=2
    )
    assert collect_sorted_rows(recommendations_df.filter("user_id = '51'")) == [
        ("51", 1, "pegs", True),
        ("51", 2, "popular", False),
    ]


def test_early_trend_scores_predict_new_hot_list_entries(
    spark, data_dir, has_enough_data
):
    expected = query_rows(
        data_dir,
        """WITH slots AS (
               SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, product_id, count(*) AS n,
                      row_number() OVER (PARTITION BY slot ORDER BY n DESC, product_id) <= 10
                          AS listed
               FROM browsed WHERE product_id NOTNULL GROUP BY slot, product_id
           )
           SELECT this.slot, this.product_id, this.n,
                  CASE WHEN this.slot < (SELECT max(slot) FROM slots) THEN later.listed IS TRUE END
           FROM slots AS this LEFT JOIN slots AS later
             ON later.product_id = this.product_id AND later.slot = this.slot + INTERVAL 5 MINUTE
           WHERE NOT this.listed AND this.slot >= (SELECT max(slot)::DATE FROM slots)""",
    )
    rows = collect_sorted_rows(early_trend_prediction(spark, data_dir))
    assert [(*row[:3], row[5]) for row in rows] == expected
    assert all(0 <= row[4] <= 1 for row in rows)
    if has_enough_data:
        labelled_rows = [row[2:] for row in rows if row[-1] is not None]
        views, _, probability, entered = np.array(labelled_rows, dtype=float).T
        positive_count = int(entered.sum())
        assert np.mean((probability - entered) ** 2) <= 0.97 * entered.var()
        baseline_hits = entered[np.argsort(-views)[:positive_count]].sum()
        assert entered[np.argsort(-probability)[:positive_count]].sum() > baseline_hits


def test_early_trend_features_do_not_leak_future_data(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "browse_events", "search_events")
    tables_before_cutoff = [
        table.filter(F.col("event_timestamp") < "2024-01-02") for table in tables
    ]
    features_before_cutoff = collect_sorted_rows(
        build_trend_examples(*tables_before_cutoff, size=3).drop("entered")
    )
    assert features_before_cutoff
    assert set(features_before_cutoff) <= set(
        collect_sorted_rows(build_trend_examples(*tables, size=3).drop("entered"))
    )
