"""Tests for boundary conditions that random data rarely covers and a job with no SQL equivalent."""

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shopheat.plans.behaviour.conversion import (
    compute_funnels,
    compute_last_search_attribution,
)
from shopheat.plans.behaviour.related_products import (
    BOT_BASKET_THRESHOLD,
    find_related_products,
)
from shopheat.plans.behaviour.sessions import sessionize
from shopheat.plans.keywords.variants import normalized_keyword_counts
from shopheat.plans.lateness.history import compute_hot_list_snapshots
from shopheat.plans.models.power_law import fit_power_law
from shopheat.plans.products.rankings import compute_decayed_scores
from shopheat.plans.serving.merged_counts import merge_counts
from tests.compare import (
    query_rows,
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
)
from tests.tables import event, make_df, message


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir", "empty_dir"])
def test_normalized_keyword_counts_match_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    variant_counts = defaultdict(Counter)
    for (keyword,) in query_rows(
        data_dir, "SELECT keyword FROM search_events WHERE keyword NOTNULL"
    ):
        variant_counts[
            " ".join(unicodedata.normalize("NFKC", keyword).lower().split())
        ][keyword] += 1
    assert collect_sorted_rows(normalized_keyword_counts(spark, data_dir)) == sorted(
        (
            normalized,
            counts.total(),
            len(counts),
            min(counts, key=lambda variant: (-counts[variant], variant)),
        )
        for normalized, counts in variant_counts.items()
        if normalized
    )


def make_single_user_events(spark, table, *event_specs):
    return make_df(
        spark,
        [
            event(make_timestamp(time_str), user_id="u", **fields)
            for time_str, fields in event_specs
        ],
        table,
    )


def test_inactivity_equal_to_session_gap_starts_new_session(spark):
    browse_df = make_single_user_events(
        spark, "browse_events", ("00:10:00", {}), ("01:09:59.999", {})
    )
    search_df = make_single_user_events(spark, "search_events", ("00:39:59.999", {}))
    assert collect_sorted_rows(
        sessionize(browse_df, search_df).select("session_start", "session_end")
    ) == [
        (make_timestamp("00:10:00"), make_timestamp("00:39:59.999")),
        (make_timestamp("01:09:59.999"), make_timestamp("01:09:59.999")),
    ]


def test_funnel_allows_equal_timestamps_but_ignores_out_of_order_steps(spark):
    steps = [("00:00:01", "purchase"), ("00:00:01", "click"), ("00:00:02", "view")]
    steps += [("00:00:03", "add_cart"), ("07:00:00", "add_cart"), ("07:00:00", "click")]
    event_specs = (
        (time_str, {"product_id": "p", "event_type": event_type})
        for time_str, event_type in steps
    )
    assert collect_sorted_rows(
        compute_funnels(make_single_user_events(spark, "browse_events", *event_specs))
    ) == [("p", 1, 1, 1, 0, 0.0)]


def test_attribution_uses_latest_search_in_lookback_and_breaks_ties_by_keyword(spark):
    searches = [("00:00:00", "a"), ("00:04:00", "c"), ("00:04:00", "b")]
    search_specs = ((time_str, {"keyword": keyword}) for time_str, keyword in searches)
    purchase_times = ["00:04:00", "00:34:00", "00:34:00.001"]
    purchase_specs = (
        (time_str, {"event_type": "purchase"}) for time_str in purchase_times
    )
    search_df = make_single_user_events(spark, "search_events", *search_specs)
    browse_df = make_single_user_events(spark, "browse_events", *purchase_specs)
    attribution_df = compute_last_search_attribution(search_df, browse_df).select(
        "keyword", "purchase_count"
    )
    assert collect_sorted_rows(attribution_df) == [("a", 0), ("b", 2), ("c", 0)]


@pytest.mark.parametrize(("extra", "baskets"), [(0, 3), (1, 2), (400, 2)])
def test_baskets_above_bot_threshold_are_excluded(spark, extra, baskets):
    products_by_user = {
        "x": range(2),
        "y": range(2),
        "busy": range(BOT_BASKET_THRESHOLD + extra),
    }
    events = [
        event(make_timestamp("09:00:00"), user_id=user, product_id=f"{product_id:03d}")
        for user, product_ids in products_by_user.items()
        for product_id in [*product_ids, *product_ids]
    ]
    assert collect_sorted_rows(
        find_related_products(make_df(spark, events, "browse_events"))
    ) == [
        ("000", 1, "001", baskets),
        ("001", 1, "000", baskets),
    ]


def test_future_dated_event_pins_hot_list_snapshots_to_its_window(spark):
    arrivals = [
        ("00:00:01", "09:00:00", "a"),
        ("00:00:11", "00:00:10", "b"),
        ("09:00:21", "09:00:20", "b"),
    ]
    records = [
        (
            0,
            offset,
            make_timestamp(arrival_time),
            message(event(make_timestamp(event_time), product_id=product)).encode(),
        )
        for offset, (arrival_time, event_time, product) in enumerate(arrivals)
    ]
    snapshots_df = compute_hot_list_snapshots(make_df(spark, records, "browse_topic"))
    assert [row[1:4] for row in collect_sorted_rows(snapshots_df)] == [
        (rank, make_timestamp("09:00:00"), product)
        for rank, product in [(1, "a"), (1, "a"), (1, "a"), (2, "b")]
    ]


@pytest.mark.parametrize(
    ("keywords", "fit"),
    [
        ("aaa", (1, None, None, None)),
        ("abc", (3, 0.0, 0.0, None)),
        ("a" * 6 + "b" * 3 + "c" * 2, (3, 1.0, 1.791759469228055, 1.0)),
    ],
)
def test_power_law_fit_handles_single_value_uniform_counts_and_exact_fit(
    spark, keywords, fit
):
    search_df = make_df(spark, zip(keywords), "keyword string")
    assert_same_rows(
        collect_sorted_rows(fit_power_law(search_df, "keyword", "keyword")),
        [("keyword", *fit)],
    )


@pytest.mark.parametrize("half_life", [1, 3600])
def test_decay_weights_halve_every_half_life_until_underflow(spark, half_life):
    ages = {"now": [0, 0.5, 1, 499], "old": [700, 1000.25], "too old": [1100, 90_000]}
    events = [
        event(
            make_timestamp("12:00:00") - timedelta(seconds=age * half_life),
            product_id=product,
        )
        for product in ages
        for age in ages[product]
    ]
    scores_df = compute_decayed_scores(
        make_df(spark, events, "browse_events"), half_life
    )
    expected = {product: sum(0.5**age for age in ages[product]) for product in ages}
    actual = dict(collect_sorted_rows(scores_df.select("product_id", "hot_score")))
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_merge_counts_uses_full_archive_when_topic_is_empty(spark):
    archive_df = make_single_user_events(
        spark, "search_events", ("00:00:00", {"keyword": "tea"})
    )
    counts_df = merge_counts(
        archive_df, make_df(spark, [], "search_topic"), "keyword", "keyword"
    )
    assert collect_sorted_rows(counts_df) == [("keyword", "tea", 1, 0, 1)]
