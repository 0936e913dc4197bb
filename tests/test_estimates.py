"""Tests comparing approximate aggregations with exact counts."""

import pytest

from shopheat.plans.estimates.frequencies import (
    approx_heavy_keywords,
    approx_product_frequencies,
    find_heavy_hitter_keywords,
)
from shopheat.plans.estimates.reach import approx_category_reach
from shopheat.streaming.window_tables import approx_window_visitors
from tests.compare import query_rows, make_timestamp, collect_sorted_rows
from tests.tables import event, make_df


@pytest.fixture(params=["awkward_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_user_counts(approx_rows, exact_rows):
    """Assert that the user count (last column) is within tolerance and all other columns match."""
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert abs(approx_count - exact_count) <= 2 + 0.05 * exact_count


def test_category_reach(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, event_time) END,
                  category, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM browsed WHERE user_id <> '')
           GROUP BY ALL""",
    )
    assert_close_user_counts(
        collect_sorted_rows(approx_category_reach(spark, data_dir)), exact_rows
    )


def test_window_visitors(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT window_start, window_end, category, count(*), count(DISTINCT nullif(user_id, ''))
           FROM live_windows WHERE topic = 'user_browse' GROUP BY ALL""",
    )
    assert_close_user_counts(
        collect_sorted_rows(approx_window_visitors(spark, data_dir)), exact_rows
    )


def test_heavy_hitter_keywords(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT event_time::DATE AS day, keyword, count(*), sum(count(*)) OVER (PARTITION BY day)
           FROM searched WHERE keyword NOTNULL GROUP BY day, keyword""",
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_keywords(spark, data_dir))
    }
    assert heavy_hitters.keys() <= {row[:2] for row in exact_rows}
    for day, keyword, count, total in exact_rows:
        if (day, keyword) in heavy_hitters:
            approx_count, day_total = heavy_hitters[day, keyword]
            assert day_total == total and count >= 0.004 * day_total
            assert abs(approx_count - count) <= 0.0005 * day_total
        else:
            assert count * 200 < total


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    heavy_hitters = {"a third": 33_000, "just heavy": 500, "": 600}
    keywords = [
        keyword
        for keyword, count in {**heavy_hitters, "too light": 399}.items()
        for _ in range(count)
    ]
    keywords += [f"rare {i}" for i in range(100_000 - len(keywords))]
    search_df = make_df(
        spark,
        [event(make_timestamp("09:00:00"), keyword=keyword) for keyword in keywords],
        "search_events",
    )
    actual = dict(
        find_heavy_hitter_keywords(search_df.repartition(2))
        .select("keyword", "approx_count")
        .collect()
    )
    assert actual == pytest.approx(heavy_hitters, abs=50)


def test_product_frequencies(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT listed.product_id, count(seen.product_id),
                  (SELECT count(product_id) FROM browse_events)
           FROM product_catalog AS listed LEFT JOIN browse_events AS seen USING (product_id)
           GROUP BY listed.product_id""",
    )
    approx_rows = collect_sorted_rows(approx_product_frequencies(spark, data_dir))
    assert [(key, total) for key, _, total in approx_rows] == [
        (key, total) for key, _, total in exact_rows
    ]
    errors = [
        (approx[1] - exact[1], approx[2])
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
    ]
    assert all(error >= 0 for error, _ in errors)
    assert (
        sum(error > 1 + total / 10_000 for error, total in errors)
        <= len(approx_rows) / 100
    )
