"""Test keyword suggestions and demand coverage against pure Python reference implementations."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from shopheat.plans.keywords.search_box import (
    compute_demand_coverage,
    keyword_suggestions,
    search_demand_coverage,
)
from tests.compare import query_rows, collect_sorted_rows
from tests.tables import make_df


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def terms(text):
    return unicodedata.normalize("NFKC", text or "").lower().split()


def searches(data_dir):
    rows = query_rows(data_dir, "SELECT keyword, user_id FROM search_events")
    return [
        (" ".join(terms(keyword)), user) for keyword, user in rows if terms(keyword)
    ]


def test_suggestions_return_top_multi_user_keywords_per_prefix(spark, data_dir):
    rows = searches(data_dir)
    search_counts = Counter(keyword for keyword, _ in rows)
    user_counts = Counter(keyword for keyword, user in set(rows) if user)
    keywords_by_prefix = defaultdict(list)
    for keyword in sorted(
        search_counts, key=lambda keyword: (-search_counts[keyword], keyword)
    ):
        for index in range(len(keyword) if user_counts[keyword] > 1 else 0):
            keywords_by_prefix[keyword[: index + 1]].append(keyword)
    assert collect_sorted_rows(keyword_suggestions(spark, data_dir)) == [
        (prefix, rank, keyword, search_counts[keyword])
        for prefix in sorted(keywords_by_prefix)
        for rank, keyword in enumerate(keywords_by_prefix[prefix][:10], start=1)
    ]


def test_coverage_counts_products_matching_all_terms(spark, data_dir):
    catalog = query_rows(
        data_dir, "SELECT -weight, product_id, product_name FROM product_catalog"
    )
    product_terms = [(product, set(terms(name))) for _, product, name in catalog]
    expected = []
    for keyword, count in sorted(
        Counter(keyword for keyword, _ in searches(data_dir)).items()
    ):
        query_terms = set(keyword.split())
        matches = [
            product
            for product, name_terms in product_terms
            if query_terms <= name_terms
        ]
        coverage_fields = (
            (count / len(matches), matches[0]) if matches else (None, None)
        )
        expected.append((keyword, count, len(matches), *coverage_fields))
    assert collect_sorted_rows(search_demand_coverage(spark, data_dir)) == expected


def test_coverage_ignores_term_order_and_selects_highest_weight_product(spark):
    names = {"a": "Green TEA", "c": "tea pot green", "b": "ＴＥＡ green", "d": None}
    products = zip(names, names.values(), [None] * 4, [1, 5, 5, 9], strict=True)
    catalog = make_df(spark, products, "product_catalog")
    keywords = [
        {"keyword": keyword} for keyword in ("tea  green tea", "pot", "pot lid")
    ]
    assert collect_sorted_rows(
        compute_demand_coverage(make_df(spark, keywords, "search_events"), catalog)
    ) == [
        ("pot", 1, 1, 1.0, "c"),
        ("pot lid", 1, 0, None, None),
        ("tea green tea", 1, 3, 1 / 3, "b"),
    ]
