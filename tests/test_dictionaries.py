"""Tests for catalog loading and weighted sampling."""

import json
import math

import pytest
from pyspark.sql import functions as F

from shopheat.plans.catalog.weights import (
    sample_products,
    compute_weight_shares,
    weighted_product_sample,
)
from shopheat.sources.catalogs import read_keywords, read_products
from shopheat.sources.tables import read_table
from tests.compare import query_rows, collect_sorted_rows


def test_loads_catalogs_from_multiple_json_array_files(spark, tmp_path):
    json_files = {
        "products/1.json": [
            {"id": "a", "name": '灯 "x" \\', "category": None, "weight": 3}
        ],
        "products/2.json": [
            {"weight": 1, "id": "b", "name": "", "category": "Home", "note": 1}
        ],
        "products/3.json": [],
        "keywords.json": [{"keyword": " tea ", "weight": 0}],
    }
    (tmp_path / "products").mkdir()
    for name, entries in json_files.items():
        (tmp_path / name).write_text(
            json.dumps(entries, indent=2, ensure_ascii=False), "utf-8"
        )
    products_df = read_products(spark, f"{tmp_path}/products")
    assert collect_sorted_rows(
        compute_weight_shares(
            products_df, read_keywords(spark, f"{tmp_path}/keywords.json")
        )
    ) == [
        ("keyword", " tea ", None, None, 0, None),
        ("product", "a", '灯 "x" \\', None, 3, 0.75),
        ("product", "b", "", "Home", 1, 0.25),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_sample_distribution_matches_weights(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    weights = query_rows(
        data_dir, "SELECT product_id, weight FROM product_catalog WHERE weight > 0"
    )
    rows = collect_sorted_rows(weighted_product_sample(spark, data_dir, str(tmp_path)))
    sample_size = 100 * len(weights)
    total_weight = sum(weight for _, weight in weights)
    assert [row[:2] for row in rows] == weights
    assert [row[2] for row in rows] == pytest.approx(
        [sample_size * w / total_weight for _, w in weights]
    )
    assert sum(row[3] for row in rows) == sample_size
    assert spark.read.parquet(f"{tmp_path}/product_sample").count() == sample_size
    if rows:
        chi_square = sum(
            (observed - expected) ** 2 / expected for *_, expected, observed in rows
        )
        assert abs(chi_square - (len(rows) - 1)) <= 6 * math.sqrt(len(rows))


def test_seeded_sample_is_deterministic_regardless_of_row_order(spark, small_dir):
    catalog_df = read_table(spark, small_dir, "product_catalog")
    shuffled_df = catalog_df.repartition(5).sortWithinPartitions(F.desc("product_name"))
    sample = collect_sorted_rows(sample_products(catalog_df, 3, seed=1))
    assert collect_sorted_rows(sample_products(shuffled_df, 3, seed=1)) == sample
    assert collect_sorted_rows(sample_products(catalog_df, 3, seed=2)) != sample
