import random

import pytest
from pyspark.sql import functions as F

from shopheat.llm.components import connected_components
from shopheat.llm.tables import skew_aware_left_join, store


def test_stored_table_reports_row_count_size_and_total_weight(spark):
    stored = store(
        spark.range(4).select(F.col("id").alias("weight"), F.lit("é").alias("name"))
    )
    assert (stored.count, stored.size_bytes, stored.total_weight) == (4, 4 * 18, 6)
    assert store(stored.rows.filter("weight < 0").groupBy("name").count()).count == 0


def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, without_broadcasts
):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000).select("id", join_key)
    lookup = store(
        skewed_df.filter("key != 1").groupBy("key").agg(F.count("*").alias("weight"))
    )
    joined_df = skew_aware_left_join(skewed_df, lookup, ["key"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = joined_df.groupBy("weight", "task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for weight, n_rows in {20_000: 20_000, 1: 39_999, None: 1}.items():
        assert sum(row["count"] for row in counts if row.weight == weight) == n_rows
    assert max(row["count"] for row in counts if row.weight == 20_000) < 4_000


@pytest.mark.parametrize("links_per_task", [1, 10_000])
def test_connected_components_of_chain_clique_and_self_loop(spark, links_per_task):
    chain = random.Random(1).sample(range(100, 112), 12)
    clique = [(a, b) for a in range(-3, 4) for b in range(-3, 4)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:], strict=False), *clique, (50, 50)]
    )
    expected = dict.fromkeys(range(101, 112), 100) | dict.fromkeys(range(-2, 4), -3)
    actual = connected_components(edges_df, links_per_task).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())
