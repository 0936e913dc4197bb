"""Catalog weights: expected shares, comparison with observed traffic, and weighted sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.jobs import job
from shopheat.operators.counting import count_by, global_aggregate, union_by_name
from shopheat.operators.sampling import Lottery, random_below
from shopheat.sinks.tables import replace_table
from shopheat.sources.tables import read_table, read_tables
from shopheat.storage.scratch import scratch_path


def _to_weight_entries(catalog: DataFrame, kind: str, key_col: str) -> DataFrame:
    return catalog.withColumnRenamed(key_col, "entry").withColumn("kind", F.lit(kind))


def compute_weight_shares(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Union both catalogs and add each entry's share of the total weight for its `kind`."""

    def with_weight_share(entries: DataFrame) -> DataFrame:
        total_weight = global_aggregate(entries, F.sum("weight"))
        return entries.withColumn("weight_share", F.try_divide("weight", total_weight))

    return union_by_name(
        with_weight_share(_to_weight_entries(products, "product", "product_id")),
        with_weight_share(_to_weight_entries(keywords, "keyword", "keyword")),
    ).select("kind", "entry", "product_name", "category", "weight", "weight_share")


def compare_events_to_weights(
    events: DataFrame, catalog: DataFrame, kind: str, key_col: str
) -> DataFrame:
    """Compare observed and expected event counts for each entry with a positive weight."""
    entries = _to_weight_entries(catalog.filter(F.col("weight") > 0), kind, key_col)
    counts = count_by(events, [F.col(key_col).alias("entry")], "events")
    observed = entries.join(counts, "entry", "left").withColumn(
        "observed_count", coalesce_zero("events")
    )
    events_per_weight = global_aggregate(
        observed, F.sum("observed_count") / F.sum("weight")
    )
    expected = F.col("weight") * events_per_weight
    return observed.select(
        "kind",
        "entry",
        "weight",
        "observed_count",
        expected.alias("expected_count"),
        F.try_divide("observed_count", expected).alias("lift"),
    )


def sample_products(catalog: DataFrame, draws_per_product: int, seed: int) -> DataFrame:
    """Draw a weighted sample with replacement, returning `draw_no` and `product_id`.

    The result is deterministic for a given seed, regardless of row order or cluster configuration.
    """
    sampler = Lottery.of(catalog.select("product_id", "weight"), ["product_id"])
    draws = catalog.sparkSession.range(sampler.entry_count * draws_per_product).toDF(
        "draw_no"
    )
    random_offset = random_below(
        max(sampler.ticket_count, 1), seed, "product", "draw_no"
    )
    return sampler.draw(draws, random_offset).select("draw_no", "product_id")


def compare_sample_to_weights(sample: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare actual and expected draw counts for each product with a positive weight."""
    products = catalog.filter(F.col("weight") > 0)
    draws_per_weight = global_aggregate(sample, F.count("*")) / global_aggregate(
        products, F.sum("weight")
    )
    return products.join(
        count_by(sample, ["product_id"], "draws"), "product_id", "left"
    ).select(
        "product_id",
        "weight",
        (F.col("weight") * draws_per_weight).alias("expected_count"),
        coalesce_zero("draws").alias("draw_count"),
    )


@job
def popularity_vs_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed product and keyword popularity with the catalog weights."""
    product_tables = read_tables(spark, data_dir, "browse_events", "product_catalog")
    keyword_tables = read_tables(spark, data_dir, "search_events", "keyword_catalog")
    return union_by_name(
        compare_events_to_weights(*product_tables, "product", "product_id"),
        compare_events_to_weights(*keyword_tables, "keyword", "keyword"),
    )


@job
def weighted_product_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    draws_per_product: int = 100,
) -> DataFrame:
    """Write a reproducible weighted sample of the catalog and return draw counts per product."""
    path = f"{output_dir or scratch_path(spark, 'sample')}/product_sample"
    catalog = read_table(spark, data_dir, "product_catalog")
    sample = replace_table(sample_products(catalog, draws_per_product, seed), path)
    return compare_sample_to_weights(sample, catalog)
