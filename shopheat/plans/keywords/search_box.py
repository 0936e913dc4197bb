"""Search box analytics: autocomplete suggestions and searches with no matching products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import evaluate_once, is_non_empty, coalesce_zero
from shopheat.functions.text import normalize_keyword
from shopheat.jobs import job
from shopheat.operators.ranking import DEFAULT_TOP_N, score_desc_order, top_n_per_group
from shopheat.plans.keywords.variants import count_normalized_keywords
from shopheat.sinks.tables import replace_table
from shopheat.sources.tables import read_table, read_tables
from shopheat.storage.scratch import materialize, scratch_path


def build_autocomplete_suggestions(
    search_df: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most searched normalized keywords for each `typed_text` prefix.

    To avoid exposing private searches, only keywords searched by at least two users are suggested.
    Comparing the minimum and maximum user ID checks this without a distinct count.
    """
    user_id = F.when(is_non_empty("user_id"), F.col("user_id"))
    spellings = search_df.groupBy("keyword").agg(
        F.count("*").alias("searches"),
        F.min(user_id).alias("least"),
        F.max(user_id).alias("greatest"),
    )
    has_multiple_users = (F.min("least") < F.max("greatest")).alias("is_shared")
    suggestions = (
        spellings.withColumn("suggestion", evaluate_once(normalize_keyword("keyword")))
        .groupBy("suggestion")
        .agg(F.sum("searches").alias("search_count"), has_multiple_users)
        .filter(is_non_empty("suggestion") & F.col("is_shared"))
    )
    prefix_lengths = suggestions.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.length("suggestion")))
    )
    prefixes = prefix_lengths.withColumn(
        "typed_text", F.left(F.col("suggestion"), F.col("n"))
    )
    ranked = top_n_per_group(
        prefixes, ["typed_text"], score_desc_order("search_count", "suggestion"), size
    )
    return ranked.select("typed_text", "rank", "suggestion", "search_count")


def _term_set(normalized_text: Column) -> Column:
    return F.array_sort(F.array_distinct(F.split(normalized_text, " ")))


def _match_products(queries: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """For each set of `terms`, count the `products` matching all terms and pick the `best` one.

    Single-term queries use the per-term aggregates. Multi-term queries are compared only with
    product names containing their rarest term. The join is salted to avoid skew on common terms.
    """
    product_sort_key = F.struct(
        F.isnull("weight"), -F.col("weight").cast("bigint"), "product_id"
    )
    match_aggs = [F.sum("products").alias("products"), F.min("best").alias("best")]
    num_salts = int(catalog_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokenized = catalog_df.withColumn(
        "name", _term_set(normalize_keyword("product_name"))
    )
    name_stats = tokenized.groupBy("name").agg(
        F.count("*").alias("products"), F.min(product_sort_key).alias("best")
    )
    postings = materialize(name_stats).select(
        "*",
        F.explode("name").alias("term"),
        F.pmod(F.hash("name"), F.lit(num_salts)).alias("slice"),
    )
    term_stats = postings.groupBy("term").agg(
        *match_aggs, F.collect_set("slice").alias("slices")
    )

    # A term missing from every product name yields nulls, which sort first and match nothing.
    stats_struct = F.struct("products", "term", "best", "slices")
    terms = queries.withColumn("term", F.explode("terms")).join(
        materialize(term_stats), "term", "left"
    )
    rarest_terms = materialize(
        terms.groupBy("terms")
        .agg(F.min(stats_struct).alias("x"))
        .select("terms", "x.*")
    )
    multi_term_matches = (
        rarest_terms.filter(F.size("terms") > 1)
        .select("terms", "term", F.explode("slices").alias("slice"))
        .join(postings, ["term", "slice"])
        .filter(F.size(F.array_except("terms", "name")) == 0)
        .groupBy("terms")
        .agg(*match_aggs)
    )
    return multi_term_matches.union(
        rarest_terms.filter(F.size("terms") == 1).select(*multi_term_matches.columns)
    )


def compute_demand_coverage(search_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Per normalized keyword, count searches and products whose names contain all its terms."""
    keywords = count_normalized_keywords(search_df).select(
        "normalized_keyword", "search_count"
    )
    keywords = materialize(keywords).withColumn(
        "terms", _term_set(F.col("normalized_keyword"))
    )
    matches = _match_products(keywords.select("terms").distinct(), catalog_df)
    return keywords.join(matches, "terms", "left").select(
        "normalized_keyword",
        "search_count",
        coalesce_zero("products").alias("product_count"),
        (F.col("search_count") / F.col("products")).alias("searches_per_product"),
        F.col("best.product_id").alias("top_product_id"),
    )


@job
def keyword_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the autocomplete table with the ten most searched keywords per prefix."""
    path = f"{output_dir or scratch_path(spark, 'suggestions')}/keyword_suggestions"
    return replace_table(
        build_autocomplete_suggestions(read_table(spark, data_dir, "search_events")),
        path,
    )


@job
def search_demand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog products matching each searched keyword to identify unmet demand."""
    return compute_demand_coverage(
        *read_tables(spark, data_dir, "search_events", "product_catalog")
    )
