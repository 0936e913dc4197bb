"""Aggregate keyword spelling variants and query reformulations by topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.functions.text import normalize_keyword
from shopheat.jobs import job
from shopheat.operators.counting import count_by
from shopheat.operators.graph import find_link_components
from shopheat.operators.ranking import score_desc_order, top_n_per_group
from shopheat.operators.sequences import compute_user_transitions
from shopheat.sources.events import filter_valid_event_time
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize


def _most_searched_keyword() -> Column:
    """Return an aggregate selecting the most searched keyword, breaking ties lexicographically."""
    return F.min(F.struct(-F.col("search_count"), "keyword"))["keyword"]


def count_normalized_keywords(search_df: DataFrame) -> DataFrame:
    """Count searches per normalized keyword, pre-aggregating to normalize each spelling once."""
    spellings = count_by(
        search_df.filter(is_non_empty("keyword")), ["keyword"], "search_count"
    )
    return (
        spellings.withColumn("normalized_keyword", normalize_keyword("keyword"))
        .filter(is_non_empty("normalized_keyword"))
        .groupBy("normalized_keyword")
        .agg(
            F.sum("search_count").alias("search_count"),
            F.count("*").alias("spelling_count"),
            _most_searched_keyword().alias("top_spelling"),
        )
    )


def group_query_reformulations(
    search_df: DataFrame, max_gap_seconds: int = 30, min_users: int = 2
) -> DataFrame:
    """Assign each keyword to a group of query reformulations.

    Each keyword has an edge to the keyword that the most users (at least `min_users`) searched next
    within `max_gap_seconds`. Each group is a connected component, labeled with its most searched
    keyword.
    """
    searches = filter_valid_event_time(
        search_df.filter(is_non_empty("user_id") & is_non_empty("keyword"))
    )
    reformulations = (
        compute_user_transitions(searches, "keyword", max_gap_seconds * 1000)
        .dropna(subset="source")
        .groupBy("source", "target")
        .agg(F.count_distinct("user_id").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    edges = top_n_per_group(
        reformulations, ["source"], score_desc_order("users", "target"), 1
    )
    components = find_link_components(
        edges.select("source", "target")
    ).withColumnRenamed("node", "keyword")
    counts = materialize(count_by(searches, ["keyword"], "search_count"))
    groups = materialize(
        counts.join(components, "keyword")
        .groupBy("component")
        .agg(
            _most_searched_keyword().alias("group_keyword"),
            F.count("*").alias("group_size"),
            F.sum("search_count").alias("group_searches"),
        )
    )
    return counts.join(components.join(groups, "component"), "keyword", "left").select(
        "keyword",
        "search_count",
        F.coalesce("group_keyword", "keyword").alias("group_keyword"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_searches", "search_count").alias("group_searches"),
    )


@job
def normalized_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per keyword, normalizing case, character width, accent form and whitespace."""
    return count_normalized_keywords(read_table(spark, data_dir, "search_events"))


@job
def keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords by query reformulation so that each trending topic is counted once."""
    return group_query_reformulations(read_table(spark, data_dir, "search_events"))
