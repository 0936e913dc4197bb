"""Up-to-date totals that merge archived events before a cutoff with live events from then on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.times import MINUTE, floor_time
from shopheat.jobs import job
from shopheat.operators.counting import global_aggregate, union_by_name
from shopheat.operators.ranking import score_desc_order, rank_all
from shopheat.sources.events import filter_valid_event_time, decode_topic_events
from shopheat.sources.tables import read_tables


def merge_counts(
    archive: DataFrame, topic_records: DataFrame, kind: str, key: str
) -> DataFrame:
    """Count events per `key`, using the archive before the cutoff and the topic from then on.

    The cutoff is the topic's earliest broker time, truncated to the minute.
    """
    cutoff = global_aggregate(topic_records, floor_time(F.min("broker_time"), MINUTE))
    is_live = F.coalesce(F.col("event_time") >= cutoff, F.lit(False))
    events = union_by_name(
        filter_valid_event_time(archive)
        .filter(~is_live)
        .select(key, F.lit(False).alias("live")),
        decode_topic_events(topic_records, [key])
        .filter(is_live)
        .select(key, F.lit(True).alias("live")),
    )
    return (
        events.filter(F.col(key).isNotNull())
        .groupBy(F.lit(kind).alias("kind"), F.col(key).alias("entry"))
        .agg(
            F.count_if(~F.col("live")).alias("batch_count"),
            F.count_if("live").alias("live_count"),
            F.count("*").alias("total_count"),
        )
    )


@job
def merged_serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current product and keyword totals and ranks from the archive and live topics."""
    browse_tables = read_tables(spark, data_dir, "browse_events", "browse_topic")
    search_tables = read_tables(spark, data_dir, "search_events", "search_topic")
    counts = union_by_name(
        merge_counts(*browse_tables, "product", "product_id"),
        merge_counts(*search_tables, "keyword", "keyword"),
    )
    return rank_all(counts, score_desc_order("total_count", "entry"), ["kind"])
