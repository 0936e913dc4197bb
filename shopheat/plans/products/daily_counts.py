"""Daily product counts, maintained by incremental nightly loads.

A load contains the events sent on one day. Some of them have a different event date, so a load can
also update days that are already stored. Each load's contribution to each day is written to its own
partition, `event_date=.../load_date=...`, and aggregated on read. The partitions also track which
loads have been applied, so loads can run in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopheat.functions.times import ALL_DATES, DateRange, utc_date
from shopheat.jobs import job
from shopheat.operators.counting import count_by
from shopheat.sinks.tables import replace_partitions
from shopheat.sources.events import filter_valid_event_time, with_producer_time
from shopheat.sources.tables import read_partitions, read_table
from shopheat.storage.scratch import materialize, scratch_path

_PARTITION_COLUMNS = ["event_date", "load_date"]
_SCHEMA = "event_date date, load_date date, product_id string, view_count bigint"


def _read_stored_contributions(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(
        spark, path, "parquet", StructType.fromDDL(_SCHEMA), "event_date"
    )


def _compute_contributions(browse: DataFrame, load_dates: DateRange) -> DataFrame:
    """Count events per event date, load date and product.

    The load date falls back to the event date if the producer time is missing or invalid.
    """
    occurred_in_range, sent_in_range = map(
        load_dates.holds_text, ("event_timestamp", "producer_timestamp")
    )
    prefiltered = browse.filter(occurred_in_range | sent_in_range)
    events = with_producer_time(filter_valid_event_time(prefiltered)).select(
        utc_date("event_time").alias("event_date"),
        utc_date(F.coalesce("producer_time", "event_time")).alias("load_date"),
        "product_id",
    )
    return count_by(
        events.filter(load_dates.holds("load_date")), events.columns, "view_count"
    )


def _summarize_partitions(contributions: DataFrame, output_col: str) -> DataFrame:
    checksum = F.bit_xor(F.xxhash64("product_id", "view_count")).alias("checksum")
    summary = F.struct(F.sum("view_count").alias("events"), checksum)
    return contributions.groupBy(*_PARTITION_COLUMNS).agg(summary.alias(output_col))


def apply_loads(
    browse: DataFrame, path: str, load_dates: DateRange = ALL_DATES
) -> None:
    """Write new or changed partitions, leaving all other files untouched.

    For each load it covers, `browse` must contain all events received so far, as the archive does.
    Raises `ValueError` if a partition would be overwritten with fewer events. `load_dates`
    restricts both the comparison and the scan.
    """
    incoming = materialize(_compute_contributions(browse, load_dates))
    stored_summaries = _summarize_partitions(
        _read_stored_contributions(browse.sparkSession, path).filter(
            load_dates.holds("load_date")
        ),
        "old",
    )
    comparison = _summarize_partitions(incoming, "new").join(
        stored_summaries, _PARTITION_COLUMNS, "left"
    )
    changed_partitions = materialize(comparison.filter("new IS DISTINCT FROM old"))
    if incomplete := changed_partitions.filter("new.events < old.events").first():
        raise ValueError(
            f"the load of {incomplete.load_date} lacks events that are already counted"
        )
    updates = incoming.join(changed_partitions, _PARTITION_COLUMNS, "semi").hint(
        "rebalance", *_PARTITION_COLUMNS
    )
    replace_partitions(updates, path, _PARTITION_COLUMNS)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read totals per day and product. `late_count` counts events loaded after their event date."""
    late_views = F.when(
        F.col("load_date") > F.col("event_date"), F.col("view_count")
    ).otherwise(0)
    return (
        _read_stored_contributions(spark, path)
        .groupBy("event_date", "product_id")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.sum(late_views).alias("late_count"),
            F.max("load_date").alias("last_load_date"),
        )
    )


@job
def incremental_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Apply pending nightly loads to the stored daily product counts and return the table."""
    path = f"{output_dir or scratch_path(spark, 'daily')}/daily_product_counts"
    apply_loads(read_table(spark, data_dir, "browse_events"), path, dates)
    return read_daily_counts(spark, path)
