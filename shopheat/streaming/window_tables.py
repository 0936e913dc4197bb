"""Queryable window count tables, updated by appending the changes from each micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.times import MINUTE
from shopheat.jobs import job
from shopheat.operators.sketches import user_sketch
from shopheat.schemas import PRODUCT_KEYS, text_schema
from shopheat.sinks.change_table import ChangeTable
from shopheat.sources.events import decode_topic_events
from shopheat.sources.replay import replay_batches, split_by_arrival
from shopheat.sources.tables import read_table
from shopheat.sources.topics import stream_table
from shopheat.streaming.deployment import Deployment, RunningJob
from shopheat.streaming.windows import (
    HOT_WINDOWING,
    PERIOD_COLUMN,
    Windowing,
    added_up,
    with_period,
)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class WindowTable:
    """A table keyed by window and the string columns `keys`, with `derive` applied on read."""

    name: str
    keys: Sequence[str]
    values: str
    derive: Callable[[DataFrame], DataFrame] = _identity
    combine: Callable[[], list[Column]] = list
    file_format: str = "parquet"

    def open(self, spark: SparkSession, output_dir: str) -> ChangeTable:
        window_schema = (
            f"{PERIOD_COLUMN} bigint, window_start timestamp, window_end timestamp"
        )
        return ChangeTable(
            spark,
            f"{output_dir}/{self.name}",
            f"{window_schema}, {text_schema(self.keys)}, {self.values}",
            keys=["window_start", "window_end", *self.keys],
            partition_by=[PERIOD_COLUMN],
            combine=self.combine(),
            file_format=self.file_format,
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the current table snapshot, whether or not its stream is running."""
        return self.derive(self.open(spark, output_dir).read().drop(PERIOD_COLUMN))

    def follow(
        self,
        counts: DataFrame,
        deployment: Deployment,
        enrich: Callable[[DataFrame], DataFrame] = _identity,
        close_when_idle: bool = False,
    ) -> RunningJob:
        """Stream updates from a windowed aggregation into the table, including open windows."""
        spark = counts.sparkSession
        output_dir = deployment.output_dir
        table = self.open(spark, output_dir)
        return deployment.on_changed_rows(
            self.name,
            with_period(counts),
            store=lambda changes, batch_id: table.write(enrich(changes), batch_id),
            read=lambda: self.read(spark, output_dir),
            close_when_idle=close_when_idle,
        )


def _with_platform_shares(counts: DataFrame) -> DataFrame:
    total_searches = F.sum("search_count").over(
        Window.partitionBy("window_start", "keyword")
    )
    return counts.withColumn("platform_share", F.col("search_count") / total_searches)


def _aggregate_by_category(products: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in ("event_count", "cart_count", "purchase_count")
    )
    minute_start = F.col("window_start").alias("minute_start")
    return products.groupBy(minute_start, "in_catalog", "category").agg(*totals)


PRODUCT_WINDOWS = WindowTable("product_windows", PRODUCT_KEYS, "view_count bigint")
COMPLETE_PRODUCT_WINDOWS = WindowTable(
    "complete_product_windows",
    ["product_id"],
    "view_count bigint, last_event_time timestamp",
    combine=added_up,
)
WINDOW_VISITORS = WindowTable(
    "window_visitors", ["category"], "event_count bigint, approx_users bigint"
)
KEYWORD_PLATFORMS = WindowTable(
    "keyword_platforms",
    ["keyword", "platform"],
    "search_count bigint",
    _with_platform_shares,
    file_format="json",
)
CATEGORY_MINUTES = WindowTable(
    "category_minutes",
    ["product_id"],
    "in_catalog boolean, category string, event_count bigint, cart_count bigint,"
    " purchase_count bigint",
    _aggregate_by_category,
)


def start_product_windows(
    records: DataFrame, deployment: Deployment, windowing: Windowing = HOT_WINDOWING
) -> RunningJob:
    """Maintain `product_windows`: event counts per window and product, dropping too-late events."""
    events = windowing.events(records, PRODUCT_KEYS)
    counts = windowing.aggregate(events, PRODUCT_KEYS, F.count("*").alias("view_count"))
    return PRODUCT_WINDOWS.follow(counts, deployment, close_when_idle=True)


def start_complete_product_windows(
    records: DataFrame, deployment: Deployment, windowing: Windowing = HOT_WINDOWING
) -> RunningJob:
    """Maintain `complete_product_windows`, which counts every event regardless of lateness.

    Windows never close, so streaming state would grow unbounded. The query is therefore stateless:
    each micro-batch is aggregated independently, and the partial counts are summed on read.
    """
    spark = records.sparkSession
    spec = COMPLETE_PRODUCT_WINDOWS
    windows = windowing.windows
    events = decode_topic_events(records, ["product_id"]).select(
        "product_id", "event_time"
    )
    table = spec.open(spark, deployment.output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        panes = batch.groupBy(windows.pane().alias("pane"), "product_id").agg(
            F.count("*").alias("view_count"),
            F.max("event_time").alias("last_event_time"),
        )
        span = windows.span("view_count")
        exploded = panes.withColumn(
            "window_no", F.explode(F.sequence(span.first, span.last))
        )
        increments = exploded.groupBy(*windows.bounds(), "product_id").agg(*added_up())
        table.write(with_period(increments), batch_id)

    return deployment.on_final_rows(
        spec.name, events, write_batch, lambda: table.read().drop(PERIOD_COLUMN)
    )


def start_window_visitors(
    records: DataFrame, deployment: Deployment, windowing: Windowing = HOT_WINDOWING
) -> RunningJob:
    """Maintain `window_visitors`: events and approximate distinct users per window and category."""
    visitors = windowing.aggregate(
        windowing.events(records, ["category", "user_id"]),
        ["category"],
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(user_sketch()).alias("approx_users"),
    )
    return WINDOW_VISITORS.follow(visitors, deployment)


def start_keyword_platforms(
    records: DataFrame, deployment: Deployment, windowing: Windowing = HOT_WINDOWING
) -> RunningJob:
    """Maintain the JSON table `keyword_platforms`: search counts per window, keyword and platform.

    A single search changes every platform's share for that keyword, so the table stores only
    counts and the shares are computed on read.
    """
    keys = KEYWORD_PLATFORMS.keys
    events = windowing.events(records, keys)
    counts = windowing.aggregate(events, keys, F.count("*").alias("search_count"))
    return KEYWORD_PLATFORMS.follow(counts, deployment)


def start_category_minutes(
    records: DataFrame,
    catalog: DataFrame,
    deployment: Deployment,
    windowing: Windowing = HOT_WINDOWING,
) -> RunningJob:
    """Maintain `category_minutes`: events, cart additions and purchases by catalog category.

    The stream aggregates per product and joins only the updated counts to the catalog. A hot
    product is then a single row in the join, and the catalog need not fit in memory. Product
    counts are rolled up by category on read.
    """
    counts = windowing.tumbling(MINUTE).aggregate(
        windowing.events(records, ["product_id", "event_type"]),
        ["product_id"],
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == "add_cart").alias("cart_count"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
    )
    category_lookup = catalog.select(
        "product_id", F.lit(True).alias("in_catalog"), "category"
    )

    def enrich(rows: DataFrame) -> DataFrame:
        return rows.join(category_lookup, "product_id", "left").fillna(
            {"in_catalog": False}
        )

    return CATEGORY_MINUTES.follow(counts, deployment, enrich)


@job
def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window counts, stopping and restarting the stream halfway through the topic."""
    deployment = Deployment.one_off(spark)
    for records in replay_batches(
        split_by_arrival(read_table(spark, data_dir, "browse_topic"), 2)
    ):
        counts = start_product_windows(records, deployment).finish()
    return counts


@job
def stream_window_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three micro-batches into the complete window count table and return its contents."""
    deployment = Deployment.one_off(spark)
    for records in replay_batches(
        split_by_arrival(read_table(spark, data_dir, "browse_topic"), 3)
    ):
        counts = start_complete_product_windows(records, deployment).finish()
    return counts


@job
def approx_window_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per window and category from the browse topic."""
    records = stream_table(spark, data_dir, "browse_topic")
    return start_window_visitors(records, Deployment.one_off(spark)).finish()


@job
def stream_keyword_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's share of searches per window and keyword from the search topic."""
    records = stream_table(spark, data_dir, "search_topic")
    return start_keyword_platforms(records, Deployment.one_off(spark)).finish()


@job
def stream_category_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count browse topic events, cart additions and purchases per minute and catalog category."""
    records = stream_table(spark, data_dir, "browse_topic")
    catalog = read_table(spark, data_dir, "product_catalog")
    return start_category_minutes(records, catalog, Deployment.one_off(spark)).finish()
