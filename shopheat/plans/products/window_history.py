"""History table of exact window counts, with backfill support for any date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shopheat.functions.times import ALL_DATES, DateRange, utc_date
from shopheat.jobs import job
from shopheat.operators.windows import HOT_WINDOWS, SlidingWindows
from shopheat.plans.products.windowed import count_by_window
from shopheat.sinks.tables import replace_partitions, replace_table
from shopheat.sources.events import filter_by_dates
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import scratch_path

_SCHEMA = (
    "window_start timestamp, window_end timestamp, product_id string, product_name string,"
    " view_count bigint, window_date date"
)


def _with_window_date(counts: DataFrame) -> DataFrame:
    return counts.withColumn("window_date", utc_date("window_start"))


def store_history(counts: DataFrame, path: str) -> None:
    """Overwrite the history table with `counts`, partitioned by window start date."""
    replace_table(_with_window_date(counts), path, "window_date")


def backfill_history(
    browse: DataFrame,
    path: str,
    dates: DateRange,
    windows: SlidingWindows = HOT_WINDOWS,
) -> None:
    """Recompute the windows that start within `dates`, leaving other partitions untouched.

    Reads only the events in that range and on the following days that its windows overlap.
    """
    lookahead = timedelta(days=1, seconds=windows.length_seconds - 1)
    scan_end = min(dates.last or date.max, date.max - lookahead) + lookahead
    counts = _with_window_date(
        count_by_window(
            filter_by_dates(browse, DateRange(dates.first, scan_end)), windows
        )
    )
    replace_partitions(counts.filter(dates.holds("window_date")), path, ["window_date"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


@job
def product_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Rebuild the history of exact five-minute product counts, or backfill a date range."""
    path = f"{output_dir or scratch_path(spark, 'history')}/product_window_counts"
    browse = read_table(spark, data_dir, "browse_events")
    if dates == ALL_DATES:
        store_history(count_by_window(browse), path)
    else:
        backfill_history(browse, path, dates)
    return read_history(spark, path).drop("window_date")
