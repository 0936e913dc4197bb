"""Compute hot products, windowed products, hot keywords and category totals from an event log.

The load stage reads the events once, from JSON lines or a typed table, and aggregates them to
counts per topic, minute, product and keyword. The four result stages read only those counts.
"""

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopheat.functions.columns import coalesce_zero
from shopheat.functions.times import ALL_DATES, DateRange, utc_date
from shopheat.jobs import job
from shopheat.operators.counting import union_by_name, sum_by
from shopheat.operators.ranking import DEFAULT_TOP_N
from shopheat.operators.windows import (
    HOT_WINDOWS,
    explode_windows,
    count_by_pane,
    sum_spans,
)
from shopheat.schemas import BROWSE_TOPIC, PRODUCT_KEYS, REPORT_FIELDS, SEARCH_TOPIC
from shopheat.sinks.tables import replace_partitions
from shopheat.sources.event_log import decode_log
from shopheat.sources.events import with_event_time
from shopheat.sources.results import (
    CATEGORY_STATS,
    HOT_KEYWORDS,
    HOT_PRODUCTS,
    WINDOWED_PRODUCTS,
    ResultLayout,
    read_result,
)
from shopheat.sources.run_logs import decode_reports, read_report
from shopheat.sources.tables import read_table
from shopheat.storage import files
from shopheat.storage.scratch import materialize, scratch_path

REPORT_FILE = "perf_report.json"


class _Section(NamedTuple):
    """A result's layout, source topic and row limit (`None` for no limit)."""

    layout: ResultLayout
    topic: str
    size: int | None


_SECTIONS = (
    _Section(HOT_PRODUCTS, BROWSE_TOPIC, DEFAULT_TOP_N),
    _Section(WINDOWED_PRODUCTS, BROWSE_TOPIC, 20),
    _Section(HOT_KEYWORDS, SEARCH_TOPIC, DEFAULT_TOP_N),
    _Section(CATEGORY_STATS, BROWSE_TOPIC, None),
)


@contextmanager
def _time_stage(seconds: dict[str, float], stage: str) -> Iterator[None]:
    start_time = time.perf_counter()
    yield
    seconds[stage] = time.perf_counter() - start_time


def _load_activity(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Materialize counts covering all events; `pane` is null for missing or invalid timestamps."""
    is_included = F.lit(True)
    if event_types:
        is_included = (F.col("topic") == SEARCH_TOPIC) | F.col("event_type").isin(
            *event_types
        )
    groups = ["topic", "is_wanted", *PRODUCT_KEYS, "keyword"]
    return materialize(
        count_by_pane(events.withColumn("is_wanted", is_included), groups, "events")
    )


def _count_records(activity: DataFrame) -> dict[str, int]:
    topic = F.col("topic")
    event_count = F.col("events")
    totals = activity.agg(
        coalesce_zero(F.sum(event_count)).alias("total_records"),
        coalesce_zero(F.sum(F.when(topic == BROWSE_TOPIC, event_count))).alias(
            "browse_records"
        ),
        coalesce_zero(F.sum(F.when(topic == SEARCH_TOPIC, event_count))).alias(
            "search_records"
        ),
    )
    return totals.first().asDict()


def _rank_within_scope(
    df: DataFrame, order: list[Column], size: int | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top `size` rows (or all) per scope with their `rank`; sorted only if unscoped."""
    if not scope:
        df = df.orderBy(*order).limit(size) if size else df.orderBy(*order)
    rank = F.row_number().over(Window.partitionBy(*scope).orderBy(*order))
    ranked = df.withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= size) if scope and size else ranked


def _compute_section(
    activity: DataFrame, section: _Section, scope: Sequence[str] = ()
) -> DataFrame:
    layout, topic, size = section
    keys = [*scope, *layout.keys]
    filtered = activity.filter(F.col("is_wanted") & (F.col("topic") == topic))
    if not layout.windowed:
        return _rank_within_scope(
            sum_by(filtered, keys, "events", layout.count), layout.order(), size, scope
        )
    pane_counts = sum_by(
        filtered.filter(F.col("pane").isNotNull()), ["pane", *keys], "events"
    )
    runs = sum_spans(pane_counts, keys, {layout.count: HOT_WINDOWS.span("events")})
    # A run's last window ranks highest, so the top runs contain all of the top windows.
    by_last_window = runs.withColumn("window_start", F.col("last_window"))
    top_runs = _rank_within_scope(by_last_window, layout.order(), size, scope)
    windows = explode_windows(top_runs).select(
        *keys, layout.count, *HOT_WINDOWS.bounds()
    )
    return _rank_within_scope(windows, layout.order(), size, scope)


def _format_section_rows(
    ranked: DataFrame, layout: ResultLayout, scope: Sequence[str] = ()
) -> DataFrame:
    name = F.lit(layout.name).alias("section")
    count = F.col(layout.count).alias("event_count")
    return ranked.select(*scope, name, "rank", *layout.groups, count)


def run_batch_analysis(
    lines: DataFrame,
    output_dir: str,
    event_types: Sequence[str] = (),
    dates: DateRange = ALL_DATES,
) -> dict[str, float]:
    """Parse non-blank event log lines and run `analyse_events` on the events within `dates`."""
    fields = [
        *PRODUCT_KEYS,
        "keyword",
        "event_timestamp",
        *(["event_type"] if event_types else []),
    ]
    events = with_event_time(decode_log(lines, fields))
    filtered = events.filter(dates.holds(utc_date("event_time")))
    return analyse_events(filtered, output_dir, event_types)


def analyse_events(
    events: DataFrame, output_dir: str, event_types: Sequence[str] = ()
) -> dict[str, float]:
    """Overwrite the four results and the timing report in `output_dir`, and return the report.

    All browse events count as views unless restricted by `event_types`.
    """
    seconds: dict[str, float] = {}
    with _time_stage(seconds, "total"):
        with _time_stage(seconds, "load"):
            activity = _load_activity(events, event_types)
            record_counts = _count_records(activity)
        for section in _SECTIONS:
            with _time_stage(seconds, section.layout.name):
                result = _compute_section(activity, section).select(
                    *section.layout.json_fields()
                )
                result.write.json(
                    f"{output_dir}/{section.layout.name}", mode="overwrite"
                )
    report = {
        **record_counts,
        **{
            f"{stage}_time_sec": round(elapsed, 2) for stage, elapsed in seconds.items()
        },
        "throughput_per_sec": round(record_counts["total_records"] / seconds["total"]),
    }
    report_json = json.dumps(report, indent=2)
    files.write_text(events.sparkSession, f"{output_dir}/{REPORT_FILE}", report_json)
    return report


def read_sections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the four stored results into one DataFrame, ranked within each `section`."""
    sections = (
        _format_section_rows(
            _rank_within_scope(
                read_result(spark, output_dir, layout), layout.order(), size
            ),
            layout,
        )
        for layout, _, size in _SECTIONS
    )
    return union_by_name(*sections).select(
        "section",
        "rank",
        "window_start",
        "window_end",
        *PRODUCT_KEYS,
        "keyword",
        "event_count",
    )


def analyse_each_day(
    events: DataFrame, path: str, event_types: Sequence[str] = ()
) -> DataFrame:
    """Analyse each event date independently in a single pass and return the stored results.

    Overwrites the matching `event_date=.../section=...` JSON partitions under `path`.
    """
    date_keys = ["event_date"]
    activity = _load_activity(events, event_types).filter(F.col("pane").isNotNull())
    dated_activity = activity.withColumn(
        "event_date", utc_date(HOT_WINDOWS.start("pane"))
    )
    sections = (
        _format_section_rows(
            _compute_section(dated_activity, section, date_keys),
            section.layout,
            date_keys,
        )
        for section in _SECTIONS
    )
    results = union_by_name(*sections).select(
        *date_keys,
        "section",
        "rank",
        "window_start",
        *PRODUCT_KEYS,
        "keyword",
        "event_count",
    )
    replace_partitions(results, path, [*date_keys, "section"], "json")
    return events.sparkSession.read.json(path, results.schema).select(*results.columns)


@job
def batch_hot_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse the event log and return its hot lists and category totals."""
    output_dir = output_dir or scratch_path(spark, "batch_results")
    run_batch_analysis(read_table(spark, data_dir, "event_log"), output_dir)
    return read_sections(spark, output_dir)


@job
def batch_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse the event log and return the run's record counts, stage times and throughput."""
    output_dir = output_dir or scratch_path(spark, "batch_results")
    run_batch_analysis(read_table(spark, data_dir, "event_log"), output_dir)
    return decode_reports(read_report(spark, f"{output_dir}/{REPORT_FILE}")).select(
        *REPORT_FIELDS
    )
