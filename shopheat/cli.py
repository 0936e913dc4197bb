"""Command-line interface. Locations can be any path or URI accessible to Spark."""

import argparse
import inspect
import json
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopheat.functions.times import ALL_DATES, DateRange
from shopheat.jobs import get_all_jobs
from shopheat.operators.ranking import DEFAULT_TOP_N
from shopheat.operators.windows import HOT_WINDOWS, SlidingWindows
from shopheat.plans.analysis.batch_analysis import (
    analyse_events,
    read_sections,
    run_batch_analysis,
)
from shopheat.plans.performance import runs
from shopheat.plans.serving.hot_lists import read_published_hot_lists
from shopheat.schemas import (
    BROWSE_TOPIC,
    EVENT_TYPES,
    SEARCH_TOPIC,
    TRIGGER_SECONDS,
    WATERMARK_SECONDS,
)
from shopheat.session import build_session
from shopheat.sinks.change_table import TARGET_FILE_BYTES
from shopheat.sinks.tables import replace_table
from shopheat.sinks.topics import publish
from shopheat.sources.catalogs import read_products
from shopheat.sources.event_log import read_lines
from shopheat.sources.events import filter_by_dates, union_topics
from shopheat.sources.run_logs import read_metrics_log, read_report
from shopheat.sources.stored_events import read_stored_events, select_topic_events
from shopheat.sources.tables import DataFolder, read_table, read_tables
from shopheat.sources.topics import stream_topic
from shopheat.streaming import (
    archive,
    hot_lists,
    latency,
    matches,
    surges,
    totals,
    window_tables,
)
from shopheat.streaming.deployment import Deployment, RunningJob
from shopheat.streaming.trigger_report import start_measured_product_windows
from shopheat.streaming.windows import Windowing

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_MAX_DISPLAY_ROWS = 100

_EVENT_TABLES = {"browse_events": BROWSE_TOPIC, "search_events": SEARCH_TOPIC}


class _StreamSpec(NamedTuple):
    """A streaming job's start function, required inputs and supported options."""

    start: Callable[..., RunningJob]
    inputs: str
    options: str = ""


_WINDOW_OPTIONS = "window slide watermark"
_HOT_LIST_OPTIONS = f"{_WINDOW_OPTIONS} top show"
_STREAMS = {
    "hot-products": _StreamSpec(
        hot_lists.start_hot_products, "browse", f"{_HOT_LIST_OPTIONS} event_types"
    ),
    "hot-keywords": _StreamSpec(
        hot_lists.start_hot_keywords, "search", _HOT_LIST_OPTIONS
    ),
    "closed-window-products": _StreamSpec(
        hot_lists.start_closed_window_products, "browse", _HOT_LIST_OPTIONS
    ),
    "any-window-products": _StreamSpec(
        hot_lists.start_any_window_products, "browse", _HOT_LIST_OPTIONS
    ),
    "keyword-history": _StreamSpec(
        hot_lists.start_keyword_history, "search", f"{_WINDOW_OPTIONS} top"
    ),
    "keyword-platforms": _StreamSpec(
        window_tables.start_keyword_platforms, "search", _WINDOW_OPTIONS
    ),
    "keyword-surges": _StreamSpec(
        surges.start_keyword_surges, "search", _WINDOW_OPTIONS
    ),
    "product-windows": _StreamSpec(
        window_tables.start_product_windows, "browse", _WINDOW_OPTIONS
    ),
    "trigger-report": _StreamSpec(
        start_measured_product_windows, "browse", _WINDOW_OPTIONS
    ),
    "complete-product-windows": _StreamSpec(
        window_tables.start_complete_product_windows, "browse", "window slide"
    ),
    "window-visitors": _StreamSpec(
        window_tables.start_window_visitors, "browse", _WINDOW_OPTIONS
    ),
    "category-minutes": _StreamSpec(
        window_tables.start_category_minutes, "browse catalog", "watermark products"
    ),
    "product-totals": _StreamSpec(totals.start_product_totals, "browse"),
    "purchase-matches": _StreamSpec(
        matches.start_purchase_matches, "search browse", "watermark"
    ),
    "archive": _StreamSpec(archive.start_archive, "browse search"),
    "latency-metrics": _StreamSpec(latency.start_recorded_latency, "browse"),
    "perf-metrics": _StreamSpec(latency.start_live_latency, "newest_browse", "show"),
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _filter_supported_kwargs(function: Callable, **kwargs: object) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _await_termination(job: RunningJob, duration: float) -> None:
    """Wait for the job to finish. Ctrl-C and SIGTERM stop it after the current micro-batch."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.finish(duration or None, stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish archived events from a data folder to the topics and the event log."""
    events = union_topics(*read_tables(spark, options.data, *_EVENT_TABLES))
    log_path = None if options.no_log else f"{options.output}/event_log"
    publish(events, options.topics, log_path, options.compress, **dict(options.option))


def _validate_stream_options(options: Options) -> dict[str, object]:
    """Return the stream-specific options provided, exiting on unsupported or missing options."""
    names = {name for spec in _STREAMS.values() for name in spec.options.split()}
    provided = {
        name: value for name in names if (value := getattr(options, name)) is not None
    }
    supported = _STREAMS[options.name].options.split()
    if unsupported := sorted(
        f"--{name.replace('_', '-')}" for name in provided.keys() - supported
    ):
        raise SystemExit(f"{options.name} does not take {', '.join(unsupported)}")
    if "products" in supported and "products" not in provided:
        raise SystemExit(f"{options.name} needs --products")
    return provided


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Start a streaming job, or resume it from its checkpoint."""
    spec = _STREAMS[options.name]
    provided = _validate_stream_options(options)
    trigger_seconds = None if options.once else options.trigger
    deployment = Deployment(
        options.output, options.checkpoint, trigger_seconds, "show" in provided
    )

    def read_topic(name: str, written_since: float | None = None) -> DataFrame:
        return stream_topic(
            spark, options.source, name, written_since, **dict(options.option)
        )

    readers = {
        "browse": lambda: read_topic(BROWSE_TOPIC),
        "search": lambda: read_topic(SEARCH_TOPIC),
        "newest_browse": lambda: read_topic(
            BROWSE_TOPIC, latency.get_first_start_time(spark, deployment)
        ),
        "catalog": lambda: read_products(spark, options.products),
    }
    windows = SlidingWindows(
        provided.get("window", HOT_WINDOWS.length_seconds),
        provided.get("slide", HOT_WINDOWS.slide_seconds),
    )
    kwargs = _filter_supported_kwargs(
        spec.start,
        windowing=Windowing(windows, provided.get("watermark", WATERMARK_SECONDS)),
        size=provided.get("top", DEFAULT_TOP_N),
        event_types=provided.get("event_types", ()),
        interval_seconds=options.trigger,
    )
    sources = (readers[name]() for name in spec.inputs.split())
    _await_termination(spec.start(*sources, deployment, **kwargs), options.duration)


def _run_batch(spark: SparkSession, options: Options) -> None:
    """Run the timed batch analysis on an event log or on stored events."""
    dates = DateRange(options.first, options.last)
    if options.events:
        events = read_stored_events(spark, options.events, dates)
        report = analyse_events(events, options.output, options.event_types)
    else:
        lines = read_lines(spark, options.input)
        report = run_batch_analysis(lines, options.output, options.event_types, dates)
    if options.show:
        _show(read_sections(spark, options.output).orderBy("section", "rank"))
    print(json.dumps(report, indent=2))


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact small files in the stream archive's completed date partitions."""
    summary = archive.compact_archive(spark, options.archive, options.target_bytes)
    _show(summary.orderBy("event_date", "topic", ascending=False))


def _serve(spark: SparkSession, options: Options) -> None:
    """Print the published product and keyword hot lists."""
    _show(read_published_hot_lists(spark, options.results).orderBy("list_name", "rank"))


def _compare(spark: SparkSession, options: Options) -> None:
    """Print a stream's metrics and a batch run's timings, and compare the two."""
    metrics = read_metrics_log(spark, options.metrics)
    report = read_report(spark, options.report)
    _show(runs.compute_metrics_trend(metrics).orderBy("batch_id", ascending=False))
    _show(runs.summarize_metrics(metrics))
    _show(runs.compute_stage_shares(report))
    _show(runs.compare_modes(metrics, report))


def _build_data_folder(
    spark: SparkSession, options: Options, dates: DateRange
) -> DataFolder:
    """Build a `DataFolder`, applying any `--events` override and date filter to its event tables."""

    def load_events(name: str) -> DataFrame:
        if options.events:
            return select_topic_events(
                read_stored_events(spark, options.events, dates), _EVENT_TABLES[name]
            )
        return filter_by_dates(read_table(spark, options.data, name), dates)

    overridden_tables = _EVENT_TABLES if options.events or dates != ALL_DATES else ()
    return DataFolder(
        options.data, {name: load_events(name) for name in overridden_tables}
    )


def _run_job(spark: SparkSession, options: Options) -> None:
    """Run a job on a data folder, and print or store its result."""
    job = get_all_jobs()[options.job]
    dates = DateRange(options.first, options.last)
    kwargs = _filter_supported_kwargs(job, output_dir=options.output, dates=dates)
    folder = _build_data_folder(
        spark, options, ALL_DATES if "dates" in kwargs else dates
    )
    result = job(spark, folder, **kwargs)
    if folder.replaced and not folder.used:
        raise SystemExit(f"--events, --from and --to do nothing for {options.job}")
    if options.output:
        replace_table(result, f"{options.output}/{options.job}.parquet")
    else:
        _show(result)


def _format_job_list() -> str:
    return "\n".join(
        f"{name}: {inspect.getdoc(job)}" for name, job in get_all_jobs().items()
    )


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option for Spark's reader or writer of the topics; may be repeated",
    )


def _add_window_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "windows, in seconds; a change needs a new checkpoint"
    )
    group.add_argument(
        "--window", type=int, help=f"default {HOT_WINDOWS.length_seconds}"
    )
    group.add_argument("--slide", type=int, help=f"default {HOT_WINDOWS.slide_seconds}")
    group.add_argument("--watermark", type=int, help=f"default {WATERMARK_SECONDS}")


def _add_event_types_option(parser: argparse.ArgumentParser, text: str) -> None:
    parser.add_argument("--event-types", nargs="+", choices=EVENT_TYPES, help=text)


def _add_date_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "a range of dates, both included; by default all history"
    )
    group.add_argument("--from", dest="first", type=date.fromisoformat, metavar="DATE")
    group.add_argument("--to", dest="last", type=date.fromisoformat, metavar="DATE")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopheat", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command_name", required=True)

    def add_command(
        name: str, command: Command, **kwargs: object
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    publish_cmd = add_command("publish", _publish)
    publish_cmd.add_argument("--data", required=True, help="the folder of tables")
    publish_cmd.add_argument(
        "--topics", required=True, help="kafka://host:port, or a folder"
    )
    _add_topic_options(publish_cmd)
    publish_cmd.add_argument(
        "--output", required=True, help="the log goes to event_log in here"
    )
    publish_cmd.add_argument(
        "--no-log", action="store_true", help="write to the topics only"
    )
    publish_cmd.add_argument(
        "--compress", action="store_true", help="gzip topic folders and the log"
    )

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument(
        "--source", required=True, help="kafka://host:port, a table or a folder"
    )
    _add_topic_options(stream_cmd)
    stream_cmd.add_argument("--output", required=True)
    stream_cmd.add_argument(
        "--checkpoint", required=True, help="a folder that all executors share"
    )
    stream_cmd.add_argument(
        "--duration", type=float, default=0, help="seconds to run; 0 is no limit"
    )
    stream_cmd.add_argument(
        "--trigger",
        type=int,
        default=TRIGGER_SECONDS,
        help="in seconds; also the interval of latency-metrics",
    )
    stream_cmd.add_argument(
        "--once", action="store_true", help="take what is waiting, then stop"
    )
    stream_cmd.add_argument(
        "--show", action="store_true", default=None, help="print each result"
    )
    stream_cmd.add_argument(
        "--products", help="the product dictionary, for category-minutes"
    )
    stream_cmd.add_argument("--top", type=int, help="the length of a hot list")
    _add_event_types_option(stream_cmd, "count only these, for hot-products")
    _add_window_options(stream_cmd)

    batch_cmd = add_command("batch", _run_batch)
    source_group = batch_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="JSON lines, or a Parquet table of lines")
    source_group.add_argument("--events", help="the columnar log or the stream archive")
    _add_date_options(batch_cmd)
    batch_cmd.add_argument("--output", required=True)
    _add_event_types_option(batch_cmd, "count only these as views")
    batch_cmd.add_argument("--show", action="store_true", help="print the results")

    compact_cmd = add_command("compact", _compact)
    compact_cmd.add_argument(
        "--archive", required=True, help="the folder of the stream archive"
    )
    compact_cmd.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="per file"
    )

    serve_cmd = add_command("serve", _serve)
    serve_cmd.add_argument(
        "--results", required=True, help="the output folder of streams or a batch"
    )

    compare_cmd = add_command("compare", _compare)
    compare_cmd.add_argument(
        "--metrics", required=True, help="a file or folder of metrics lines"
    )
    compare_cmd.add_argument("--report", required=True, help="a perf_report.json")

    run_cmd = add_command(
        "run",
        _run_job,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_cmd.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="one of the jobs below"
    )
    run_cmd.add_argument("--data", required=True, help="the folder of tables")
    run_cmd.add_argument(
        "--events", help="a columnar log or stream archive to take the events from"
    )
    _add_date_options(run_cmd)
    run_cmd.add_argument(
        "--output", help="where to keep the result and the job's own tables"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session(f"shopheat {options.command_name}", options.master)
    options.command(spark, options)
