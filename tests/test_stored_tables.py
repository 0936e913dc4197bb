"""Test the on-disk output and rerun behaviour of batch jobs that persist tables."""

import gzip
import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopheat.definitions import load_sql_definition
from shopheat.functions.times import DateRange
from shopheat.plans.analysis.batch_analysis import (
    analyse_events,
    batch_hot_analysis,
    batch_run_report,
    read_sections,
    run_batch_analysis,
)
from shopheat.plans.catalog.maintenance import catalog_upsert
from shopheat.plans.ingest.decoding import event_log_to_columnar, event_log_validation
from shopheat.plans.ingest.delivery import publish_events_dual_write
from shopheat.plans.products.daily_counts import (
    apply_loads,
    incremental_daily_counts,
    read_daily_counts,
)
from shopheat.plans.products.window_history import (
    backfill_history,
    product_window_counts,
    read_history,
    store_history,
)
from shopheat.plans.products.windowed import count_by_window
from shopheat.plans.serving.hot_lists import read_published_hot_lists
from shopheat.schemas import (
    BATCH_STAGES,
    BROWSE_TOPIC,
    EVENT_FIELDS,
    SEARCH_TOPIC,
    text_schema,
)
from shopheat.sinks.topics import publish
from shopheat.sources.event_log import read_lines
from shopheat.sources.stored_events import read_stored_events
from tests.compare import (
    query_rows,
    assert_same_table,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import event, make_df, message, write_tables


def read_json_lines(directory):
    texts = (
        path.read_text(encoding="utf-8")
        for path in sorted(directory.glob("part-*.json"))
    )
    return [json.loads(line) for text in texts for line in text.splitlines()]


@pytest.fixture
def log_file(tmp_path):
    browse_fields = {
        "topic": BROWSE_TOPIC,
        "product_id": "p_1",
        "product_name": "灯",
        "category": "Home",
    }
    events = [
        event(make_timestamp("00:07:10"), event_type="view", **browse_fields),
        event(make_timestamp("00:11:10"), event_type="purchase", **browse_fields),
        event(make_timestamp("00:07:10"), topic=SEARCH_TOPIC, keyword="tea"),
    ]
    path = tmp_path / "log.json"
    path.write_text(
        "\n".join([*map(message, events), "", "not json"]), encoding="utf-8"
    )
    return str(path)


def test_batch_analysis_overwrites_outputs_and_report(spark, log_file, tmp_path):
    for event_types, view_count in [(["purchase"], 1), ((), 2)]:
        report = run_batch_analysis(
            read_lines(spark, log_file), str(tmp_path), event_types
        )
        product_row = {
            "product_id": "p_1",
            "product_name": "灯",
            "view_count": view_count,
        }
        assert read_json_lines(tmp_path / "hot_products") == [
            {**product_row, "category": "Home"}
        ]
        assert read_json_lines(tmp_path / "hot_keywords") == [
            {"keyword": "tea", "search_count": 1}
        ]
        category_row = {"category": "Home", "total_views": view_count}
        assert read_json_lines(tmp_path / "category_stats") == [category_row]
        assert json.loads((tmp_path / "perf_report.json").read_text()) == report
        assert report["total_records"] == 4
    window = {"start": "2024-01-01T00:07:00.000Z", "end": "2024-01-01T00:12:00.000Z"}
    assert read_json_lines(tmp_path / "windowed_products")[0] == {
        **product_row,
        "window": window,
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_run_report_has_correct_counts_and_consistent_timings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = batch_run_report(spark, data_dir).first()
    assert [report[:3]] == query_rows(
        data_dir,
        r"""SELECT count(*), count(*) FILTER (topic = 'user_browse'),
                   count(*) FILTER (topic = 'user_search')
            FROM log_lines WHERE regexp_matches(text, '\S')""",
    )
    stage_durations = [report[f"{stage}_time_sec"] for stage in BATCH_STAGES]
    assert (
        min(stage_durations) >= 0
        and sum(stage_durations) <= report.total_time_sec + 0.03
    )
    min_rate, max_rate = (
        report.total_records / (report.total_time_sec + e) for e in (0.005, -0.005)
    )
    assert min_rate - 0.5 <= report.throughput_per_sec <= max_rate + 0.5


def test_serving_reads_all_data_files_and_ignores_other_files(spark, tmp_path):
    assert read_published_hot_lists(spark, str(tmp_path)).count() == 0
    output_dir = tmp_path / "hot_keywords"
    output_dir.mkdir()
    assert read_published_hot_lists(spark, str(tmp_path)).count() == 0
    lines = [
        json.dumps({"keyword": f"k{count}", "search_count": count})
        for count in range(12)
    ]
    (output_dir / "part-0.json").write_text("\n\n".join(lines[::2]))
    (output_dir / "part-1.json").write_text("\n  \n".join(lines[1::2]))
    for marker in ("_SUCCESS", "READY", ".part-2.json.draft"):
        (output_dir / marker).write_text("not data")
    published_df = read_published_hot_lists(spark, str(tmp_path)).select(
        "rank", "keyword"
    )
    assert collect_sorted_rows(published_df) == [
        (rank, f"k{12 - rank}") for rank in range(1, 11)
    ]


@pytest.mark.parametrize(
    "job",
    [
        event_log_to_columnar,
        event_log_validation,
        product_window_counts,
        incremental_daily_counts,
        publish_events_dual_write,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    second_result = job(spark, awkward_dir, str(tmp_path))
    assert_same_table(second_result, run_sql(awkward_dir, load_sql_definition(job)))


def read_gzip_lines(directory):
    texts = (
        gzip.decompress(path.read_bytes()).decode("utf-8")
        for path in directory.glob("part-*")
    )
    return sorted(line for text in texts for line in text.splitlines())


def test_dual_write_compresses_output(spark, tmp_path):
    keywords = [f"茶 {i:04d}" for i in range(2000)]
    data_dir = write_tables(
        tmp_path, search_events=[{"keyword": word} for word in keywords]
    )
    counts = publish_events_dual_write(spark, data_dir, f"{tmp_path}/out")
    copies = collect_sorted_rows(counts.select("keyword", "topic_copies", "log_copies"))
    assert copies == [(word, 1, 1) for word in keywords]
    for subdir, topic_field in [
        ("topics/topic=user_search", ""),
        ("event_log", '"topic":"user_search",'),
    ]:
        output_dir = tmp_path / "out" / subdir
        lines = [f'{{{topic_field}"keyword":"{word}"}}' for word in keywords]
        assert (
            sum(path.stat().st_size for path in output_dir.glob("part-*"))
            < len("".join(lines)) / 4
        )
        assert read_gzip_lines(output_dir) == lines


def test_compressed_output_of_one_task_is_split_for_parallel_reads(spark, tmp_path):
    null_columns = {field: F.lit(None).cast("string") for field in EVENT_FIELDS}
    events = spark.range(0, 250_000, 1, 1).withColumns(
        {"topic": F.lit(SEARCH_TOPIC), **null_columns}
    )
    publish(events, f"{tmp_path}/topics", f"{tmp_path}/log", compress=True)
    for subdir in ("topics/topic=user_search", "log"):
        rows_per_file = (
            spark.read.text(f"{tmp_path}/{subdir}")
            .groupBy("_metadata.file_name")
            .count()
        )
        assert collect_sorted_rows(rows_per_file.select("count")) == [
            (50_000,),
            (100_000,),
            (100_000,),
        ]


def test_publish_uses_dynamic_partitioning_only_for_unknown_topics(
    spark, tmp_path, monkeypatch
):
    original_partition_by = DataFrameWriter.partitionBy
    partitioned_topics = []

    def spy_partition_by(writer, *columns):
        partitioned_topics.extend(collect_sorted_rows(writer._df.select("topic")))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    topics = ["returns", BROWSE_TOPIC, SEARCH_TOPIC, None]
    rows = [{"topic": topic, "user_id": "u_1"} for topic in topics]
    publish(make_df(spark, rows, text_schema(["topic", *EVENT_FIELDS])), str(tmp_path))
    published_df = spark.read.text(str(tmp_path)).select("topic", "value")
    assert collect_sorted_rows(published_df) == [
        (topic, '{"user_id":"u_1"}') for topic in topics
    ]
    assert partitioned_topics == [("returns",), (None,)]


def test_columnar_log_is_partitioned_and_usable_downstream(spark, small_dir, tmp_path):
    events = event_log_to_columnar(spark, small_dir, str(tmp_path))
    assert list(tmp_path.glob("events/topic=user_search/event_date=*/*.parquet"))
    counts = count_by_window(events.filter(F.col("topic") == BROWSE_TOPIC))
    assert collect_sorted_rows(counts.agg(F.sum("view_count"))) == query_rows(
        small_dir,
        "SELECT 5 * count(event_time) FROM log_lines WHERE topic = 'user_browse'",
    )


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    event_log_validation(spark, awkward_dir, str(tmp_path))
    zone_paths = (
        f"{tmp_path}/checked_lines/zone={zone}" for zone in ("accepted", "quarantine")
    )
    assert collect_sorted_rows(
        spark.read.parquet(*zone_paths).select("line_id", "line_text")
    ) == query_rows(
        awkward_dir, r"FROM event_log WHERE regexp_matches(line_text, '\S')"
    )


def test_catalog_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_rows = collect_sorted_rows(catalog_upsert(spark, awkward_dir, str(tmp_path)))
    second_rows = collect_sorted_rows(catalog_upsert(spark, awkward_dir, str(tmp_path)))
    assert {row[-1] for row in first_rows} == {"inserted", "updated", "unchanged"}
    assert second_rows == [(*row[:-1], "unchanged") for row in first_rows]
    changes_df = spark.read.parquet(f"{tmp_path}/product_catalog").filter("version > 0")
    assert changes_df.count() == sum(row[-1] != "unchanged" for row in first_rows)


def list_part_files(directory):
    return set(directory.rglob("part-*"))


def test_incremental_loads_resume_and_apply_late_events(spark, tmp_path):
    event_and_sent_days = [(1, 1), (2, 2), (2, 3), (3, 3)]
    events = [
        event(
            make_timestamp("09:00:00", event_day), make_timestamp("09:00:00", sent_day)
        )
        for event_day, sent_day in event_and_sent_days
    ]
    browse_df = make_df(spark, events, "browse_events")
    path = str(tmp_path)
    apply_loads(browse_df, path, DateRange(last=date(2024, 1, 2)))
    assert read_daily_counts(spark, path).count() == 2
    first_day_files = list_part_files(tmp_path / "event_date=2024-01-01")

    apply_loads(browse_df, path)
    assert list_part_files(tmp_path / "event_date=2024-01-01") == first_day_files
    assert collect_sorted_rows(read_daily_counts(spark, path)) == [
        (date(2024, 1, 1), None, 1, 0, date(2024, 1, 1)),
        (date(2024, 1, 2), None, 2, 1, date(2024, 1, 3)),
        (date(2024, 1, 3), None, 1, 0, date(2024, 1, 3)),
    ]


def test_incremental_daily_counts_match_full_recompute(spark, tmp_path):
    scenarios = {
        "a clock in the future": [make_timestamp("09:00:00"), datetime(2030, 5, 5)],
        "half a day, after a skipped one": [make_timestamp("09:00:00", 3)],
        "the skipped day": [make_timestamp("09:00:00", 2)],
        "a slow clock on an applied date": [make_timestamp("20:00:00", 2)],
        "the rest of the half day": [make_timestamp("23:59:00", 3)],
        "the same loads again": [],
    }
    all_timestamps, path = [], str(tmp_path)
    for scenario, timestamps in scenarios.items():
        all_timestamps += timestamps
        affected_partitions = {f"event_date={ts.date()}" for ts in timestamps}
        unaffected_files = {
            file
            for file in list_part_files(tmp_path)
            if affected_partitions.isdisjoint(file.parts)
        }
        apply_loads(make_df(spark, map(event, all_timestamps), "browse_events"), path)
        counts = collect_sorted_rows(
            read_daily_counts(spark, path).select("event_date", "view_count")
        )
        assert dict(counts) == Counter(ts.date() for ts in all_timestamps), scenario
        assert unaffected_files <= list_part_files(tmp_path), scenario
    with pytest.raises(ValueError, match="2024-01-03 lacks events"):
        apply_loads(make_df(spark, [event(all_timestamps[-1])], "browse_events"), path)


def test_minimum_timestamp_gets_separate_load_date(spark, tmp_path):
    browse_df = make_df(
        spark, [event(datetime.min), event(make_timestamp("09:00:00"))], "browse_events"
    )
    apply_loads(browse_df, str(tmp_path))
    loads = read_daily_counts(spark, str(tmp_path)).select(
        "last_load_date", "view_count"
    )
    assert collect_sorted_rows(loads) == [(date.min, 1), (date(2024, 1, 1), 1)]


def test_backfill_rewrites_only_target_dates_including_windows_spanning_midnight(
    spark, tmp_path
):
    on_time_events = [event(make_timestamp("12:00:00", day)) for day in (1, 2, 3)]
    late_events = [
        event(make_timestamp("12:00:00", 1)),
        event(make_timestamp("12:00:00", 2)),
        event(make_timestamp("00:02:00", 3)),
    ]
    path = str(tmp_path)
    backfill_date = date(2024, 1, 2)
    store_history(
        count_by_window(make_df(spark, on_time_events, "browse_events")), path
    )
    unaffected_files = list_part_files(tmp_path) - list_part_files(
        tmp_path / f"window_date={backfill_date}"
    )
    for _ in range(2):
        browse_df = make_df(spark, on_time_events + late_events, "browse_events")
        backfill_history(browse_df, path, DateRange(backfill_date, backfill_date))
        totals = collect_sorted_rows(
            read_history(spark, path).groupBy("window_date").sum("view_count")
        )
        assert [total for _, total in totals] == [
            5,
            12,
            5,
        ] and unaffected_files < list_part_files(tmp_path)


def test_analysis_results_match_for_columnar_and_json_logs(
    spark, awkward_dir, tmp_path
):
    event_log_to_columnar(spark, awkward_dir, str(tmp_path))
    analyse_events(read_stored_events(spark, f"{tmp_path}/events"), str(tmp_path))
    assert_same_table(
        read_sections(spark, str(tmp_path)), batch_hot_analysis(spark, awkward_dir)
    )
