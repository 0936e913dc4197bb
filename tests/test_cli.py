"""End-to-end CLI tests that use a local directory in place of the Kafka broker."""

import json
import signal
import threading
import time

import pytest

from shopheat.cli import main
from shopheat.schemas import BROWSE_TOPIC, RECORD_SCHEMA
from shopheat.sinks.topics import kafka_write_options
from shopheat.sources.topics import kafka_read_options, kafka_records, kafka_servers
from tests.compare import query_rows, assert_same_table, make_timestamp
from tests.live import Topic
from tests.tables import event, make_df


@pytest.fixture
def shopheat(spark, small_dir, tmp_path, capsys):
    """Provide a CLI runner that replaces placeholders with test paths and returns stdout."""
    placeholders = {
        "DATA": small_dir,
        "OUT": f"{tmp_path}/out",
        "TOPICS": f"{tmp_path}/topics",
        "STATE": f"{tmp_path}/state",
    }

    def run_command(command):
        parts = (arg.partition("/") for arg in command.split())
        main(
            [
                placeholders.get(head, head) + slash + tail
                for head, slash, tail in parts
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


PUBLISH_COMMAND = "publish --data DATA --topics TOPICS --output OUT"
STREAM_ARGS = "--output OUT --checkpoint STATE --once"
DAY_WINDOW_ARGS = "--window 172800 --slide 86400"


def read_json_lines(directory):
    texts = (path.read_text(encoding="utf-8") for path in directory.rglob("part-*"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_streaming_and_batch_jobs_consume_published_events(
    shopheat, small_dir, tmp_path
):
    shopheat(PUBLISH_COMMAND)
    (_, browse_count), (_, search_count) = query_rows(
        small_dir, "SELECT topic, count(*) FROM archive GROUP BY topic"
    )
    assert len(read_json_lines(tmp_path / "topics/topic=user_browse")) == browse_count

    assert "view_count" in shopheat(
        f"stream hot-products --source TOPICS {STREAM_ARGS} {DAY_WINDOW_ARGS} --show"
    )
    shopheat(f"stream hot-keywords --source TOPICS {STREAM_ARGS} {DAY_WINDOW_ARGS}")
    serve_output = shopheat("serve --results OUT")
    assert (
        serve_output.count("hot_products") == serve_output.count("hot_keywords") == 10
    )

    report = json.loads(shopheat("batch --input OUT/event_log --output OUT/batch"))
    assert (report["browse_records"], report["search_records"]) == (
        browse_count,
        search_count,
    )

    shopheat(f"stream latency-metrics --source DATA {STREAM_ARGS}")
    compare_output = shopheat(
        "compare --metrics OUT/latency_metrics --report OUT/batch/perf_report.json"
    )
    assert "latency_sec" in compare_output and "NULL" not in compare_output


def test_stream_applies_window_top_n_and_reader_options(spark, shopheat, tmp_path):
    (tmp_path / "topics").mkdir()
    topic = Topic(spark, tmp_path / "topics", "search_topic")
    for _ in range(2):
        topic.send(
            *(event(make_timestamp("00:07:10"), keyword=keyword) for keyword in "abcde")
        )
    options = "--top 3 --window 7200 --slide 3600 --option maxFilesPerTrigger=1"
    shopheat(f"stream hot-keywords --source TOPICS {STREAM_ARGS} {options}")
    window = {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T02:00:00.000Z"}
    records = read_json_lines(tmp_path / "out/hot_keywords")
    assert [(record["window"], record["batch_id"]) for record in records] == [
        (window, 1)
    ] * 3


@pytest.mark.parametrize(
    "line",
    [
        f"stream product-totals --watermark 5 --source DATA {STREAM_ARGS}",
        f"stream hot-keywords --event-types view --source DATA {STREAM_ARGS}",
        f"stream archive --show --source DATA {STREAM_ARGS}",
        "run topic_partition_health --data DATA --from 2024-01-01",
    ],
)
def test_rejects_inapplicable_options(shopheat, line):
    with pytest.raises(SystemExit, match="does not take|do nothing"):
        shopheat(line)


def test_batch_and_run_commands_filter_archive_by_date(
    spark, shopheat, small_dir, tmp_path
):
    daily_views_sql = "SELECT event_time::DATE, count(*) FROM live WHERE topic = 'user_browse' GROUP BY ALL"
    day, view_count = query_rows(small_dir, daily_views_sql)[-1]
    shopheat(f"stream archive --source DATA {STREAM_ARGS}")
    assert "files_after" in shopheat("compact --archive OUT/archive")
    event_args = f"--events OUT/archive --from {day} --to {day}"
    assert (
        json.loads(shopheat(f"batch {event_args} --output OUT/batch"))["browse_records"]
        == view_count
    )
    shopheat(f"run category_view_shares --data DATA {event_args} --output OUT")
    shares_df = spark.read.parquet(f"{tmp_path}/out/category_view_shares.parquet")
    assert shares_df.groupBy().sum("total_views").first()[0] == view_count


def test_sigint_stops_stream_after_current_batch_commits(spark, shopheat, tmp_path):
    def interrupt_first_batch():
        while not (tmp_path / "state/hot_products/offsets/0").exists():
            time.sleep(0.01)
        signal.raise_signal(signal.SIGINT)

    threading.Thread(target=interrupt_first_batch, daemon=True).start()
    shopheat("stream hot-products --source DATA --output OUT --checkpoint STATE")
    assert not spark.streams.active
    assert (tmp_path / "state/hot_products/commits/0").exists()


def test_publish_without_event_log(spark, shopheat, small_dir, tmp_path):
    shopheat("publish --data DATA --topics TOPICS --output OUT --no-log")
    messages = read_json_lines(tmp_path / "topics/topic=user_search")
    assert (
        len(messages)
        == spark.read.parquet(f"{small_dir}/search_events.parquet").count()
    )
    assert not any("topic" in message for message in messages)
    assert not (tmp_path / "out").exists()


def test_reads_compressed_topics_and_logs(shopheat, small_dir, tmp_path):
    shopheat(f"{PUBLISH_COMMAND} --compress")
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
    shopheat(f"stream hot-keywords --source TOPICS {STREAM_ARGS} {DAY_WINDOW_ARGS}")
    assert shopheat("serve --results OUT").count("hot_keywords") == 10
    report = json.loads(shopheat("batch --input OUT/event_log --output OUT/batch"))
    assert [(report["total_records"],)] == query_rows(
        small_dir, "SELECT count(*) FROM archive"
    )


def test_runs_jobs_by_name(spark, shopheat, tmp_path):
    assert "share_pct" in shopheat("run category_view_shares --data DATA")
    shopheat("run event_log_validation --data DATA --output OUT")
    assert spark.read.parquet(f"{tmp_path}/out/event_log_validation.parquet").count()
    assert (tmp_path / "out/checked_lines/zone=accepted").is_dir()


def test_kafka_uri_parsing_and_options():
    assert kafka_servers("s3a://bucket/topics") is None
    servers = kafka_servers("kafka://one:9092,two:9092")
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "user_browse",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert kafka_read_options(servers, BROWSE_TOPIC).items() >= expected.items()
    assert kafka_write_options(servers)["kafka.acks"] == "all"


def test_converts_kafka_messages_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = make_df(
        spark, [(None, b"{}", BROWSE_TOPIC, 2, 70, make_timestamp("12:00:00"))], schema
    )
    expected = make_df(
        spark, [(2, 70, make_timestamp("12:00:00"), b"{}")], RECORD_SCHEMA
    )
    assert_same_table(kafka_records(messages_df), expected)
