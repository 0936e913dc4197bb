import os
import time
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest

from shopheat.cli import main
from shopheat.plans.performance.delays import approx_send_delay_percentiles
from shopheat.plans.performance.runs import summarize_metrics
from shopheat.schemas import BROWSE_TOPIC
from shopheat.sources.replay import replay_batches, split_by_arrival
from shopheat.sources.run_logs import read_metrics_log
from shopheat.sources.tables import read_table
from shopheat.sources.topics import stream_topic
from shopheat.streaming.deployment import Deployment
from shopheat.streaming.latency import (
    start_live_latency,
    start_recorded_latency,
    stream_latency_metrics,
)
from tests.compare import query_rows, make_timestamp, collect_sorted_rows
from tests.live import CheckpointedRunner, Topic
from tests.tables import event

ALL_TABLES = ["awkward_dir", "medium_dir", "empty_dir"]


def is_percentile(value, values, share):
    """Return whether the rank of `value` in `values` is within tolerance of quantile `share`."""
    tolerance = 1 + len(values) / 10_000
    ranks = (
        rank for rank, candidate in enumerate(sorted(values), 1) if candidate == value
    )
    return any(abs(rank - share * len(values)) <= tolerance for rank in ranks)


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_recorded_metrics_match_per_batch_latencies(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    batches = query_rows(
        data_dir,
        """SELECT batch_id, row_number() OVER (ORDER BY batch_id), count(*),
                  list(latency) FILTER (latency > 0)
           FROM (SELECT *, (batch_id + 1) * 10000 - epoch_ms(producer_time) AS latency FROM records)
           WHERE topic = 'user_browse' GROUP BY batch_id""",
    )
    batches_with_latency = [batch for batch in batches if batch[-1]]
    rows = collect_sorted_rows(stream_latency_metrics(spark, data_dir))
    for row, (batch_id, batch_num, record_count, latencies) in zip(
        rows, batches_with_latency, strict=True
    ):
        batch_end = datetime(1970, 1, 1) + timedelta(seconds=10 * (batch_id + 1))
        mean, p95, p99, throughput = row[4:]
        assert row[:4] == (batch_id, batch_num, batch_end, record_count)
        assert (
            mean
            == round(mean, 2)
            == pytest.approx(sum(latencies) / len(latencies), abs=0.00501)
        )
        assert is_percentile(p95, latencies, 0.95) and is_percentile(
            p99, latencies, 0.99
        )
        assert throughput == round(record_count / 10)


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_hourly_delay_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_delays = query_rows(
        data_dir,
        """SELECT topic, date_trunc('hour', producer_time),
                  list(epoch_ms(producer_time) - epoch_ms(event_time))
           FROM archive WHERE producer_time > event_time GROUP BY ALL""",
    )
    rows = collect_sorted_rows(approx_send_delay_percentiles(spark, data_dir))
    for (*key, count, p50, p95, p99, max_delay), (*expected_key, delays) in zip(
        rows, hourly_delays, strict=True
    ):
        assert (key, count, max_delay) == (expected_key, len(delays), max(delays))
        assert all(map(is_percentile, (p50, p95, p99), [delays] * 3, (0.5, 0.95, 0.99)))


def test_interval_spanning_micro_batches_produces_one_metrics_row(spark, tmp_path):
    topic = Topic(spark, tmp_path)
    runner = CheckpointedRunner(start_recorded_latency, tmp_path, topic)
    topic.send(event(make_timestamp("12:00:01")), arrival=make_timestamp("12:00:02"))
    runner.run()
    topic.send(
        event(make_timestamp("12:00:07")),
        event(make_timestamp("12:00:10")),
        None,
        arrival=make_timestamp("12:00:08"),
    )
    metrics_df = runner.run_twice_over().select(
        "batch_num", "record_count", "avg_latency_ms"
    )
    assert collect_sorted_rows(metrics_df) == [(1, 4, 6000.0)]
    summary_df = summarize_metrics(
        read_metrics_log(spark, f"{tmp_path}/output/latency_metrics")
    )
    assert collect_sorted_rows(summary_df) == [(1, 1, 6000.0, 9000.0, 9000.0, 0.0)]


def test_metrics_are_unchanged_when_batches_are_replayed_in_reverse(spark, small_dir):
    deployment = Deployment.one_off(spark)
    batches = split_by_arrival(read_table(spark, small_dir, "browse_topic"), 4)
    for records_df in replay_batches(batches[::-1]):
        metrics_df = start_recorded_latency(records_df, deployment).finish()
    assert collect_sorted_rows(metrics_df) == collect_sorted_rows(
        stream_latency_metrics(spark, small_dir)
    )


def test_new_custom_length_interval_does_not_rewrite_earlier_output_files(
    spark, tmp_path
):
    topic = Topic(spark, tmp_path)
    runner = CheckpointedRunner(
        partial(start_recorded_latency, interval_seconds=2), tmp_path, topic
    )
    topic.send(
        *[event(make_timestamp("12:00:00"))] * 8, arrival=make_timestamp("12:00:01")
    )
    runner.run()
    initial_files = set((tmp_path / "output").rglob("part-*"))
    topic.send(event(make_timestamp("13:00:00")), arrival=make_timestamp("13:00:03"))
    metrics_df = runner.run().select("batch_num", "avg_latency_ms", "throughput")
    assert collect_sorted_rows(metrics_df) == [(1, 2000.0, 4), (2, 4000.0, 0)]
    assert initial_files < set((tmp_path / "output").rglob("part-*"))


def make_delayed_event(delay_seconds):
    return event(
        datetime.now(UTC).replace(tzinfo=None) - timedelta(seconds=delay_seconds)
    )


def test_live_probe_skips_backlog_and_measures_wall_clock_latency(spark, tmp_path):
    topic = Topic(spark, tmp_path)
    topic.send(make_delayed_event(9000))
    start_time = time.time()
    os.utime(topic.path / "0.parquet", (start_time - 60, start_time - 60))
    records_df = stream_topic(
        spark, str(topic.path), BROWSE_TOPIC, written_since=start_time - 5
    )
    probe = start_live_latency(
        records_df, Deployment(f"{tmp_path}/out", f"{tmp_path}/state", 0.1)
    )
    try:
        for batch in (
            [make_delayed_event(100), make_delayed_event(-9000), None],
            [None],
        ):
            topic.send(*batch)
            probe.query.processAllAvailable()
    finally:
        probe.query.stop()
    (row,) = probe.read().collect()
    assert row.record_count == 3
    assert 100_000 <= row.avg_latency_ms <= 100_001 + (time.time() - start_time) * 1000
    assert row.avg_latency_ms == row.p95_latency_ms == row.p99_latency_ms
    assert start_time <= row.timestamp <= time.time()


def test_live_probe_tolerates_expired_source_files(spark, tmp_path):
    topic = Topic(spark, tmp_path)
    runner = CheckpointedRunner(start_live_latency, tmp_path, topic)
    topic.send(make_delayed_event(1))
    topic.send(make_delayed_event(1), make_delayed_event(1))
    runner.run()
    for path in [topic.path / "0.parquet", *tmp_path.glob("checkpoints/*/commits/*")]:
        path.unlink()
    assert collect_sorted_rows(runner.run().select("batch_id", "record_count")) == [
        (0, 2)
    ]


def test_restarted_probe_measures_records_sent_during_downtime(spark, tmp_path):
    topic = Topic(spark, tmp_path)
    path_args = (
        f"--source {topic.path} --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    for count in (0, 1, 500):
        topic.send(*[make_delayed_event(1)] * count)
        time.sleep(1.1)
        main(f"stream perf-metrics {path_args} --once".split(), spark)
    first, second = (
        spark.read.json(f"{tmp_path}/out/perf_metrics").orderBy("batch_id").collect()
    )
    assert (first.record_count, second.record_count) == (1, 500)
    assert second.throughput == pytest.approx(
        500 / (second.timestamp - first.timestamp), rel=0.3
    )
