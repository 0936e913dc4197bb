"""Test published hot lists across micro-batches. Each run restarts from the job's checkpoint."""

import functools
import json
import random
import time
from datetime import timedelta

import pytest

from shopheat.plans.serving.hot_lists import read_published_hot_lists
from shopheat.schemas import BROWSE_TOPIC
from shopheat.sinks.topics import publish
from shopheat.sources.events import union_topics
from shopheat.sources.topics import stream_topic
from shopheat.streaming import hot_lists
from shopheat.streaming.deployment import Deployment
from tests.compare import make_timestamp, collect_sorted_rows
from tests.live import CheckpointedRunner, Topic
from tests.tables import event, make_df


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path)


def views(time_str, products):
    return [
        event(make_timestamp(time_str), product_id=product, keyword=product)
        for product in products
    ]


def listed(df):
    return collect_sorted_rows(
        df.select("rank", "window_start", "product_id", "view_count")
    )


def read_published_lines(base_dir, list_name):
    (path,) = (base_dir / "output" / list_name).glob("part-*.json")
    return [json.loads(line) for line in path.read_text(encoding="utf-8").splitlines()]


def test_ranking_includes_products_absent_from_current_batch(topic, tmp_path):
    runner = CheckpointedRunner(
        functools.partial(hot_lists.start_hot_products, size=2), tmp_path, topic
    )
    window_start = make_timestamp("00:07:00")
    topic.send(*views("00:07:10", "aaaabbc"))
    assert listed(runner.run()) == [
        (1, window_start, "a", 4),
        (2, window_start, "b", 2),
    ]
    topic.send(*views("00:07:40", "cc"))
    assert listed(runner.run_twice_over()) == [
        (1, window_start, "a", 4),
        (2, window_start, "c", 3),
    ]
    topic.send(*views("00:07:59.999", "aaa"), *views("00:08:00", "b"))
    assert listed(runner.run()) == [(1, make_timestamp("00:08:00"), "b", 1)]


def test_late_empty_and_malformed_batches_do_not_change_hot_list(topic, tmp_path):
    runner = CheckpointedRunner(hot_lists.start_hot_products, tmp_path, topic)
    topic.send(*views("00:10:05", "a"))
    runner.run()
    initial_records = read_published_lines(tmp_path, "hot_products")
    for batch in (
        views("00:09:50", "bbb"),
        views("00:02:00", "bbb"),
        [],
        [b"{cut", None],
    ):
        topic.send(*batch)
        runner.run()
        assert read_published_lines(tmp_path, "hot_products") == initial_records


def test_hot_list_is_republished_when_top_counts_are_unchanged(topic, tmp_path):
    runner = CheckpointedRunner(
        functools.partial(hot_lists.start_hot_products, size=1), tmp_path, topic
    )
    for batch_id, products in enumerate(["aaa", "b"]):
        topic.send(*views("00:07:10", products))
        runner.run()
        (record,) = read_published_lines(tmp_path, "hot_products")
        assert (record["product_id"], record["batch_id"]) == ("a", batch_id)


def test_published_records_include_metadata_and_can_be_served(spark, topic, tmp_path):
    topic.send(*views("00:07:10", ["茶", "茶", None]))
    CheckpointedRunner(hot_lists.start_hot_keywords, tmp_path, topic).run()
    top_record, _ = read_published_lines(tmp_path, "hot_keywords")
    assert top_record.pop("process_time").endswith("Z")
    assert top_record == {
        "keyword": "茶",
        "search_count": 2,
        "window": {
            "start": "2024-01-01T00:07:00.000Z",
            "end": "2024-01-01T00:12:00.000Z",
        },
        "batch_id": 0,
    }
    published_df = read_published_hot_lists(spark, f"{tmp_path}/output")
    assert collect_sorted_rows(
        published_df.select("rank", "keyword", "event_count")
    ) == [(1, "茶", 2), (2, None, 1)]


def test_hot_list_is_independent_of_record_order_and_batch_boundaries(
    spark, tmp_path_factory
):
    rng = random.Random(4)
    events = [
        event(
            make_timestamp("00:05:00") + timedelta(seconds=rng.randrange(120)),
            product_id=product,
        )
        for product in rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)
    ]

    def run_batches(batches):
        base_dir = tmp_path_factory.mktemp("stream")
        topic = Topic(spark, base_dir)
        runner = CheckpointedRunner(hot_lists.start_hot_products, base_dir, topic)
        for batch in batches:
            topic.send(*batch)
            result = runner.run()
        return listed(result)

    assert run_batches([events[start::4] for start in range(4)]) == run_batches(
        [events]
    )


def test_hot_products_filter_by_event_type(topic, tmp_path):
    product_events = [*[("a", "view")] * 3, ("b", "purchase"), ("b", "view")]
    topic.send(
        *(
            event(make_timestamp("00:07:10"), product_id=product, event_type=event_type)
            for product, event_type in product_events
        )
    )
    start_query = functools.partial(
        hot_lists.start_hot_products, event_types=["purchase"]
    )
    assert listed(CheckpointedRunner(start_query, tmp_path, topic).run()) == [
        (1, make_timestamp("00:07:00"), "b", 1)
    ]


def test_closed_window_list_updates_only_when_newer_window_closes(topic, tmp_path):
    runner = CheckpointedRunner(hot_lists.start_closed_window_products, tmp_path, topic)
    topic.send(*views("00:07:10", "aab"), *views("00:08:29.999", "c"))
    assert listed(runner.run()) == []
    topic.send(*views("00:08:30", "c"))
    assert listed(runner.run()) == [
        (1, make_timestamp("00:03:00"), "a", 2),
        (2, make_timestamp("00:03:00"), "b", 1),
    ]
    initial_records = read_published_lines(tmp_path, "closed_window_products")
    topic.send(*views("00:07:20", "bbb"), *views("00:08:45", "c"))
    runner.run()
    assert read_published_lines(tmp_path, "closed_window_products") == initial_records
    topic.send(*views("00:09:30", "d"))
    assert [row[1:] for row in listed(runner.run())] == [
        (make_timestamp("00:04:00"), product, count)
        for product, count in [("b", 4), ("c", 3), ("a", 2)]
    ]


def test_history_records_each_closed_window_once(topic, tmp_path):
    runner = CheckpointedRunner(hot_lists.start_keyword_history, tmp_path, topic)
    topic.send(*views("00:07:10", "a"), *views("00:09:30", "z"))
    assert runner.run().count() == 2
    topic.send(*views("00:12:30", "y"))
    history = (
        runner.run_twice_over()
        .filter("keyword = 'a'")
        .select("window_start", "search_count")
    )
    assert collect_sorted_rows(history) == [
        (make_timestamp(f"00:0{minute}:00"), 1) for minute in range(3, 8)
    ]


def test_trial_run_stops_at_time_limit_and_restarts_with_empty_state(
    spark, topic, tmp_path
):
    deployment = Deployment(
        f"{tmp_path}/output", f"{tmp_path}/checkpoints", trigger_seconds=0.2
    )
    topic.send(*views("00:07:10", "aaa"))
    other_topic = Topic(spark, tmp_path, "other")
    other_topic.send(*views("00:07:10", "b"))
    for source, product, count in [(topic, "a", 3), (other_topic, "b", 1)]:
        job = hot_lists.start_any_window_products(source.records(), deployment)
        while not job.query.status["isDataAvailable"] and not job.query.lastProgress:
            time.sleep(0.01)
        result = job.finish(time_limit=0.01)
        assert not job.query.isActive
        assert listed(result) == [
            (rank, make_timestamp(f"00:0{8 - rank}:00"), product, count)
            for rank in range(1, 6)
        ]


def test_stream_can_start_before_events_are_published(spark, tmp_path):
    topics_dir = f"{tmp_path}/topics"
    deployment = Deployment(
        f"{tmp_path}/output", f"{tmp_path}/checkpoints", trigger_seconds=0.1
    )
    job = hot_lists.start_hot_products(
        stream_topic(spark, topics_dir, BROWSE_TOPIC), deployment
    )
    browse_df = make_df(spark, views("00:07:10", "aa"), "browse_events")
    try:
        publish(
            union_topics(browse_df, make_df(spark, [], "search_events")), topics_dir
        )
        # Wait twice: a trigger that listed the directory before the write can end the first wait.
        job.query.processAllAvailable()
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert listed(job.read()) == [(1, make_timestamp("00:07:00"), "a", 2)]
