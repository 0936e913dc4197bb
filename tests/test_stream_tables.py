"""Test streaming tables and alerts with late events, restarts and replayed micro-batches."""

import itertools
from datetime import date, datetime

import pytest

from shopheat.definitions import load_sql_definition
from shopheat.sources.replay import replay_batches, split_by_arrival
from shopheat.sources.tables import read_table
from shopheat.streaming import window_tables
from shopheat.streaming.archive import compact_archive, start_archive
from shopheat.streaming.deployment import Deployment
from shopheat.streaming.hot_lists import start_any_window_products
from shopheat.streaming.matches import start_purchase_matches
from shopheat.streaming.surges import start_keyword_surges
from shopheat.streaming.totals import start_product_totals, stream_deduplicated_totals
from shopheat.streaming.trigger_report import (
    start_measured_product_windows,
    stream_trigger_report,
)
from tests.compare import (
    assert_same_table,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
)
from tests.live import CheckpointedRunner, Topic
from tests.tables import event, make_df

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path)


def counts_by_minute(df, product_id):
    rows = collect_sorted_rows(
        df.filter(df.product_id == product_id).select("window_start", "view_count")
    )
    return {window_start.minute: count for window_start, count in rows}


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}]
)
def test_restart_restores_offsets_counts_and_watermark(spark, tmp_path, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    topic = Topic(session, tmp_path)
    runner = CheckpointedRunner(window_tables.start_product_windows, tmp_path, topic)
    topic.send(
        event(make_timestamp("00:07:30"), product_id="a"),
        event(make_timestamp("00:10:30"), product_id="b"),
    )
    runner.run()

    topic.send(
        event(make_timestamp("00:07:00"), product_id="a"),
        event(make_timestamp("00:10:31"), product_id="b"),
    )
    result = runner.run_twice_over()
    assert runner.records_read == 2
    assert counts_by_minute(result, "a") == {3: 1, 4: 1, 5: 1, 6: 2, 7: 2}
    assert counts_by_minute(result, "b") == dict.fromkeys(range(6, 11), 2)

    stored_rows = collect_sorted_rows(result)
    assert collect_sorted_rows(runner.run()) == stored_rows
    assert runner.records_read == 0


def test_late_events_are_counted_without_watermark(topic, tmp_path):
    runner = CheckpointedRunner(
        window_tables.start_complete_product_windows, tmp_path, topic
    )
    topic.send(
        event(make_timestamp("00:07:30"), product_id="a"),
        event(make_timestamp("00:00:00", day=9), product_id="b"),
    )
    runner.run()
    topic.send(event(make_timestamp("00:07:00"), product_id="a"))
    result = runner.run_twice_over()
    assert counts_by_minute(result, "a") == dict.fromkeys(range(3, 8), 2)
    assert len(counts_by_minute(result, "b")) == 5


def test_search_on_one_platform_updates_all_platform_shares(topic, tmp_path):
    runner = CheckpointedRunner(window_tables.start_keyword_platforms, tmp_path, topic)
    topic.send(event(make_timestamp("00:07:10"), keyword=None, platform="pc"))
    runner.run()
    topic.send(*[event(make_timestamp("00:07:20"), keyword=None, platform=None)] * 3)
    shares = runner.run_twice_over().select(
        "platform", "search_count", "platform_share"
    )
    assert collect_sorted_rows(shares) == [("pc", 1, 0.25)] * 5 + [(None, 3, 0.75)] * 5
    assert list((tmp_path / "output/keyword_platforms").rglob("part-*.json"))


def test_category_minutes_aggregate_products_across_batches(spark, topic, tmp_path):
    catalog = make_df(
        spark, [("a", "A", "Home", 1), ("b", "B", "Home", 1)], "product_catalog"
    )
    runner = CheckpointedRunner(
        window_tables.start_category_minutes, tmp_path, topic, catalog
    )
    topic.send(
        event(
            make_timestamp("00:07:10"),
            product_id="a",
            category="Wrong",
            event_type="purchase",
        )
    )
    runner.run()
    topic.send(
        event(make_timestamp("00:07:20"), product_id="b", event_type="add_cart"),
        event(make_timestamp("00:07:30")),
    )
    assert collect_sorted_rows(runner.run_twice_over()) == [
        (make_timestamp("00:07:00"), False, None, 1, 0, 0),
        (make_timestamp("00:07:00"), True, "Home", 2, 1, 1),
    ]


def test_totals_deduplicate_across_restarts_and_include_late_events(topic, tmp_path):
    runner = CheckpointedRunner(start_product_totals, tmp_path, topic)
    original = event(make_timestamp("11:59:59"), product_id="a", user_id="7")
    topic.send(original, original, event(make_timestamp("11:59:59"), product_id="b"))
    runner.run()
    retry = {"trace": "again", **original, "user_id": 7}
    topic.send(
        retry,
        event(make_timestamp("03:00:00"), product_id="a"),
        arrival=make_timestamp("12:01:30"),
    )
    assert collect_sorted_rows(runner.run_twice_over()) == [
        ("a", 2, make_timestamp("11:59:59")),
        ("b", 1, make_timestamp("11:59:59")),
    ]


def test_surge_is_emitted_once_when_any_record_closes_its_window(topic, tmp_path):
    runner = CheckpointedRunner(start_keyword_surges, tmp_path, topic)
    keywords_by_time = {"00:02:30": "xxyyy", "00:07:10": "xxxxxxyyyyyyyyzzzz"}
    topic.send(
        *(
            event(make_timestamp(time_str), keyword=keyword)
            for time_str, keywords in keywords_by_time.items()
            for keyword in keywords
        )
    )
    assert collect_sorted_rows(runner.run()) == []
    topic.send(event(make_timestamp("00:08:30"), keyword=None))
    assert collect_sorted_rows(runner.run_twice_over()) == [
        (make_timestamp("00:03:00"), "x", 6, 2)
    ]
    assert runner.run().count() == 1


def test_search_purchase_join_retains_state_across_restarts(spark, topic, tmp_path):
    search_topic = Topic(spark, tmp_path, "search")
    runner = CheckpointedRunner(start_purchase_matches, tmp_path, search_topic, topic)
    search_topic.send(
        *(
            event(make_timestamp("00:07:10"), user_id=user, keyword="tea")
            for user in (7, "")
        )
    )
    topic.send(
        event(make_timestamp("00:07:09.999"), user_id="7", event_type="purchase")
    )
    assert collect_sorted_rows(runner.run()) == []
    purchase_times = ["00:07:10", "00:17:10", "00:17:10.001"]
    purchases = itertools.product(purchase_times, ["7", ""])
    topic.send(
        *(
            event(make_timestamp(time_str), user_id=user, event_type="purchase")
            for time_str, user in purchases
        )
    )
    matches = runner.run_twice_over().select("user_id", "keyword", "lag_ms")
    assert collect_sorted_rows(matches) == [("7", "tea", 0), ("7", "tea", 600_000)]


def test_search_purchase_join_evicts_expired_state(spark, topic, tmp_path):
    search_topic = Topic(spark, tmp_path, "search")
    for source in (search_topic, topic):
        old_events = [
            event(make_timestamp("00:07:10"), user_id=i, event_type="purchase")
            for i in range(40)
        ]
        source.send(
            *old_events,
            event(make_timestamp("01:00:00"), user_id="new", event_type="purchase"),
        )
    deployment = CheckpointedRunner(start_purchase_matches, tmp_path).deployment
    job = start_purchase_matches(search_topic.records(), topic.records(), deployment)
    assert job.finish().count() == 41
    assert job.query.lastProgress["stateOperators"][0]["numRowsTotal"] < 40


def test_archive_writes_exactly_once_and_quarantines_invalid_payloads(
    spark, topic, tmp_path
):
    search_topic = Topic(spark, tmp_path, "search")
    runner = CheckpointedRunner(start_archive, tmp_path, topic, search_topic)
    # The invalid payloads are synthetic test data.
    topic.send(event(make_timestamp("00:07:10")), b"\xff{cut")
    runner.run()
    search_topic.send(event(make_timestamp("00:07:10", day=2)), b"{}")
    archive_df = runner.run_twice_over().select(
        "zone", "topic", "event_date", "status", "payload"
    )
    assert collect_sorted_rows(archive_df) == [
        ("events", "user_browse", date(2024, 1, 1), "archived", None),
        ("events", "user_search", date(2024, 1, 2), "archived", None),
        ("quarantine", "user_browse", None, "not_json", b"\xff{cut"),
        ("quarantine", "user_search", None, "bad_event_time", b"{}"),
    ]
    events_dir = tmp_path / "output/archive/zone=events"
    assert (events_dir / "topic=user_search/event_date=2024-01-02").is_dir()


def test_archive_resumes_after_compacting_completed_partitions(spark, topic, tmp_path):
    def compact():
        report = compact_archive(spark, f"{tmp_path}/output/archive").orderBy(
            "event_date"
        )
        stats = report.select(
            "is_finished", "record_count", "files_before", "files_after"
        )
        return list(map(tuple, stats.collect()))

    runner = CheckpointedRunner(
        start_archive, tmp_path, topic, Topic(spark, tmp_path, "search")
    )
    for _ in range(2):
        topic.send(
            event(make_timestamp("23:00:00")),
            event(make_timestamp("01:00:00", 2)),
            arrival=make_timestamp("02:00:00", 2),
        )
        stored_rows = collect_sorted_rows(runner.run())
    assert compact() == [(True, 2, 2, 1), (False, 2, 2, 2)]
    files = set(tmp_path.rglob("part-*"))
    assert compact() == [(True, 2, 1, 1), (False, 2, 2, 2)]
    assert (
        set(tmp_path.rglob("part-*")) == files
        and collect_sorted_rows(runner.run()) == stored_rows
    )

    topic.send(event(make_timestamp("23:30:00")), arrival=make_timestamp("03:00:00", 2))
    assert runner.run_twice_over().count() == 5
    assert compact() == [(True, 3, 2, 1), (False, 2, 2, 2)]


def test_totals_are_unaffected_by_reversed_and_duplicate_batches(spark, small_dir):
    deployment = Deployment.one_off(spark)
    batches = split_by_arrival(read_table(spark, small_dir, "browse_topic"), 4)
    for records in replay_batches([*batches[::-1], batches[-1]]):
        totals = start_product_totals(records, deployment).finish()
    assert_same_table(
        totals, run_sql(small_dir, load_sql_definition(stream_deduplicated_totals))
    )


@pytest.mark.parametrize(
    "start",
    [window_tables.start_product_windows, window_tables.start_complete_product_windows],
)
def test_new_event_writes_only_affected_windows(spark, topic, tmp_path, start):
    runner = CheckpointedRunner(start, tmp_path, topic)
    topic.send(
        *(event(make_timestamp("00:07:10"), product_id=str(i)) for i in range(300))
    )
    runner.run()
    files_before = set((tmp_path / "output").rglob("part-*"))
    topic.send(event(make_timestamp("00:07:20"), product_id="7"))
    assert runner.run().count() == 1500
    files_after = set((tmp_path / "output").rglob("part-*"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 5
    )


def test_sink_rejects_stream_with_different_checkpoint(topic, tmp_path):
    CheckpointedRunner(
        window_tables.start_complete_product_windows, tmp_path, topic
    ).run()
    other_deployment = Deployment(f"{tmp_path}/output", f"{tmp_path}/other", None)
    with pytest.raises(ValueError, match="another checkpoint"):
        window_tables.start_complete_product_windows(topic.records(), other_deployment)


def test_trial_run_on_empty_topic_returns_no_stale_results(spark, topic, tmp_path):
    topic.send(event(make_timestamp("00:07:10"), product_id="a"))
    assert (
        CheckpointedRunner(start_any_window_products, tmp_path, topic).run().count()
        == 5
    )
    empty_topic = Topic(spark, tmp_path, "silent")
    assert (
        CheckpointedRunner(start_any_window_products, tmp_path, empty_topic)
        .run()
        .isEmpty()
    )


def test_views_and_anonymous_searches_trigger_state_eviction(spark, topic, tmp_path):
    search_topic = Topic(spark, tmp_path, "search")
    old_events = (event(make_timestamp("00:07:10"), user_id=i) for i in range(40))
    search_topic.send(*old_events, event(make_timestamp("05:00:00")))
    topic.send(event(make_timestamp("05:00:00"), user_id="7", event_type="view"))
    deployment = CheckpointedRunner(start_purchase_matches, tmp_path).deployment
    job = start_purchase_matches(search_topic.records(), topic.records(), deployment)
    job.finish()
    assert job.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_trigger_report_counts_match_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = stream_trigger_report(spark, data_dir)
    expected = run_sql(
        data_dir, load_sql_definition(stream_trigger_report, "trigger_counts")
    )
    assert_same_table(report.filter("duration_ms > 0").drop("duration_ms"), expected)


def test_stream_triggers_every_ten_seconds_and_reports_each_batch(topic, tmp_path):
    topic.send(event(make_timestamp("00:07:10"), product_id="a"))
    deployment = Deployment(f"{tmp_path}/output", f"{tmp_path}/checkpoints")
    job = start_measured_product_windows(topic.records(), deployment)
    while not job.query.lastProgress:
        job.query.awaitTermination(0.05)
    topic.send(event(make_timestamp("00:08:10"), product_id="a"), None)
    report = job.finish(time_limit=11).drop("batch_id", "duration_ms")
    assert collect_sorted_rows(report) == [
        (1, make_timestamp("00:06:40"), 5, 5, 5),
        (2, make_timestamp("00:07:40"), 5, 6, 6),
    ]
    second_progress = [
        progress for progress in job.query.recentProgress if progress.numInputRows
    ][1]
    assert datetime.fromisoformat(second_progress.timestamp).timestamp() // 10 > (
        datetime.fromisoformat(job.query.recentProgress[0].timestamp).timestamp() // 10
    )
