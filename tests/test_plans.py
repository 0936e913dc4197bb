"""Verify the Spark optimizations that the operators rely on by inspecting physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopheat.functions.times import DateRange
from shopheat.operators.ranking import score_desc_order, top_n, top_n_per_group
from shopheat.plans.ingest.decoding import event_log_to_columnar
from shopheat.plans.ingest.delivery import dual_write_audit
from shopheat.plans.models import personal_lists
from shopheat.plans.products.rankings import hot_products_by_event_type
from shopheat.plans.products.windowed import top_products_per_window
from shopheat.sources.events import (
    filter_by_dates,
    decode_topic_events,
    filter_user_product_events,
)
from shopheat.sources.stored_events import read_stored_events
from shopheat.sources.tables import read_table
from tests.compare import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_do_not_duplicate_payload_or_timestamp_parsing(
    spark, small_dir, plan_of
):
    events = decode_topic_events(
        read_table(spark, small_dir, "browse_topic"), ["product_id", "user_id"]
    )
    plan = plan_of(events.filter("product_id > user_id AND hour(event_time) > 5"))
    assert plan.count("from_json(") == plan.count("try_cast(") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(hot_products_by_event_type(spark, small_dir))
    assert "struct<product_id:string,event_type:string,event_timestamp:string>" in plan
    assert re.search(r"PushedFilters: .*In\(event_type", plan)


def test_top_n_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(1000).select("id", (F.col("id") % 3).alias("group"))
    assert "TakeOrderedAndProject" in plan_of(top_n(df, score_desc_order("id")))
    assert "10, Partial" in plan_of(
        top_n_per_group(df, ["group"], score_desc_order("id"))
    )


def test_window_aggregation_scans_once_without_expanding_events(
    spark, small_dir, plan_of
):
    plan = plan_of(top_products_per_window(spark, small_dir))
    assert plan.count("ReadSchema") == 1 and "Expand" not in plan


def test_dual_write_audit_uses_one_shuffle_and_no_joins(spark, small_dir, plan_of):
    plan = plan_of(dual_write_audit(spark, small_dir))
    assert plan.count("hashpartitioning(") == 1 and "Join" not in plan


def test_date_range_is_pushed_down_without_json_parsing(
    spark, small_dir, tmp_path, plan_of
):
    date_range = DateRange(date(2025, 3, 6))
    event_log_to_columnar(spark, small_dir, str(tmp_path))
    plan = plan_of(read_stored_events(spark, f"{tmp_path}/events", date_range))
    assert re.search(r"PartitionFilters: .*event_date.* >= 2025-03-06", plan)
    assert "from_json" not in plan
    plan = plan_of(
        filter_by_dates(read_table(spark, small_dir, "browse_events"), date_range)
    )
    assert "GreaterThanOrEqual(event_timestamp,2025-03-06T" in plan


def test_recommendations_broadcast_top_ranks_and_shuffle_only_the_rest(
    spark, awkward_dir, plan_of, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    events = filter_user_product_events(
        read_table(session, awkward_dir, "browse_events")
    )
    visits = events.groupBy("user_id", "product_id").agg(
        F.min("event_time").alias("event_time")
    )
    recommendations = personal_lists.recommend(visits, personal_lists.PARAM_GRID[:1])
    rank_join_pattern = r"(\w+Join).*\nLeft keys \[1\]: \[rank#.*\n.*\nJoin type: (\w+)"
    joins = re.findall(rank_join_pattern, plan_of(recommendations))
    assert {("BroadcastHashJoin", "Inner"), ("BroadcastHashJoin", "LeftAnti")} <= set(
        joins
    )
    monkeypatch.setattr(personal_lists, "_HEAD_SIZE", 3)
    small_broadcast_result = personal_lists.recommend(
        visits, personal_lists.PARAM_GRID[:1]
    )
    assert collect_sorted_rows(small_broadcast_result) == collect_sorted_rows(
        recommendations
    )
