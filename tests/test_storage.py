"""Test scratch tables and sink behaviour on failed or retried writes."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopheat.plans.catalog.weights import weighted_product_sample
from shopheat.plans.keywords.variants import keyword_groups
from shopheat.plans.products.rankings import product_popularity_ranking
from shopheat.sinks.batch_log import BatchLog
from shopheat.sinks.change_table import ChangeTable
from shopheat.storage import files
from shopheat.storage.scratch import materialize, shared_root
from tests.compare import collect_sorted_rows
from tests.tables import make_df

SCHEMA = "day int, key string, n bigint"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "job", [product_popularity_ranking, keyword_groups, weighted_product_sample]
)
def test_results_survive_loss_of_shuffle_output_and_cache(spark, awkward_dir, job):
    result = job(spark, awkward_dir)
    expected = collect_sorted_rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(result) == expected


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_write_text_overwrites_without_leaving_temp_file(spark, tmp_path):
    for text in ("a much longer first version", "茶"):
        files.write_text(spark, f"{tmp_path}/new/note.txt", text)
        assert files.read_text(spark, f"{tmp_path}/new/note.txt") == text
    assert (tmp_path / "new/note.txt").read_text(encoding="utf-8") == "茶"
    assert files.list_names(spark, f"{tmp_path}/new") == ["note.txt"]


@pytest.fixture(params=["parquet", "json"])
def table(spark, tmp_path, request):
    path = f"{tmp_path}/a table, kept"
    table = ChangeTable(
        spark, path, SCHEMA, ["key"], ["day"], file_format=request.param
    )
    table.write(make_df(spark, [(1, "a", 1), (2, "a", 1), (2, None, 1)], SCHEMA), 0)
    return table


def with_sum_aggregation(table):
    return replace(table, combine=[F.sum("n").alias("n")])


def test_upsert_writes_only_changed_rows(spark, table):
    initial_files = set(Path(table.path).rglob("part-*"))
    for version, changes in [*[(1, [(2, None, 5), (3, "b", 7)])] * 2, (2, [])]:
        affected_partitions = table.write(make_df(spark, changes, SCHEMA), version)
        assert affected_partitions == [f"day={day}" for day, *_ in changes]
        assert collect_sorted_rows(table.read()) == [
            (1, "a", 1),
            (2, "a", 1),
            (2, None, 5),
            (3, "b", 7),
        ]
    assert initial_files < set(Path(table.path).rglob("part-*"))
    assert spark.read.load(table.path, table.file_format).count() == 3 + 2
    assert collect_sorted_rows(table.read(["day=2"], before=1)) == [
        (2, "a", 1),
        (2, None, 1),
    ]


def test_each_version_is_applied_once(spark, table):
    for version in (1, 2, 1, 2, 3):
        table.write(make_df(spark, [(1, "a", 10)], SCHEMA), version)
    assert collect_sorted_rows(with_sum_aggregation(table).read())[0] == (1, "a", 31)
    assert table.next_version() == 4


def test_failed_compaction_is_ignored_and_can_be_retried(spark, table, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    table = with_sum_aggregation(table)
    expected = [(1, "a", 1), (2, "a", 11), (2, None, 1)]
    table.write(make_df(spark, [(2, "a", 10)], SCHEMA), 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_text", raise_connection_error)
        table.compact("day=2")
    assert (
        collect_sorted_rows(table.read()) == expected
        and not table.folders()["day=2"].compacted
    )
    table.compact("day=2")
    assert (
        collect_sorted_rows(table.read()) == expected
        and not table.folders()["day=2"].changes
    )


def test_batch_log_append_is_idempotent_and_skips_empty_batches(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", StructType.fromDDL(SCHEMA))
    assert collect_sorted_rows(log.read()) == []
    for batch_id, rows in [
        (0, [(1, "a", 1)]),
        (1, []),
        (2, [(1, "a", 2)]),
        (2, [(1, "a", 2)]),
    ]:
        log.append(make_df(spark, rows, SCHEMA), batch_id)
    assert log.batch_ids() == [0, 2]
    assert collect_sorted_rows(log.read()) == [(1, "a", 1), (1, "a", 2)]


def test_read_starts_from_latest_compacted_snapshot(spark, tmp_path):
    schema = "key string, n bigint"
    table = ChangeTable(spark, f"{tmp_path}/log", schema, ["key"], compact_every=3)
    expected = {}
    batches = [
        (0, {"a": 1, None: 1}),
        (1, {"a": 2}),
        (2, {"b": 1}),
        (2, {"b": 1}),
        (3, {}),
    ]
    for batch_id, changes in [*batches, (4, {"a": 3}), (5, {}), (6, {None: 3})]:
        table.write(make_df(spark, changes.items(), schema), batch_id)
        expected |= changes
        assert dict(table.read().collect()) == expected
    version_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert version_dirs == {"version=4", "version=6"}
