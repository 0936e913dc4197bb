"""Tests comparing operators with native window functions and Python references on random data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopheat.functions.columns import floor_div
from shopheat.operators.counting import count_by, null_safe_join
from shopheat.operators.graph import find_link_components, page_rank
from shopheat.operators.hot_keys import salted_join
from shopheat.operators.ordered import (
    running_count,
    running_max,
    running_sum,
    with_previous_row,
    with_running_aggregates,
)
from shopheat.operators.percentiles import exact_percentiles
from shopheat.operators.ranges import explode_range
from shopheat.operators.ranking import (
    score_desc_order,
    rank_all,
    top_n,
    top_n_per_group,
)
from shopheat.operators.sampling import Lottery
from shopheat.operators.sketches import CountMinSketch
from shopheat.operators.windows import (
    SlidingWindows,
    count_by_window_run,
    explode_windows,
    top_n_per_window,
)
from tests.compare import assert_same_rows, make_timestamp, collect_sorted_rows
from tests.tables import make_df


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), position, rng.choice([None, *range(-3, 9)]))
        for position in rng.sample(range(-200, 200), 150)
    ]
    return make_df(spark, rows, "name string, position bigint, value bigint")


@pytest.mark.parametrize("slice_size", [1, 25, 1000])
def test_running_aggregates_match_native_window_functions(series, slice_size):
    aggregates = {
        "number": running_count(),
        "total": running_sum("value"),
        "best": running_max("value"),
        "best_before": running_max("value", include_current=False),
    }
    slice_id = floor_div("position", slice_size)
    actual_df = with_running_aggregates(
        series, aggregates, groups=["name"], order=["position"], slice_by=slice_id
    )
    window_spec = Window.partitionBy("name").orderBy("position")
    expected_df = series.select(
        "*",
        F.row_number().over(window_spec),
        F.coalesce(F.sum("value").over(window_spec), F.lit(0)),
        F.max("value").over(window_spec),
        F.max("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("slice_size", [1, 25, 1000])
def test_previous_row_matches_lag_across_slices(series, slice_size):
    slice_id = floor_div("position", slice_size)
    actual_df = with_previous_row(
        series, groups=["name"], order=["position"], slice_by=slice_id
    )
    window_spec = Window.partitionBy("name").orderBy("position")
    expected_df = series.select("*", F.lag("position").over(window_spec))
    assert collect_sorted_rows(
        actual_df.select(*series.columns, "previous.position")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("groups", [[], ["name"]])
def test_rank_all_matches_row_number_across_range_partitions(spark, series, groups):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.createDataFrame(series.toArrow())
    order = score_desc_order("value", "position")
    window_spec = Window.partitionBy(*groups).orderBy(*order)
    expected_df = df.withColumn("rank", F.row_number().over(window_spec))
    assert collect_sorted_rows(rank_all(df, order, groups)) == collect_sorted_rows(
        expected_df
    )


def test_ties_rank_by_code_point_with_nulls_last(spark):
    keys = ["", "B", "a", "～", "\U0001f33f", None]
    df = make_df(
        spark, [(key, 1) for key in reversed(keys)] + [("z", 2)], "key string, n int"
    )
    ranked_df = top_n(df, score_desc_order("n", "key"), 7).select("rank", "key")
    assert collect_sorted_rows(ranked_df) == list(enumerate(["z", *keys], start=1))


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [(None, 1), ("", 2), ("a", 3)], "key string, n int")
    right_df = make_df(spark, [(None, 10), ("", 20)], "key string, m int")
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == [
        ("", 2, 20),
        ("a", 3, None),
        (None, 1, 10),
    ]


def test_explode_range_emits_all_values_across_chunks(spark):
    ranges = [("a", -3, 9), ("b", 4, 4), ("c", 5, 4), ("d", 0, 3)]
    df = make_df(spark, ranges, "name string, first int, last int")
    exploded_df = explode_range(df, "first", "last", "number", piece_size=4).select(
        "name", "number"
    )
    expected = [
        (name, number) for name, low, high in ranges for number in range(low, high + 1)
    ]
    assert collect_sorted_rows(exploded_df) == expected


def test_explode_range_distributes_long_range_across_partitions(spark):
    exploded_df = explode_range(
        spark.range(1), F.lit(1), F.lit(1000), "number", piece_size=10
    )
    partition_counts_df = count_by(
        exploded_df.select(F.spark_partition_id().alias("task")), ["task"], "n"
    )
    assert max(count for _, count in collect_sorted_rows(partition_counts_df)) < 300


@pytest.mark.parametrize(
    ("length", "slide"), [(300, 60), (60, 60), (21_600, 3600), (70, 10)]
)
def test_pane_based_counts_match_native_sliding_windows(spark, length, slide):
    rng = random.Random(length)
    rows = [
        (
            make_timestamp("00:00:00")
            + timedelta(seconds=rng.randrange(-30, 60) * slide / 2),
            key,
        )
        for key in rng.choices([None, "", "a", "a", "a", "b", "c", "d"], k=200)
    ]
    events_df = make_df(spark, rows, "event_time timestamp, key string")
    windows = SlidingWindows(length, slide)
    window_runs_df = count_by_window_run(events_df, ["key"], "n", windows)
    expected_df = count_by(events_df, [windows.of(), "key"], "n").select(
        "window.*", "key", "n"
    )
    assert collect_sorted_rows(
        explode_windows(window_runs_df).select(*windows.bounds(), "key", "n")
    ) == collect_sorted_rows(expected_df)

    order = score_desc_order("n", "key")
    top_n_df = top_n_per_window(window_runs_df, order, 2).select(
        *windows.bounds(), "key", "n", "rank"
    )
    assert collect_sorted_rows(top_n_df) == collect_sorted_rows(
        top_n_per_group(expected_df, ["start"], order, 2)
    )


@pytest.mark.parametrize(("length", "slide"), [(100, 60), (60, 120), (60, 0)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(length, slide)


def test_exact_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(2)
    values = {
        n: sorted(rng.randrange(40) * 9000 for _ in range(n)) for n in (1, 20, 100, 333)
    }
    df = make_df(
        spark, [(n, v) for n, group in values.items() for v in group], "n int, v bigint"
    )
    percentiles_df = exact_percentiles(
        count_by(df, ["n", "v"], "copies"), ["n"], "v", "copies", [50, 95]
    )
    assert collect_sorted_rows(percentiles_df) == [
        (n, group[math.ceil(n * 50 / 100) - 1], group[math.ceil(n * 95 / 100) - 1])
        for n, group in values.items()
    ]


def reference_connected_components(edges: dict[int, int]) -> set[frozenset[int]]:
    component_by_node = {
        node: frozenset([node]) for edge in edges.items() for node in edge
    }
    for source, target in edges.items():
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_of_chains_cycles_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(70)}
    edges |= {node: node - 1 for node in range(101, 170)}
    edges |= {node: 200 + (node - 199) % 16 for node in range(200, 216)}
    edges |= dict.fromkeys(range(301, 340), 300) | {400: 401, 401: 400}
    edges |= {
        node: rng.randrange(1000, 1300) for node in rng.sample(range(1000, 1300), 270)
    }
    nodes_by_component = defaultdict(set)
    components_df = find_link_components(
        make_df(spark, edges.items(), "source int, target int")
    )
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)


def reference_page_rank(nodes, edges, iterations, damping=0.85):
    out_weight = Counter()
    for (source, _), weight in edges.items():
        out_weight[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weight[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return sorted(scores.items())


@pytest.mark.parametrize("iterations", [0, 1, 3, 7])
@pytest.mark.parametrize(
    "edges",
    [{}, {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1, ("c", "d"): 2, ("e", "a"): 5}],
)
def test_page_rank_handles_dangling_and_isolated_nodes(spark, edges, iterations):
    nodes_df = make_df(spark, zip("abcdef"), "node string")
    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = make_df(spark, rows, "source string, target string, weight bigint")
    scores = collect_sorted_rows(page_rank(nodes_df, edges_df, iterations, 0.85))
    assert_same_rows(scores, reference_page_rank("abcdef", edges, iterations))


def test_page_rank_is_unchanged_when_hub_edges_are_chunked(spark):
    edges = {(0, node): node for node in range(1, 40)} | {
        (node, 0): 1 for node in range(1, 30)
    }
    nodes_df = make_df(spark, zip(range(40)), "node int")
    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = make_df(spark, rows, "source int, target int, weight bigint")
    scores = dict(page_rank(nodes_df, edges_df, 3, 0.85, edges_per_piece=4).collect())
    assert scores == pytest.approx(dict(reference_page_rank(range(40), edges, 3)))


def test_salted_join_preserves_matches_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(3000).withColumn(
        "key", F.greatest(F.col("id") - 2000, F.lit(0))
    )
    lookup_df = session.range(500).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert sorted(row.id for row in rows) == list(range(2500))
    assert all(row.value == 2 * row.key for row in rows)
    assert len({row.task for row in rows if row.key == 0}) >= 4


def test_weighted_sampling_maps_each_index_to_exactly_one_key(spark):
    weights = {"a": 1, "b": 500, "c": 0, "d": 3, "e": -2, "f": 1, "g": 126}
    sampler = Lottery.of(
        make_df(spark, weights.items(), "key string, weight int"), ["key"]
    )
    sampled_df = sampler.draw(spark.range(sampler.ticket_count), F.col("id")).select(
        "id", "key"
    )
    assert [key for _, key in collect_sorted_rows(sampled_df)] == list(
        Counter(weights).elements()
    )


def test_count_min_sketch_never_underestimates_with_hash_collisions(spark):
    counts = {f"key {i}": i % 7 for i in range(300)}
    df = make_df(spark, zip(Counter(counts).elements()), "key string")
    sketch = CountMinSketch(depth=3, width=256)
    counters_df = sketch.summarize(df, "key")
    keys_df = make_df(spark, zip(counts), "key string")
    estimates = dict(sketch.estimate(counters_df, keys_df, "key", "n").collect())
    assert counters_df.count() <= 3 * 256
    assert all(estimates[key] >= count for key, count in counts.items())
    assert (
        sum(estimates[key] == count for key, count in counts.items()) > len(counts) / 2
    )


def test_rejects_sketch_too_large_to_broadcast():
    with pytest.raises(ValueError, match="broadcast"):
        CountMinSketch(depth=8, width=1 << 20)
