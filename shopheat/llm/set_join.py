"""Exact Jaccard set similarity self-join using the size-aware method (Deng, Tao and Li, 2018).

Elements are sorted by ascending frequency. The first common elements of two similar sets then fall
within their prefixes, so only the prefixes are indexed. Small sets enumerate the two-element
subsets of their prefix and join on equal subsets. Large sets, which would have too many subsets,
scan the posting lists of their prefix instead. The size boundary between small and large minimizes
the total estimated cost. Every candidate pair is verified against the full sets.

When only connected components are needed, pairs that are already connected can be skipped. This
keeps the cost linear for a cluster of near duplicates: its members are first compared with a
representative, and the join then only pairs sets from different components. For clusters whose
similarity is high but below the threshold, a small sketch of each set (Sandes et al., 2017) prunes
the pairs inside the join.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.llm.components import connected_components
from shopheat.llm.tables import (
    MaterializedTable,
    hash_bucket,
    skew_aware_left_join,
    explode_indices,
    store,
)
from shopheat.llm.words import iter_bounded_slices, from_list_array
from shopheat.operators.counting import union_by_name

_SKETCH_WORD_COLUMNS = [f"word_{i}" for i in range(16)]
_ELEMENTS_PER_BATCH = 1 << 19
_ENTRY_COLUMNS = ["set_id", "size", "position", "component", "sketch"]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ceil_multiply(size: Column, factor: Fraction) -> Column:
    """Compute `ceil(size * factor)` in exact integer arithmetic."""
    numerator = size.cast("bigint") * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", numerator, F.lit(factor.denominator))


def max_missing_elements(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's elements that can be missing from a similar set."""
    return size - _ceil_multiply(size, threshold)


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    return _ceil_multiply(total_size, threshold / (1 + threshold))


def _passes_positional_filter(threshold: Fraction) -> Column:
    """Check whether postings `a` and `b` can reach the threshold, assuming no earlier overlap."""
    required_overlap = _min_overlap(F.col("a.size") + F.col("b.size"), threshold)
    return (
        F.least(*(F.col(f"{x}.size") - F.col(f"{x}.position") for x in "ab"))
        >= required_overlap
    )


def _build_parity_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Build an XOR bitmap sketch of each set by toggling the bit that each element hashes to."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            batch.value_lengths().to_numpy(), _ELEMENTS_PER_BATCH
        ):
            sets = from_list_array(batch[row_slice])
            sketch_words = np.zeros(
                (len(_SKETCH_WORD_COLUMNS), len(sets.lengths)), np.uint64
            )
            indices = ((sets.values >> 6) % len(sketch_words), sets.owners())
            np.bitwise_xor.at(sketch_words, indices, 1 << (sets.values & 63))
            yield pa.StructArray.from_arrays(
                sketch_words.view(np.int64), _SKETCH_WORD_COLUMNS
            )


def _with_sketches(
    postings: DataFrame, sets: DataFrame, long_list_cutoff: int
) -> DataFrame:
    """Add each set's `sketch` in long posting lists. Short lists have few pairs to verify."""
    sketch_schema = ", ".join(f"{word} bigint" for word in _SKETCH_WORD_COLUMNS)
    sketch = F.arrow_udf(_build_parity_sketches, sketch_schema)("elements").alias(
        "sketch"
    )
    is_long = F.col("weight") > long_list_cutoff
    sketched = postings.filter(is_long).join(sets.select("set_id", sketch), "set_id")
    return union_by_name(sketched, postings.filter(~is_long))


def _passes_sketch_filter(threshold: Fraction) -> Column:
    """Check whether the Hamming distance between two sketches allows the sets to be similar.

    There are no false negatives: every differing bit implies an element that one set lacks.
    """
    a = F.col("a.sketch")
    b = F.col("b.sketch")
    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in _SKETCH_WORD_COLUMNS
    )
    return F.coalesce(
        hamming_distance <= total_size - 2 * _min_overlap(total_size, threshold),
        F.lit(True),
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `key`, `set_id`, `size` and `position` for prefix elements shared with other sets.

    A prefix extends to the last possible position of the second common element.
    """
    elements = sets.select("set_id", "size", F.explode("elements").alias("key"))
    shared_keys = store(
        elements.groupBy("key").agg(F.count("*").alias("weight")).filter("weight > 1")
    )
    sorted_sets = (
        skew_aware_left_join(elements, shared_keys, ["key"], ["set_id"])
        .filter(F.col("weight").isNotNull())
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("weight", "key"))).alias("shared"))
    )
    n_unshared = F.col("size") - F.size("shared")
    prefix_length = (
        max_missing_elements(F.col("size"), threshold) + 2 - n_unshared
    ).cast("int")
    prefix = F.posexplode(F.slice("shared.key", 1, prefix_length)).alias("rank", "key")
    postings = sorted_sets.filter(prefix_length > 0).select(
        "set_id", "size", n_unshared.alias("first"), prefix
    )
    position = (F.col("first") + F.col("rank")).alias("position")
    return postings.select("key", "set_id", "size", position)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidates and return the distinct similar pairs as `hub`, `spoke` and `jaccard`.

    The join is salted to distribute each hub's pairs across partitions.
    """
    salted_pairs = store(
        pairs.distinct().withColumn(
            "salt", hash_bucket(_get_shuffle_partitions(pairs), "spoke")
        )
    )
    if not salted_pairs.count:
        return salted_pairs.rows.select(
            "hub", "spoke", F.lit(None).cast("double").alias("jaccard")
        )
    hubs = store(salted_pairs.rows.select("hub", "salt").distinct()).join_side()
    hub_sets = hubs.join(sets.select("set_id", "elements").toDF("hub", "of_hub"), "hub")
    spoke_sets = sets.select("set_id", "elements").toDF("spoke", "of_spoke")
    spokes = salted_pairs.join_side().join(spoke_sets, "spoke")
    joined = spokes.join(hub_sets.hint("merge"), ["hub", "salt"])
    total_size = F.size("of_hub") + F.size("of_spoke")
    overlap = F.size(F.array_intersect("of_hub", "of_spoke"))
    similar_pairs = joined.filter(overlap >= _min_overlap(total_size, threshold))
    return similar_pairs.select(
        "hub", "spoke", (overlap / (total_size - overlap)).alias("jaccard")
    )


def _pair_with_representatives(
    postings: DataFrame, threshold: Fraction, long_list_cutoff: int
) -> DataFrame:
    """Pair each set with the representative of its posting list and size band.

    Only buckets with more than `long_list_cutoff` postings are used. A band spans the sizes that
    one set can match. Each set is assigned to two bands, so a cluster on a band boundary still
    gets connected.
    """
    band = F.floor(F.log(max(float(threshold**-2), 1.01), F.col("size")))
    posting = F.struct("position", "size", "set_id").alias("a")
    banded = postings.select(
        "key", posting, F.explode(F.array(band, band + 1)).alias("band")
    )
    buckets = banded.groupBy("key", "band").agg(
        F.min("a").alias("b"), F.count("*").alias("weight")
    )
    joined = skew_aware_left_join(
        banded,
        store(buckets.filter(F.col("weight") > long_list_cutoff)),
        ["key", "band"],
        ["a"],
    )
    candidates = joined.filter(
        (F.col("a.set_id") != F.col("b.set_id")) & _passes_positional_filter(threshold)
    )
    return candidates.select(
        F.col("b.set_id").alias("hub"), F.col("a.set_id").alias("spoke")
    )


def _find_multi_component_postings(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the postings whose list spans multiple components, adding `outside` and `slack`.

    `outside` marks postings not in the list's largest component; every new link involves one.
    `slack` is how many positions later the key could occur in its set and still start a large
    enough overlap with the smallest eligible set in the list.
    """
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    list_stats = component_stats.groupBy("key").agg(
        F.sum("n").alias("weight"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max_by("component", "n").alias("largest"),
        F.min("size").alias("smallest"),
    )
    joined = skew_aware_left_join(
        postings, store(list_stats.filter("n_outside > 0")), ["key"], ["set_id"]
    )
    size = F.col("size")
    required_overlap = _min_overlap(
        size + F.greatest("smallest", _ceil_multiply(size, threshold)), threshold
    )
    return joined.filter(F.col("weight").isNotNull()).select(
        *postings.columns,
        (F.col("component") != F.col("largest")).alias("outside"),
        (size - F.col("position") - required_overlap).alias("slack"),
    )


def _filter_candidate_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the postings that can be the first or second common element of a new link.

    `weight` is the posting list's length, and `n_met` is the number of postings a scan would visit.
    """
    eligible = store(
        _find_multi_component_postings(postings, threshold).filter("slack >= -1")
    ).rows
    is_outside = F.col("outside")
    can_be_first = F.col("slack") >= 0
    list_stats = eligible.groupBy("key").agg(
        F.count("*").alias("weight"),
        F.bool_or(is_outside).alias("is_open"),
        F.count_if(can_be_first).alias("n_listed"),
        F.count_if(can_be_first & is_outside).alias("n_probes"),
    )
    scan_cost = (
        F.when(~can_be_first, 0)
        .when(is_outside, F.col("n_listed"))
        .otherwise(F.col("n_probes"))
    )
    joined = skew_aware_left_join(
        eligible,
        store(list_stats.filter("is_open AND weight > 1")),
        ["key"],
        ["set_id"],
    )
    return joined.filter("is_open").select(
        *eligible.columns, "weight", scan_cost.alias("n_met")
    )


def choose_size_boundary(postings: DataFrame) -> int:
    """Choose the largest set size to treat as small by comparing estimated costs per size bucket.

    A small set's cost is its number of subsets; a large set's is the number of postings it scans.
    """
    saving = (F.sum("n_met") - F.count("*") * (F.count("*") - 1) / 2).alias("saving")
    savings_by_set = postings.groupBy("set_id", "size").agg(saving)
    savings_by_bucket = savings_by_set.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size"), F.sum("saving")
    )
    boundary = 0
    max_saving = 0.0
    cumulative_saving = 0.0
    for _, size, bucket_saving in sorted(savings_by_bucket.collect()):
        cumulative_saving += bucket_saving
        if cumulative_saving > max_saving:
            boundary, max_saving = size, cumulative_saving
    return boundary


def _build_subset_entries(postings: DataFrame) -> DataFrame:
    """Build a posting per two-element prefix subset, positioned just before its later element."""
    prefix = F.sort_array(F.collect_list(F.struct("position", "key"))).alias("prefix")
    sketch = F.first("sketch", ignorenulls=True).alias("sketch")
    prefixes = postings.groupBy("set_id", "size", "component").agg(prefix, sketch)
    exploded = prefixes.select("*", F.posexplode("prefix").alias("n_earlier", "later"))
    subsets = exploded.withColumn(
        "earlier", F.explode(F.slice("prefix", 1, F.col("n_earlier")))
    )
    with_positions = subsets.withColumn("position", F.col("later.position") - 1)
    return with_positions.select(
        F.xxhash64("earlier.key", "later.key").alias("key"), *_ENTRY_COLUMNS
    )


def _generate_candidate_pairs(
    join_sides: DataFrame, threshold: Fraction, tile: int
) -> DataFrame:
    """Generate candidate pairs by joining probe postings to index postings on `lane` and `key`.

    Posting lists without probes are dropped, and long ones are split into `tile` by `tile` tiles.
    """
    list_keys = ["lane", "key"]
    tile_keys = ["lane", "key", "row", "column"]
    list_stats = join_sides.groupBy(*list_keys).agg(
        F.count("*").alias("weight"), F.count_if("probes").alias("n_probes")
    )
    probed_lists = store(list_stats.filter("n_probes BETWEEN 1 AND weight - 1"))
    postings = skew_aware_left_join(
        join_sides, probed_lists, list_keys, ["set_id"]
    ).filter("weight IS NOT NULL")
    n_rows = F.ceil(F.col("n_probes") / tile)
    n_columns = F.ceil(F.expr("weight - n_probes") / tile)
    left = postings.filter("probes").select(
        *list_keys,
        hash_bucket(n_rows, "set_id").alias("row"),
        explode_indices(n_columns).alias("column"),
        F.struct(*_ENTRY_COLUMNS).alias("a"),
    )
    right = postings.filter("NOT probes").select(
        *list_keys,
        explode_indices(n_rows).alias("row"),
        hash_bucket(n_columns, "set_id").alias("column"),
        F.struct(*_ENTRY_COLUMNS, "outside").alias("b"),
    )
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    left, right = (
        side.repartition(_get_shuffle_partitions(side), *tile_keys)
        for side in (left, right)
    )
    is_cross_component = F.col("a.component") != F.col("b.component")
    is_canonical_order = ~F.col("b.outside") | (F.col("a.set_id") < F.col("b.set_id"))
    is_candidate = (
        is_cross_component
        & is_canonical_order
        & _passes_positional_filter(threshold)
        & _passes_sketch_filter(threshold)
    )
    candidates = left.join(right.hint("merge"), tile_keys).filter(is_candidate)
    id_cols = ("a.set_id", "b.set_id")
    return candidates.select(
        F.least(*id_cols).alias("hub"), F.greatest(*id_cols).alias("spoke")
    )


def _generate_heavy_light_pairs(
    postings: DataFrame, boundary: int, threshold: Fraction, tile: int
) -> DataFrame:
    # A set that can match on one common element may share no two-element subset, so treat it as large.
    is_small = (F.col("size") <= boundary) & (
        _ceil_multiply(F.col("size"), threshold) >= 2
    )
    small = postings.filter(is_small)
    large = postings.filter(~is_small)
    subsets = _find_multi_component_postings(
        store(_build_subset_entries(small)).rows, threshold
    )
    join_inputs = [(subsets, subsets), (large, postings), (small, large)]
    join_sides = []
    for join_id, (probe_side, index_side) in enumerate(join_inputs):
        for side, is_probe in [
            (probe_side.filter("outside"), True),
            (index_side, False),
        ]:
            join_sides.append(
                side.withColumns({"lane": F.lit(join_id), "probes": F.lit(is_probe)})
            )
    eligible = (
        union_by_name(*join_sides)
        .filter("slack >= 0")
        .select("lane", "key", "probes", "outside", *_ENTRY_COLUMNS)
    )
    return _generate_candidate_pairs(store(eligible).rows, threshold, tile)


def _find_cross_component_links(
    postings: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    boundary: int | None,
    long_list_cutoff: int,
    tile: int,
) -> DataFrame:
    candidate_postings = store(
        _with_sketches(
            _filter_candidate_postings(postings, threshold), sets, long_list_cutoff
        )
    ).rows
    if boundary is None:
        boundary = choose_size_boundary(candidate_postings)
    return _verified(
        _generate_heavy_light_pairs(candidate_postings, boundary, threshold, tile),
        sets,
        threshold,
    )


def find_similar_set_pairs(
    sets: DataFrame,
    threshold: Fraction,
    boundary: int | None = None,
    long_list_cutoff: int = 32,
    tile: int = 512,
) -> DataFrame:
    """Return each similar pair once, as `hub` (smaller id), `spoke` (larger id) and `jaccard`.

    Takes the same arguments as `find_similar_set_components`, which is far cheaper on large
    clusters.
    """
    singleton_postings = store(_build_prefix_index(sets, threshold)).rows.withColumn(
        "component", F.col("set_id")
    )
    return _find_cross_component_links(
        singleton_postings, sets, threshold, boundary, long_list_cutoff, tile
    )


def find_similar_set_components(
    sets: DataFrame,
    threshold: Fraction,
    boundary: int | None = None,
    long_list_cutoff: int = 32,
    tile: int = 512,
) -> MaterializedTable:
    """Map `set_id` to `component`, the minimum id in its connected component, where the two differ.

    `sets` is a materialized table with a unique `set_id`, its distinct 64-bit `elements` and their
    count `size`. Two sets are similar if their Jaccard index is at least `threshold`. `boundary`
    overrides the cost model; like `long_list_cutoff` and `tile`, it affects performance but never
    the result.
    """

    def compute_components(edges: DataFrame) -> MaterializedTable:
        components = connected_components(edges.select("hub", "spoke")).toDF(
            "set_id", "component"
        )
        return store(components.withColumn("weight", F.lit(1)))

    postings = store(_build_prefix_index(sets, threshold)).rows
    initial_components = compute_components(
        _verified(
            _pair_with_representatives(postings, threshold, long_list_cutoff),
            sets,
            threshold,
        )
    )
    labelled_postings = skew_aware_left_join(
        postings, initial_components, ["set_id"], ["key"]
    ).select(*postings.columns, F.coalesce("component", "set_id").alias("component"))
    edges = _find_cross_component_links(
        labelled_postings, sets, threshold, boundary, long_list_cutoff, tile
    )
    return compute_components(
        edges.drop("jaccard").union(
            initial_components.rows.select("set_id", "component")
        )
    )
