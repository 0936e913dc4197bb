"""Find near-duplicate document pairs and groups with an exact `set_join` on word shingles."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import evaluate_once
from shopheat.llm.set_join import (
    find_similar_set_components,
    find_similar_set_pairs,
    max_missing_elements,
)
from shopheat.llm.tables import (
    MaterializedTable,
    skew_aware_left_join,
    store,
    make_text_udf,
)
from shopheat.llm.words import (
    distinct,
    tokenize_whitespace,
    hash_shingles,
    to_list_array,
)
from shopheat.operators.counting import count_by, union_by_name, sum_by

# The two halves of a 128-bit hash of the full shingle set.
_FINGERPRINT_COLUMNS = ["high", "low"]
# The first pass samples this multiple of the fraction of shingles that a similar set may lack.
_PROBE_MARGIN = 1.6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width and minimum Jaccard similarity for two texts to be near duplicates.

    A shingle set holds the 64-bit hashes of the distinct n-grams of `shingle_words` tokens (see
    `tokenize_whitespace`). A shorter text yields one shingle, and a text without tokens yields an
    empty set that matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets form an equivalence class.

    `members` has `doc_id`, `n_shingles`, `class_id` and `n_links` for every document. `pairs` has
    `class_id`, `other_class_id` and `jaccard` for every pair of similar classes.
    """

    members: DataFrame
    pairs: DataFrame


def _shingle_set(
    shingle_words: int, sample_fraction: float, text_col: str = "text"
) -> Column:
    """Return a struct of the shingle set's fingerprint, `size` and hash-sampled `elements`."""

    def summarize_shingles(texts: pa.Array) -> pa.StructArray:
        sets = distinct(
            hash_shingles(
                tokenize_whitespace(texts).hashed(), shingle_words, keep_short=True
            )
        )
        digests = b"".join(
            xxhash.xxh3_128_digest(sets.run(i)) for i in range(len(texts))
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        elements = to_list_array(
            sets.keep(sets.values >> 32 < sample_fraction * (1 << 32))
        )
        return pa.StructArray.from_arrays(
            [high, low, sets.lengths, elements],
            [*_FINGERPRINT_COLUMNS, "size", "elements"],
        )

    schema = "high bigint, low bigint, size bigint, elements array<bigint>"
    return evaluate_once(make_text_udf(summarize_shingles, schema)(text_col))


def _join_on_doc_id(
    documents: DataFrame, ids: MaterializedTable, how: str
) -> DataFrame:
    ids_df = ids.join_side()
    return documents.join(
        ids_df, documents["doc_id"].eqNullSafe(ids_df["first_id"]), how
    )


def _build_equivalence_classes(doc_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct non-empty set, with `may_link` set if it could match another.

    A set cannot match if more of its sampled shingles are unique to it than a similar set may lack.
    This exact bound prunes most of a corpus while shuffling only a fraction of its shingles.
    """
    by_shingle = doc_sets.select(
        "high", F.explode("elements").alias("shingle")
    ).groupBy("shingle")
    fingerprint_ranges = by_shingle.agg(
        F.min("high").alias("high"), F.max("high").alias("last")
    )
    unshared_shingles = fingerprint_ranges.filter("high = last")
    by_fingerprint = doc_sets.filter("size > 0").groupBy(*_FINGERPRINT_COLUMNS, "size")
    class_stats = by_fingerprint.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("weight")
    ).join(
        unshared_shingles.groupBy("high").agg(F.count("*").alias("n_private")),
        "high",
        "left",
    )
    may_link = F.coalesce("n_private", F.lit(0)) <= max_missing_elements(
        F.col("size"), threshold
    )
    return class_stats.withColumns(
        {"may_link": may_link, "set_id": F.monotonically_increasing_id()}
    )


def _load_full_shingle_sets(
    documents: DataFrame, classes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute each class's full shingle set from a representative document."""
    texts = _join_on_doc_id(
        documents.select("doc_id", "text"), store(classes.select("first_id")), "semi"
    )
    sets = texts.select(_shingle_set(shingle_words, 1.0).alias("set")).select("set.*")
    sets_with_ids = sets.dropDuplicates(_FINGERPRINT_COLUMNS).join(
        classes.drop("size"), _FINGERPRINT_COLUMNS
    )
    return store(sets_with_ids.select("set_id", "size", "elements")).rows


def _deduplicate_shingle_sets(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row sampled sets, their equivalence classes and the full candidate sets."""
    shingle_words = config.shingle_words
    threshold = config.fraction
    sampled_set = _shingle_set(
        shingle_words, min(_PROBE_MARGIN * (1 - config.threshold), 1.0)
    )
    shingled = documents.select("doc_id", sampled_set.alias("set"))
    doc_sets = store(shingled.select("doc_id", "set.*")).rows
    classes = store(_build_equivalence_classes(doc_sets, threshold)).rows
    return (
        doc_sets,
        classes,
        _load_full_shingle_sets(documents, classes.filter("may_link"), shingle_words),
    )


def _join_set_attributes(
    doc_sets: DataFrame, set_attributes: MaterializedTable
) -> DataFrame:
    """Left-join `set_attributes` to each row on its set fingerprint."""
    indexed = doc_sets.drop("elements").withColumn("row", F.col("_metadata.row_index"))
    joined = skew_aware_left_join(
        indexed.filter("size > 0"),
        set_attributes,
        _FINGERPRINT_COLUMNS,
        ["doc_id", "row"],
    )
    return union_by_name(joined, indexed.filter("size = 0"))


def _join_pair_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Replace each pair endpoint with a struct of its class's `set_id`, `first_id` and `copies`."""
    endpoints = pairs.select(F.explode(F.array("hub", "spoke")).alias("set_id"))
    class_attributes = F.struct(
        "set_id", "first_id", F.col("weight").alias("copies")
    ).alias("facts")
    degrees = count_by(endpoints, ["set_id"], "weight")
    class_lookup = store(
        degrees.join(classes.select("set_id", class_attributes), "set_id")
    )
    for endpoint_col, other_col in [("hub", "spoke"), ("spoke", "hub")]:
        joined = skew_aware_left_join(
            pairs.withColumnRenamed(endpoint_col, "set_id"),
            class_lookup,
            ["set_id"],
            [other_col],
        )
        pairs = joined.select(F.col("facts").alias(endpoint_col), other_col, "jaccard")
    return store(pairs).rows


def find_near_duplicate_links(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all near-duplicate pairs, without expanding exact duplicates into pairs.

    A class is identified by its minimum `doc_id`, which is null only if all its ids are, and each
    pair lists the smaller class id first. `n_links` counts the other rows that a row matches,
    including its exact duplicates. The threshold is inclusive. Null and empty texts form singleton
    classes with no matches. Texts are never truncated, repeated rows count as duplicates, and other
    columns are ignored. A cluster of n distinct near duplicates yields n(n-1)/2 pairs, so use
    `find_near_duplicate_groups` when only the groups are needed.
    """
    doc_sets, classes, sets = _deduplicate_shingle_sets(documents, config)
    pairs = _join_pair_classes(
        store(find_similar_set_pairs(sets, config.fraction)).rows, classes
    )
    hub_matches = pairs.select("hub.set_id", "spoke.copies")
    spoke_matches = pairs.select("spoke.set_id", "hub.copies")
    match_counts = sum_by(hub_matches.union(spoke_matches), ["set_id"], "copies")
    n_links = (F.col("weight") - 1 + F.coalesce("copies", F.lit(0))).alias("n_links")
    link_counts = classes.join(match_counts, "set_id", "left").select(
        *_FINGERPRINT_COLUMNS, "first_id", "weight", n_links
    )
    members = _join_set_attributes(
        doc_sets, store(link_counts.filter("n_links > 0"))
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    class_ids = F.array_sort(F.array("hub.first_id", "spoke.first_id"))
    ordered_pairs = pairs.select(
        class_ids[0].alias("class_id"), class_ids[1].alias("other_class_id"), "jaccard"
    )
    return SimilarityJoinResult(members, ordered_pairs)


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, MaterializedTable]:
    """Return the per-row sets, and the `group` and `component_id` of sets in multi-row groups."""
    doc_sets, classes, sets = _deduplicate_shingle_sets(documents, config)
    components = find_similar_set_components(sets, config.fraction)

    members = classes.join(
        components.join_side().drop("weight"), "set_id", "left"
    ).select(
        *_FINGERPRINT_COLUMNS,
        "first_id",
        F.col("weight").alias("copies"),
        F.coalesce("component", "set_id").alias("group"),
    )
    groups = members.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("weight")
    )
    joined = skew_aware_left_join(
        members, store(groups.filter("weight > 1")), ["group"], _FINGERPRINT_COLUMNS
    )
    return doc_sets, store(
        joined.filter(F.col("weight").isNotNull()).select(
            *_FINGERPRINT_COLUMNS,
            "group",
            "component_id",
            F.col("weight").alias("component_size"),
            F.col("copies").alias("weight"),
        )
    )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for every row.

    `component_id` is the minimum `doc_id` in the row's connected component of near duplicates. The
    threshold is inclusive. Null and empty texts are singletons. Texts are never truncated. Each row
    is a separate document, so repeated rows count as duplicates, and a row with a null id gets its
    group's minimum id, if there is one. Other columns are ignored.
    """
    return _join_set_attributes(*_cluster_documents(documents, config)).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum-id row of each `find_near_duplicate_groups` group, with all its columns.

    Ties on id are broken by the first text in code point order. Rows without tokens match nothing,
    so all of them are kept.
    """
    doc_sets, groups = _cluster_documents(documents, config)
    fingerprints = doc_sets.filter("size > 0").select("doc_id", *_FINGERPRINT_COLUMNS)
    members = skew_aware_left_join(
        fingerprints, groups, _FINGERPRINT_COLUMNS, ["doc_id"]
    ).filter(F.col("group").isNotNull())
    candidate_ids = store(members.select(F.col("doc_id").alias("first_id")).distinct())

    # Ids may not be unique, so rows with a candidate id are distinguished by set fingerprint.
    candidates = _join_on_doc_id(documents, candidate_ids, "semi").select(
        F.struct("*").alias("row")
    )
    shingled = candidates.withColumn(
        "set", _shingle_set(config.shingle_words, 0.0, "row.text")
    )
    fingerprinted = shingled.select("row", "set.high", "set.low")
    with_groups = skew_aware_left_join(
        fingerprinted, groups, _FINGERPRINT_COLUMNS, ["row.doc_id"]
    )
    is_singleton = F.col("group").isNull()
    min_id_rows = with_groups.filter(
        is_singleton | F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    )
    retained = store(min_id_rows.select("row", "group")).rows
    representatives = (
        retained.filter(~is_singleton)
        .groupBy("group")
        .agg(F.min_by("row", "row.text").alias("row"))
    )
    return (
        _join_on_doc_id(documents, candidate_ids, "anti")
        .union(retained.filter(is_singleton).select("row.*"))
        .union(representatives.select("row.*"))
    )
