"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item inside a long document has almost no Jaccard similarity with it, so plain MinHash
would miss it. As in LSH Ensemble (Zhu et al., 2016), the items are partitioned by size, and each
partition converts the containment threshold into a collision probability, which determines the
number of hash functions. Each partition also sets the block size used to sketch documents, which
keeps that probability independent of document length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.llm.tables import hash_bucket, make_text_udf, sanitize_utf8
from shopheat.llm.words import (
    HashIndex,
    Runs,
    distinct,
    tokenize_alphanumeric,
    concat_ranges,
    hash_shingles,
)
from shopheat.storage.scratch import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Match thresholds and resource limits for the containment search.

    A document contains an item if it has at least `min_containment` of the item's distinct
    shingles of `shingle_words` words, in any position and order, ignoring case and punctuation. A
    shorter item is a single shingle, so it matches wherever its words appear consecutively. The
    false negative probability at the threshold is at most `miss_chance`, and there are no false
    positives. About `index_chars` characters of items are indexed at once; larger benchmarks
    require additional passes over the corpus.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_chance: float = 1e-6
    index_chars: int = 16_000_000

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_containment and miss_chance must lie between 0 and 1")


class _SizePartition:
    """MinHash index of items whose shingle counts differ by less than a factor of two."""

    def __init__(
        self,
        item_ids: list[int | None],
        shingle_sets: Runs,
        search: ContainmentSearchConfig,
    ):
        self._item_ids = item_ids
        self._sets = shingle_sets
        self._threshold = search.min_containment
        min_size = int(shingle_sets.lengths.min())
        self._block = max(int(shingle_sets.lengths.max()), 2)
        # A collision occurs if a shared shingle has the minimum hash in both the item and its block.
        collision_prob = (
            search.min_containment * min_size / (min_size + self._block - 1)
        )
        n_hashes = math.ceil(math.log(search.miss_chance) / math.log1p(-collision_prob))
        self._multipliers = (
            np.random.default_rng(0).integers(0, 1 << 32, n_hashes, np.uint32) | 1
        )
        self._index = HashIndex(self._signatures(shingle_sets)[0].ravel())

    def _signatures(self, shingles: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return a MinHash key per hash function and block, and the text index of each block."""
        n_blocks = -(-shingles.lengths // self._block)
        text_ids = np.repeat(np.arange(len(n_blocks)), n_blocks)
        starts = shingles.offsets[text_ids] + self._block * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        positions = np.minimum(
            starts + np.arange(self._block)[:, None], shingles.offsets[text_ids + 1] - 1
        )
        blocks = shingles.values.astype(np.uint32)[positions]
        keys = np.empty((len(self._multipliers), len(text_ids)), np.int64)
        for hash_idx, multiplier in enumerate(self._multipliers):
            keys[hash_idx] = (blocks * multiplier).min(axis=0)
            keys[hash_idx] |= hash_idx << 32
        return keys, text_ids

    def search(self, shingles: Runs) -> Iterator[tuple[int, dict]]:
        keys, text_ids = self._signatures(shingles)
        if not len(text_ids):
            return
        key_indices, entries = self._index.matches(keys.ravel())
        n_items = len(self._item_ids)
        pairs = np.unique(
            text_ids[key_indices % len(text_ids)] * n_items + entries % n_items
        )
        candidates, starts = np.unique(pairs // n_items, return_index=True)
        for text_id, item_indices in zip(
            candidates, np.split(pairs % n_items, starts)[1:], strict=True
        ):
            item_sets = self._sets.take(item_indices)
            scores = (
                item_sets.totals(np.isin(item_sets.values, shingles.run(text_id)))
                / item_sets.lengths
            )
            for item_idx, containment in zip(item_indices, scores, strict=True):
                if containment >= self._threshold:
                    yield text_id, {
                        "item_id": self._item_ids[item_idx],
                        "containment": containment,
                    }


class _ItemIndex:
    """Index of benchmark items, grouped by shingle width and partitioned by size."""

    def __init__(self, items: pa.Table, search: ContainmentSearchConfig):
        words = tokenize_alphanumeric(items["text"].combine_chunks()).hashed()
        widths = np.minimum(words.lengths, search.shingle_words)
        self._partitions: dict[int, list[_SizePartition]] = {}
        for width in map(int, np.unique(widths[widths > 0])):
            item_indices = np.flatnonzero(widths == width)
            ids = items["item_id"].take(item_indices)
            shingle_sets = distinct(hash_shingles(words.take(item_indices), width))
            size_classes = np.ceil(np.log2(shingle_sets.lengths))
            groups = (
                np.flatnonzero(size_classes == size) for size in np.unique(size_classes)
            )
            self._partitions[width] = [
                _SizePartition(
                    ids.take(group).to_pylist(), shingle_sets.take(group), search
                )
                for group in groups
            ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts).hashed()
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            shingles = hash_shingles(words, width)
            for partition in partitions:
                for text_id, match in partition.search(shingles):
                    matches[text_id].append(match)
        return pa.array(matches, _ARROW_MATCHES_TYPE)


def _iter_shard_matches(
    benchmark: DataFrame, search: ContainmentSearchConfig
) -> Iterator[Column]:
    """Yield one column per size-bounded benchmark shard, listing its items contained in `text`."""
    text = sanitize_utf8(F.col("text")).alias("text")
    items = benchmark.select(F.col("item_id").cast("bigint"), text)
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(math.ceil(total_chars / search.index_chars), 1)
    for shard_id in range(n_shards):
        shard = items.filter(
            (F.col("text") != "")
            & (hash_bucket(n_shards, "item_id", "text") == shard_id)
        )
        yield make_text_udf(_ItemIndex(shard.toArrow(), search).search, _MATCHES_TYPE)()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and the maximum `containment` per row.

    `benchmark` has `item_id` and `text`. Items without words match nothing, and duplicate items are
    listed once. Null and empty documents are clean, as is every document if the benchmark is empty;
    clean documents have containment 0. Texts are never truncated, duplicate rows and null ids are
    preserved, and other columns are ignored. The documents are not shuffled.
    """
    shard_matches = _iter_shard_matches(benchmark, search)
    with_matches = documents.select(
        "doc_id", "text", next(shard_matches).alias("matches")
    )
    for matches in shard_matches:
        with_matches = materialize(with_matches).withColumn(
            "matches", F.concat("matches", matches)
        )
    return with_matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    shard_matches = _iter_shard_matches(benchmark, search)
    clean_docs = documents.filter(F.size(next(shard_matches)) == 0)
    for matches in shard_matches:
        clean_docs = materialize(clean_docs).filter(F.size(matches) == 0)
    return clean_docs
