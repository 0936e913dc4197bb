"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2014)."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopheat.llm.tables import hash_bucket, explode_indices, store
from shopheat.llm.words import lengths_to_offsets, concat_ranges

_NEIGHBOUR_SCHEMA = "query_id bigint, neighbour_id bigint, distance int"
_MAX_CANDIDATES_PER_BATCH = 1 << 21


def sign_code(vector: Column) -> Column:
    """Binarize a vector, setting one bit per positive component. Null or empty input gives null."""

    def to_hex_digit(digit_idx: Column) -> Column:
        components = (
            F.nanvl(F.get(vector, 4 * digit_idx + bit), F.lit(0.0)) for bit in range(4)
        )
        return F.hex(
            sum(
                F.when(x > 0, 8 >> bit).otherwise(0) for bit, x in enumerate(components)
            )
        )

    indices = F.sequence(F.lit(0), (2 * F.ceil(F.size(vector) / 8) - 1).cast("int"))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(indices, to_hex_digit), "")),
    )


def _to_byte_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def _rank_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group. `group_ids` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


class _SegmentIndex:
    """Hash table of codes, keyed by the value of a contiguous bit segment."""

    def __init__(self, codes: np.ndarray, bit_positions: np.ndarray):
        self._bits = bit_positions
        values = self._values(codes)
        n_values = 1 << len(bit_positions)
        self._rows = np.argsort(values, kind="stable")
        self._starts = lengths_to_offsets(np.bincount(values, minlength=n_values))
        popcounts = np.bitwise_count(np.arange(n_values))
        self.flips = [
            np.flatnonzero(popcounts == radius)
            for radius in range(len(bit_positions) + 1)
        ]

    def _values(self, codes: np.ndarray) -> np.ndarray:
        bits = (codes[:, self._bits // 8] >> (self._bits % 8)) & 1
        return bits @ (1 << np.arange(len(self._bits)))

    def probe(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, code) index pairs at Hamming distance `radius` in this segment."""
        probes = (self._values(queries)[:, None] ^ self.flips[radius]).ravel()
        bucket_sizes = self._starts[probes + 1] - self._starts[probes]
        query_indices = np.repeat(
            np.arange(len(probes)) // len(self.flips[radius]), bucket_sizes
        )
        return (
            query_indices,
            self._rows[concat_ranges(self._starts[probes], bucket_sizes)],
        )


class MultiIndex:
    """Index of equal-length codes, split into segments of about log2(number of codes) bits."""

    def __init__(self, codes: np.ndarray):
        n_bits = 8 * codes.shape[1]
        n_segments = math.ceil(n_bits / max(len(codes).bit_length(), 4))
        self._codes = codes
        self._segments = [
            _SegmentIndex(codes, b)
            for b in np.array_split(np.arange(n_bits), n_segments)
        ]

    def nearest(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, distance and row of each query's `k` nearest codes.

        Each step increases the search radius of one segment by one. A code still unseen after step
        `s` exceeds the radius in every segment, so its distance is above `s`. A query terminates
        once its `k`-th verified distance is at most `s`. Ties are broken by the lowest row index.
        """
        shape = (len(queries), 8 * queries.shape[1] + 1, len(self._codes))
        top_k = np.empty(0, np.intp)
        kth_distance = np.full(len(queries), shape[1])
        for step in itertools.count():
            radius, segment_idx = divmod(step, len(self._segments))
            segment = self._segments[segment_idx]
            pending = np.flatnonzero(kth_distance >= step)
            if not len(pending) or radius == len(segment.flips):
                break
            query_indices, rows = segment.probe(queries[pending], radius)
            query_indices = pending[query_indices]
            distances = np.bitwise_count(
                queries[query_indices] ^ self._codes[rows]
            ).sum(1, np.intp)
            in_range = distances <= kth_distance[query_indices]
            candidates = np.ravel_multi_index(
                (query_indices[in_range], distances[in_range], rows[in_range]), shape
            )
            top_k = np.union1d(top_k, candidates)
            query_indices, distances, _ = np.unravel_index(top_k, shape)
            ranks = _rank_in_group(query_indices)
            kth_distance[query_indices[ranks == k - 1]] = distances[ranks == k - 1]
            top_k = top_k[ranks < k]
        return np.unravel_index(top_k, shape)


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))]
    if len(shard) and len(query_block):
        # Among duplicate codes, only the k lowest ids can appear in any query's top k.
        shard = shard.sort_by([("code", "ascending"), ("id", "ascending")])
        code_groups = (
            shard["code"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        shard = shard.filter(_rank_in_group(code_groups) < k).sort_by("id")
        index = MultiIndex(_to_byte_matrix(shard["code"]))
        ids = shard["id"].to_numpy()
        batch_size = max(_MAX_CANDIDATES_PER_BATCH // len(shard), 1)
        for start in range(0, len(query_block), batch_size):
            queries = query_block.slice(start, batch_size)
            query_indices, distances, rows = index.nearest(
                _to_byte_matrix(queries["code"]), k
            )
            results.append(
                (
                    queries["id"].to_numpy()[query_indices],
                    ids[rows],
                    distances.astype(np.int32),
                )
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "neighbour_id", "distance"])


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("id").isNotNull() & (F.length("code") > 0))
    codes = valid_df.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.min("code").alias("code")
    )
    return codes.withColumn("length", F.length("code"))


def hamming_top_k(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 18,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, `rank`, `neighbour_id` and `distance`.

    Both inputs have `id` and a binary `code`. Codes are hash-partitioned by id into shards of about
    `shard_rows` rows, so even a very common code causes no skew, and queries into blocks of about
    `block_rows` rows. Each (shard, block) pair is searched independently by Hamming distance, and
    the exact per-shard results are merged.

    Ties are broken by id, and a query that also appears in `codes` matches itself. Rows with a null
    id or a null or empty code are dropped, ids are deduplicated by keeping the lowest code, and
    only codes of equal length are compared. If there are fewer than `k` such codes, all are
    returned. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    stored_codes = store(_deduplicate_codes(codes))
    stored_queries = store(_deduplicate_codes(queries))
    n_blocks = max(math.ceil(stored_queries.count / block_rows), 1)
    n_cores = codes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(stored_codes.count / shard_rows), math.ceil(n_cores / n_blocks)
    )
    shards = stored_codes.rows.select(
        "*",
        hash_bucket(n_shards, "id").alias("shard"),
        explode_indices(n_blocks).alias("block"),
    )
    query_blocks = stored_queries.rows.select(
        "*",
        explode_indices(n_shards).alias("shard"),
        hash_bucket(n_blocks, "id").alias("block"),
    )
    group_keys = ["shard", "block", "length"]
    shard_results = (
        shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), _NEIGHBOUR_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = shard_results.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked.filter(F.col("rank") <= k)
