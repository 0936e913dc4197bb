import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopheat.llm import hamming_search
from shopheat.llm.hamming_search import MultiIndex, hamming_top_k, sign_code
from shopheat.llm.queries import hamming_neighbours
from shopheat.llm.tables import read_corpus_table
from tests.llm.corpus import sorted_rows, table

CODES_SCHEMA = "id bigint, code binary"


def brute_force(
    codes: dict[int, bytes], queries: dict[int, bytes], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries.items():
        distances = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in codes.items()
            if len(code) == len(query)
        )
        expected += [
            (query_id, rank, code_id, dist)
            for rank, (dist, code_id) in enumerate(distances[:k], start=1)
        ]
    return expected


def test_query_has_full_recall_on_sample_data(spark, large_dir):
    rows = read_corpus_table(spark, large_dir, "embeddings").collect()
    codes = {
        row.vec_id: np.packbits(np.array(row.embedding) > 0).tobytes() for row in rows
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 50 == 0}
    actual = hamming_neighbours(spark, large_dir)
    assert sorted_rows(actual) == sorted_rows(brute_force(codes, queries, 10))


@pytest.mark.parametrize("k", [1, 7])
def test_handles_ties_skew_and_edge_cases_across_shards_and_blocks(spark, k):
    rng = random.Random(12)
    ids = range(-9, 600)
    codes = {
        i: b"hot" if i % 3 == 0 else rng.randbytes(rng.choice([1, 3, 32])) for i in ids
    }
    codes[700] = b"alone"
    queries = {i: codes[i] for i in range(0, 600, 13)}
    queries |= {700: b"alone", 800: b"new", 801: b"no peer"}
    invalid_rows = [(None, b"hot"), (900, None), (901, b""), (0, b"hot"), (0, b"zzz")]
    tables = (
        table(spark, [*rows.items(), *invalid_rows], CODES_SCHEMA)
        for rows in (codes, queries)
    )
    actual = hamming_top_k(*tables, k, shard_rows=100, block_rows=20)
    assert sorted_rows(actual) == sorted_rows(brute_force(codes, queries, k))


def test_finds_close_neighbours_without_scanning_most_codes(monkeypatch):
    original_probe = hamming_search._SegmentIndex.probe
    probe_results = []

    def record_probe(*args):
        probe_results.append(original_probe(*args))
        return probe_results[-1]

    monkeypatch.setattr(hamming_search._SegmentIndex, "probe", record_probe)
    codes = np.random.default_rng(1).integers(256, size=(50_000, 8), dtype=np.uint8)
    _, distances, row_indices = MultiIndex(codes).nearest(codes[[77]] ^ np.uint8(1), 1)
    assert (list(distances), list(row_indices)) == ([8], [77])
    assert sum(len(candidates) for _, candidates in probe_results) < 500


def test_sign_codes_and_empty_tables(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes = spark.createDataFrame(vectors, "v array<double>").select(
        sign_code(F.col("v"))
    )
    assert [code for (code,) in codes.collect()] == [
        bytes([0b10000110, 0b10000000]),
        None,
        None,
    ]
    empty_df = table(spark, [], CODES_SCHEMA)
    single_row_df = table(spark, [(1, b"a")], CODES_SCHEMA)
    assert (
        hamming_top_k(empty_df, single_row_df).isEmpty()
        and hamming_top_k(single_row_df, empty_df).isEmpty()
    )
