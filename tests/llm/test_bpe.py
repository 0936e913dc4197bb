import base64
import hashlib
import random
from dataclasses import replace

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopheat.llm.bpe import SPLIT_PATTERN, split_at_safe_boundaries, tokenize_documents
from shopheat.llm.queries import bpe_round_trip, load_multilingual_tokenizer
from shopheat.llm.tables import read_corpus_table
from tests.llm.corpus import documents, sorted_rows

ALPHABET = "as'tlre  \n\r\t\x1c\x85\xa0\u3000.,!09é中。😀\x00"


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, load_multilingual_tokenizer().rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.text(ALPHABET, max_size=60), st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=500)
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, chunk_chars):
    chunks = split_at_safe_boundaries(text, chunk_chars)
    matches = [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [3, 32_768])
def test_encoding_matches_tiktoken_on_edge_cases(spark, library, chunk_chars):
    rng = random.Random(13)
    texts = ["".join(rng.choices(ALPHABET, k=size)) for size in [*range(80), 150_000]]
    rows = [
        *enumerate(texts),
        (None, "<|endoftext|>"),
        (1, None),
        (1, None),
        (2, "中" * 70_000),
    ]
    tokenizer = replace(load_multilingual_tokenizer(), chunk_chars=chunk_chars)
    encoded = tokenize_documents(documents(spark, rows), tokenizer)
    actual = encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids")))
    actual = actual.filter("decoded_sha256 = sha2(decoded, 256)").drop("decoded_sha256")
    expected_ids = [library.encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, token_ids, len(token_ids), (text or "").encode())
        for (doc_id, text), token_ids in zip(rows, expected_ids, strict=True)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert tokenize_documents(documents(spark, []), tokenizer).isEmpty()


def test_round_trips_long_runs_without_safe_boundaries(spark):
    texts = [" " * 1_500_000 + "x", "a" * 1_500_000]
    tokenizer = load_multilingual_tokenizer()
    decoded = tokenizer.decode(tokenizer.encode(F.col("text"))).cast("string")
    assert (
        documents(spark, list(enumerate(texts)))
        .filter(decoded == F.col("text"))
        .count()
        == 2
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted text.
    corrupted = F.lit(b"a\xffb").cast("string")
    tokenizer = load_multilingual_tokenizer()
    decoded = spark.range(1).select(tokenizer.decode(tokenizer.encode(corrupted)))
    assert decoded.first()[0].decode() == "a\ufffdb"


def test_decode_returns_raw_bytes_for_partial_characters(spark, library):
    lead_byte_id = library.encode_single_token(b"\xf0")
    ids_df = spark.createDataFrame([([lead_byte_id, None],), (None,)], "ids array<int>")
    decoded = ids_df.select(
        load_multilingual_tokenizer().decode(F.col("ids"))
    ).collect()
    assert [raw for (raw,) in decoded] == [b"\xf0", b""]


def test_query_digests_match_tiktoken(spark, small_dir, library):
    expected = []
    for row in read_corpus_table(spark, small_dir, "documents").collect():
        token_ids = library.encode_ordinary(row.text)
        hash_inputs = (",".join(map(str, token_ids)), row.text)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row.doc_id, len(token_ids), *digests))
    assert sorted_rows(bpe_round_trip(spark, small_dir)) == sorted_rows(expected)
